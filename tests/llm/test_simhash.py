"""Test SimHash fingerprints, Hamming search and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stayrank.llm import jobs, pigeonhole
from stayrank.llm.components import EDGE_SCHEMA, connected_components
from stayrank.llm.simhash import drop_near_duplicates, assign_simhash_groups
from stayrank.operators.frames import create_small_df
from tests.llm import corpus
from tests.support import assert_same_rows, query_rows


def reference_fingerprint(text):
    words = corpus.tokenize_lowercase(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    by_id = {
        doc_id: fingerprint
        for doc_id, fingerprint in fingerprints
        if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(by_id, 2)
        if (by_id[a] ^ by_id[b]).bit_count() <= 3
    ]
    group_ids = corpus.reference_connected_components(by_id, edges)
    return [
        (doc_id, fingerprint, group_ids.get(doc_id))
        for doc_id, fingerprint in fingerprints
    ]


def make_near_duplicate_chain():
    """Build rows that each drop one more leading word, so the first and last versions match only transitively."""
    words = corpus.words(corpus.generate_prose("drift", 500))
    return [(500 - offset, " ".join(words[offset:])) for offset in range(80)] + [
        (7, " ".join(words).upper())
    ]


def make_skewed_fingerprints():
    """Generate fingerprints where half share their upper bits and most have close Hamming neighbours."""
    rng = random.Random(3)
    centres = [rng.getrandbits(20 if i % 2 else 64) for i in range(120)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for centre in centres
        for distance in range(6)
    }
    return np.array(sorted(fingerprints), np.uint64).astype(np.int64).tolist()


@pytest.mark.parametrize(("groups", "distance"), [(None, 3), (2, 3), (6, 4), (None, 0)])
def test_hamming_search_finds_all_pairs_within_distance(
    spark, monkeypatch, groups, distance
):
    monkeypatch.setattr(pigeonhole, "TILE_SIZE", 3)
    fingerprints = make_skewed_fingerprints()
    fingerprints_df = create_small_df(
        spark, enumerate(fingerprints), "node bigint, fingerprint bigint"
    )
    actual = pigeonhole.find_hamming_neighbours(
        fingerprints_df, distance, groups
    ).collect()
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    expected = {
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    }
    assert {
        (neighbour, row.node) for row in actual for neighbour in row.neighbours
    } == expected


def test_search_radius_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((4, 5, 50))
    radii = pigeonhole.allocate_search_radii(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=4)
        if sum(allocation) == 4
    ]
    for row in range(50):
        assert tuple(radii[:, row]) == min(
            valid_allocations,
            key=lambda allocation: costs[range(4), allocation, row].sum(),
        )


def test_correlated_bits_are_grouped_and_not_probed(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 48, 3))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * (i % 2)
        for i in range(4000)
    ]
    plan = pigeonhole.Plan.learn(
        create_small_df(
            spark, enumerate(fingerprints), "node bigint, fingerprint bigint"
        ),
        3,
    )
    assert sorted(plan.groups[0]) == list(range(0, 48, 3))
    radii = pigeonhole.allocate_search_radii(plan.costs(np.array(fingerprints)))
    assert not radii[0].any() and (radii.sum(axis=0) == 4).all()


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    edges = [*itertools.pairwise(range(40)), *itertools.pairwise(shuffled_nodes)]
    edges += [
        *((2500, leaf) for leaf in range(2000, 2400)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    actual_df = connected_components(
        create_small_df(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA),
        40,
    )
    component_ids = corpus.reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (node, component_id)
            for node, component_id in component_ids.items()
            if node != component_id
        ],
    )


def test_edge_case_and_transitive_groups_match_brute_force(cluster_like):
    rows = make_near_duplicate_chain() + corpus.make_edge_case_rows()
    expected = reference_duplicate_groups(rows)
    actual = assign_simhash_groups(
        corpus.with_conflicting_columns(corpus.documents(cluster_like, rows))
    ).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        expected,
    )
    chain_fingerprints = [
        fingerprint for _, fingerprint, group_id in expected if group_id == 7
    ]
    assert (
        max(
            (fingerprint ^ chain_fingerprints[0]).bit_count()
            for fingerprint in chain_fingerprints
        )
        > 3
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = make_near_duplicate_chain() + corpus.make_edge_case_rows()
    actual = drop_near_duplicates(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    ).collect()
    assert_same_rows(
        [(row.doc_id,) for row in actual],
        {(group_id,) for _, _, group_id in reference_duplicate_groups(rows)},
    )
    corpus.assert_conflicting_columns_preserved(actual)


def test_deduplication_shuffles_document_text_once(cluster_like, tiny_dir):
    deduplicated_df = drop_near_duplicates(
        jobs.read_table(cluster_like, tiny_dir, "documents")
    )
    deduplicated_df.collect()
    assert "Exchange" not in corpus.get_final_plan(deduplicated_df).split("Window")[0]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(
        query_rows(sample_dir, "SELECT doc_id, text FROM documents")
    )
    actual = jobs.near_duplicate_documents(spark, sample_dir).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
