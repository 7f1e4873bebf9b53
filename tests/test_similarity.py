"""Tests comparing nearest-neighbour search and its downstream jobs with brute-force results."""

import random

import pytest

from stayrank.functions.similarity import Weights
from stayrank.operators.frames import create_small_df
from stayrank.operators.graph import connected_components
from stayrank.plans import similarity, similarity_sql
from stayrank.sources.tables import LISTINGS
from tests.support import assert_matches_sql, assert_same_rows, query_rows, write_table


def make_random_listings(count, num_neighbourhoods):
    rng = random.Random(count)
    return [
        (
            listing_id,
            rng.choice([0, 0, 1, None]),
            rng.choice([None, *map(str, range(num_neighbourhoods))]),
            rng.randint(1, 7),
            rng.choice([None, *[round(rng.lognormvariate(5, 1), 2)] * 20]),
            rng.choice([5.0, round(rng.uniform(1, 5), 2)]),
        )
        for listing_id in rng.sample(range(10**6), count)
    ]


def reference_pairwise_scores(listings, weights):
    spans = {}
    for column in (3, 4, 5):
        values = [row[column] for row in listings if row[column] is not None]
        spans[column] = max(values, default=0) - min(values, default=0)

    def score_pair(x, y):
        if None in x[3:] + y[3:]:
            return None
        terms = [x[column] is not None and x[column] == y[column] for column in (1, 2)]
        terms += [
            1 - abs(x[column] - y[column]) / span if span else 1
            for column, span in spans.items()
        ]
        return sum(weight * term for weight, term in zip(weights, terms)) / sum(weights)

    return {
        x[0]: {y[0]: score_pair(x, y) for y in listings if y is not x} for x in listings
    }


def make_listings_with_price_outlier(count, outlier_price):
    """Build listings with distinct prices and one outlier that makes the rest nearly equal after min-max scaling."""
    rng = random.Random(count)
    prices = [outlier_price, *(rng.uniform(50, 500) for _ in range(count - 1))]
    id_prices = zip(rng.sample(range(10**6), count), prices)
    return [
        (id_, rng.choice([1, 1, None]), "Hill", 2, price, rng.choice([4.0, 4.5]))
        for id_, price in id_prices
    ]


@pytest.mark.parametrize(
    "weights",
    [(1, 1, 1, 1), (1, 1, 1, 1, -1), (0, 0, 0, 0, 0), (1, 1, 1, 1, float("nan"))],
)
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError):
        Weights.of(weights)


def test_similarity_job_supports_single_file_output(spark, tiny_dir, tmp_path):
    neighbours_df = similarity.listing_similarity_job(
        spark, tiny_dir, str(tmp_path), single_file=True
    )
    assert len(neighbours_df.inputFiles()) == 1
    assert_matches_sql(neighbours_df, tiny_dir, similarity_sql.SIMILAR_LISTINGS)


def test_distribution_is_exact_for_small_catalog(spark, odd_dir):
    distribution_df = similarity.similarity_distribution(spark, odd_dir)
    assert_matches_sql(
        distribution_df, odd_dir, similarity_sql.EXACT_SCORE_DISTRIBUTION
    )


def test_distribution_has_null_shares_without_scored_pairs(spark, tmp_path):
    data_dir = write_table(
        tmp_path, LISTINGS, [(1, 1, "Hill", 2, 80.0, 4.5), (2, 1, "Hill", 2, None, 4.5)]
    )
    assert_same_rows(
        similarity.similarity_distribution(spark, data_dir).collect(),
        [(n, 0, None) for n in range(20)],
    )


def test_distribution_is_close_to_exact_for_large_catalog(spark, large_dir):
    estimated = sorted(similarity.similarity_distribution(spark, large_dir).collect())
    exact = sorted(query_rows(large_dir, similarity_sql.EXACT_SCORE_DISTRIBUTION))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row.pair_share for row in estimated] == pytest.approx(
        [row[2] for row in exact], abs=0.005
    )
    assert sum(row.pair_share for row in estimated) == pytest.approx(1, abs=1e-9)


def test_connected_components_of_chain_star_cycle_and_self_loop(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    subgraphs = [
        list(zip(chain, chain[1:])),
        [(2000, leaf) for leaf in range(2001, 2100)],
        [(-1, -2), (-2, -3), (-3, -1), (-1, -2)],
        [(5000, 5000)],
    ]
    edges_df = create_small_df(
        spark,
        [edge for graph in subgraphs for edge in graph],
        "source bigint, target bigint",
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [
        sorted({node for edge in graph for node in edge}) for graph in subgraphs
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(expected)
