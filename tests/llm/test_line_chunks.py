"""Test chunking and chunk deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stayrank.llm import jobs, line_chunks
from stayrank.llm.line_chunks import Chunking, remove_repeated_chunks
from tests.llm import corpus
from tests.support import assert_same_rows, query_rows

SHARED_PASSAGE = corpus.generate_prose("shared", 600)


def line_hash(line):
    return xxh64_intdigest(line.encode(), 42)


def reference_rolling_hashes(lines, hash_fn):
    return [
        (left << 1 | left >> 63) % 2**64 ^ right ^ 2**63
        for left, right in pairwise(map(hash_fn, lines))
    ]


def reference_chunk_bounds(hashes, occurrences):
    """Return the (start, stop) bounds of each chunk with at least two lines."""
    repeated = {
        pos
        for pos, window_hash in enumerate(hashes)
        if len(occurrences[window_hash]) > 1
    }
    boundaries, run_start = [0], 0
    for pos, window_hash in enumerate(hashes):
        if pos not in repeated:
            boundaries.append(run_start := pos + 1)
        elif {pos - 1, pos + 1} <= repeated and window_hash < min(
            hashes[pos - 1], hashes[pos + 1]
        ) + (pos - run_start) % 2:
            boundaries.append(pos + 1)
    return [
        (start, stop)
        for start, stop in pairwise([*boundaries, len(hashes) + 1])
        if stop - start > 1
    ]


def reference_remove_lines(text, drop_indexes, n_nonblank_lines):
    """Remove the non-blank lines at ``drop_indexes`` and their blank lines; return (text, removed line count)."""
    lines = text.split("\n")
    kept_lines = []
    nonblank_index = -1
    for line in lines:
        nonblank_index += bool(corpus.words(line))
        is_trailing_blank = nonblank_index == n_nonblank_lines - 1 and not corpus.words(
            line
        )
        if len(drop_indexes) < n_nonblank_lines and (
            is_trailing_blank or max(nonblank_index, 0) not in drop_indexes
        ):
            kept_lines.append(line)
    return "\n".join(kept_lines), len(lines) - len(kept_lines)


def reference_deduplicate_chunks(rows, hash_fn=line_hash):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))
    doc_lines = [
        list(filter(corpus.words, (text or "").split("\n"))) for _, text in sorted_rows
    ]
    doc_hashes = [reference_rolling_hashes(lines, hash_fn) for lines in doc_lines]
    occurrences = defaultdict(list)
    for doc_index, hashes in enumerate(doc_hashes):
        for pos, window_hash in enumerate(hashes):
            occurrences[window_hash].append((doc_index, pos))
    seen, results = set(), {}
    for doc_index, ((doc_id, text), lines) in enumerate(zip(sorted_rows, doc_lines)):
        drop_indexes = set()
        for start, stop in reference_chunk_bounds(doc_hashes[doc_index], occurrences):
            chunk = tuple(lines[start:stop])
            first_doc_index, pos = occurrences[doc_hashes[doc_index][start]][0]
            if (first_doc_index, pos) != (doc_index, start):
                seen.add(tuple(doc_lines[first_doc_index][pos : pos + len(chunk)]))
            if chunk in seen:
                drop_indexes.update(range(start, stop))
            seen.add(chunk)
        results[doc_id, text] = doc_id, *(
            reference_remove_lines(text, drop_indexes, len(lines))
            if drop_indexes
            else (text, 0)
        )
    return [results[row] for row in rows]


def make_rows_with_duplicate_chunks():
    rows = [
        (
            doc_id,
            f"{corpus.generate_prose(doc_id, 12 * doc_id)}\n{SHARED_PASSAGE}\nThe end of {doc_id}.",
        )
        for doc_id in range(1, 6)
    ]
    rows += [
        (10, corpus.generate_prose("copy")),
        (11, corpus.generate_prose("copy")),
        (12, "\n".join([corpus.generate_prose("own", 240)] * 2)),
    ]
    rows += [
        (doc_id, text)
        for doc_id, text in enumerate(
            ["one line", "one line\n\n", "a\nb", "a\r\nb"] * 2, 20
        )
    ]
    return rows + [
        (30, "same\n" * 5000),
        *(row[:2] for row in corpus.make_edge_case_rows()),
    ]


def test_removes_duplicate_chunks_at_any_offset_and_keeps_first_occurrence(
    cluster_like,
):
    rows = make_rows_with_duplicate_chunks()
    actual = remove_repeated_chunks(
        corpus.with_conflicting_columns(corpus.documents(cluster_like, rows))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in actual],
        reference_deduplicate_chunks(rows),
    )
    corpus.assert_conflicting_columns_preserved(actual)

    by_id = {row.doc_id: row for row in actual}
    assert {doc_id for doc_id, row in by_id.items() if row.n_removed_lines} == {
        2,
        3,
        4,
        5,
        11,
        12,
        26,
        27,
        30,
    }
    assert by_id[11].text == ""
    assert by_id[12].text == corpus.generate_prose("own", 240)
    assert by_id[30].text == "same\nsame\n"
    for i in range(2, 6):
        assert by_id[i].n_removed_lines == 50
        assert by_id[i].text == f"{corpus.generate_prose(i, 12 * i)}\nThe end of {i}."


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(window=3, min_lines=4)], ids=str
)
def test_removes_entire_copied_passage_when_source_is_duplicated(spark, chunking):
    source = corpus.generate_prose("source", 2400).split("\n")
    rows = [(0, "\n".join(source)), (100, "\n".join(source))]
    expected = [rows[0], (100, "")]
    for length in range(1, 12):
        before = corpus.generate_prose(f"before {length}", 36)
        after = corpus.generate_prose(f"after {length}", 36)
        rows.append(
            (length, "\n".join([before, *source[15 * length :][:length], after]))
        )
        expected.append(
            rows[-1] if length < chunking.min_lines else (length, f"{before}\n{after}")
        )
    for n_copies in (1, 2):
        actual_df = remove_repeated_chunks(
            corpus.documents(spark, rows * n_copies), chunking
        )
        assert_same_rows(
            actual_df.select("doc_id", "text").collect(), expected * n_copies
        )


@pytest.mark.parametrize("gap", ["\n\n", "\r\n\r\n", "\n \t\n\n"], ids=repr)
def test_removes_duplicate_documents_and_passages_spanning_blank_lines(spark, gap):
    # Synthetic paragraphs.
    source = corpus.generate_prose("source", 2400).split("\n")
    full_text = gap.join(["", *source, ""])
    rows = [(0, full_text), (100, full_text)]
    expected = [(0, full_text, 0), (100, "", full_text.count("\n") + 1)]
    for length in range(1, 12):
        before = f"Before {length}."
        after = f"After {length}."
        rows.append(
            (length, gap.join([before, *source[15 * length :][:length], after]))
        )
        expected.append(
            (*rows[-1], 0)
            if length == 1
            else (length, before + gap + after, length * gap.count("\n"))
        )
    actual = (
        remove_repeated_chunks(corpus.documents(spark, rows))
        .select("doc_id", "text", "n_removed_lines")
        .collect()
    )
    assert_same_rows(actual, expected)


def test_duplicate_detection_ignores_blank_lines(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "\na\n\nb\n \n\nc\n\nown\n"),
        (3, "\n\n\n"),
        (4, "\n\n\n"),
        (5, "\n\na\n\n"),
    ]
    actual = (
        remove_repeated_chunks(corpus.documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(actual, [rows[0], (2, "own\n"), *rows[2:]])


def test_overlapping_duplicates_match_reference_and_preserve_distinct_lines(spark):
    rng = random.Random(1)
    lines = ["", *(f"line {i}" for i in range(25))]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in range(300)
    ]
    actual = (
        remove_repeated_chunks(corpus.documents(spark, rows))
        .select("doc_id", "text", "n_removed_lines")
        .collect()
    )
    assert_same_rows(actual, reference_deduplicate_chunks(rows))
    assert {line for row in actual for line in row.text.split("\n")} == set(lines)


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        line_chunks, "_hash", lambda content: F.length(content).cast("bigint") % 2
    )
    rows = make_rows_with_duplicate_chunks()[:16]
    actual = (
        remove_repeated_chunks(corpus.documents(spark, rows))
        .select("doc_id", "text", "n_removed_lines")
        .collect()
    )
    assert_same_rows(
        actual, reference_deduplicate_chunks(rows, lambda line: len(line) % 2)
    )
    assert {line for row in actual for line in row.text.split("\n")} == set(
        "\n".join(dict(rows).values()).split("\n")
    )


def test_shuffles_document_text_once(spark, tiny_dir):
    deduplicated_df = remove_repeated_chunks(
        jobs.read_table(spark, tiny_dir, "documents")
    )
    deduplicated_df.collect()
    assert corpus.get_final_plan(deduplicated_df).count("documents.parquet") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(corpus.documents(spark, [])).collect() == []


def test_sample_deduplication_matches_reference(spark, sample_dir):
    expected = reference_deduplicate_chunks(
        query_rows(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert_same_rows(jobs.texts_without_repeats(spark, sample_dir).collect(), expected)
    assert any(n_removed for _, _, n_removed in expected)
