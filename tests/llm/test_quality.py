"""Test the quality rules against reference counts, SQL and labelled documents."""

import math
from collections import Counter

import pytest

from stayrank.llm import jobs, jobs_sql
from stayrank.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    fit_reference_profiles,
)
from stayrank.operators.frames import create_small_df
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_same_rows, query_rows

CLEAN_DOCUMENTS = [
    (doc_id, corpus.generate_prose(doc_id, 60 + 20 * doc_id, lang), lang)
    for doc_id, lang in enumerate(["en", "de"] * 15)
]

# Synthetic test data: deliberately corrupted prose, and prose labelled with the wrong language.
LOW_QUALITY_DOCUMENTS = [
    (100, corpus.generate_prose(100).replace(" ", "| "), "en"),
    (101, corpus.generate_prose(101).upper(), "en"),
    (102, " ".join(str(i * 7919) for i in range(200)), "en"),
    (103, corpus.generate_prose(103, 600, "de"), "en"),
    (104, corpus.generate_prose(104).replace(" ", "$$$ "), None),
]


def reference_quality_counts(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def judged(spark):
    half_repeated_text = " ".join([f"w{i}" for i in [*range(15), *range(45)]])
    rows = [
        *CLEAN_DOCUMENTS,
        *LOW_QUALITY_DOCUMENTS,
        *corpus.make_edge_case_rows(),
        (200, half_repeated_text),
        (201, "a b " * 40_000),
        (202, "a b c a b c d a b"),
    ]
    rows.append((203, corpus.generate_prose(203, lang="de"), "rare"))
    actual = evaluate_quality(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    ).collect()
    return rows, actual


def test_edge_case_counts_match_reference(judged):
    rows, actual = judged
    expected = [(row[0], *reference_quality_counts(row[1])) for row in rows]
    assert_same_rows([(row.document.doc_id, *row[1:7]) for row in actual], expected)
    assert not any(row.kept for row in actual if row.base_failed)
    corpus.assert_conflicting_columns_preserved([row.document for row in actual])


def test_keeps_clean_documents_and_rejects_low_quality(judged):
    by_id = {row.document.doc_id: row for row in judged[1]}
    assert all(by_id[row[0]].kept for row in CLEAN_DOCUMENTS)
    assert not any(
        by_id[row[0]].kept or by_id[row[0]].base_failed for row in LOW_QUALITY_DOCUMENTS
    )
    without_reference = [by_id[203], by_id[-(2**63)]]
    assert all(
        row.kept and row.word_distance is None and row.character_distance < 0.1
        for row in without_reference
    )


def test_computes_jensen_shannon_distances(spark):
    schema = "lang string, common_words array<string>, character_shares array<double>, word_shares array<double>"
    references = create_small_df(
        spark, [("en", ["ab"], [1.0, *[0.0] * 6], [0.0, 1.0])], schema
    )
    documents_df = corpus.documents(
        spark, [(1, "cd"), (2, "AB"), (3, "Ab"), (4, "ab", "de")]
    )
    actual_df = evaluate_quality(documents_df, references=references).select(
        "document.doc_id", "character_distance", "word_distance"
    )
    mixed_case_distance = math.sqrt(
        (0.5 * math.log2(0.5 / 0.75) + 0.5 + math.log2(1 / 0.75)) / 2
    )
    assert_same_rows(
        actual_df.collect(),
        [(1, 0.0, 0.0), (2, 1.0, 1.0), (3, mixed_case_distance, 1.0), (4, None, None)],
    )


def test_profiles_fitted_on_trusted_corpus_filter_another_corpus(cluster_like):
    references = fit_reference_profiles(corpus.documents(cluster_like, CLEAN_DOCUMENTS))
    documents_df = corpus.documents(
        cluster_like, [*LOW_QUALITY_DOCUMENTS, (300, corpus.generate_prose(300))]
    )
    assert (
        filter_by_quality(documents_df, references=references).collect()
        == documents_df.filter("doc_id = 300").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(corpus.documents(spark, [])).collect() == []


def test_sample_quality_matches_sql_and_labels(spark, sample_dir):
    actual_df = jobs.document_quality(spark, sample_dir)
    assert_matches_sql(
        actual_df.select(actual_df.columns[:7]),
        sample_dir,
        jobs_sql.BASE_QUALITY_COUNTS,
    )
    labels = dict(query_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    eligible_rows = [
        row for row in actual_df.collect() if row.doc_id in labels and row.n_words >= 50
    ]
    assert sum(row.kept == labels[row.doc_id] for row in eligible_rows) >= 0.98 * len(
        eligible_rows
    )
