"""Tests for the strict parsers on randomly corrupted and very long lines. All input is synthetic."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from stayrank.functions.text import parse_libsvm_vector
from stayrank.operators.frames import create_small_df
from stayrank.operators.vectors import parse_libsvm
from stayrank.plans import catalog, catalog_sql
from stayrank.sources.tables import LIBSVM_ROWS, LISTING_LINES
from tests.support import assert_matches_sql, write_table


def generate_corrupted_texts(originals, characters, count=5000):
    rng = random.Random(count)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *characters])
                + text[position + rng.randint(0, 1) :]
            )
        yield text


def write_listing_lines(data_dir, lines):
    rows = [
        (i, "delivery.csv", datetime(2025, 1, 1), line) for i, line in enumerate(lines)
    ]
    return write_table(data_dir, LISTING_LINES, rows)


def write_libsvm_rows(data_dir, lines):
    rows = [(i, 1, 1, 0, 1, "training", line) for i, line in enumerate(lines)]
    return write_table(data_dir, LIBSVM_ROWS, rows)


def test_corrupted_csv_parsing_matches_reference_sql(spark, tmp_path):
    originals = ["12,1,Hill,4,120.5,4.75", '"7",0,"a, ""b""",,-1.5e3,""']
    data_dir = write_listing_lines(
        tmp_path, generate_corrupted_texts(originals, '",,.-+eE09 \n\\')
    )
    parsed_df = catalog.listing_csv_ingest(spark, data_dir)
    assert_matches_sql(parsed_df, data_dir, catalog_sql.PARSED_LINES)
    assert 500 < parsed_df.filter("malformed").count() < 4500


def test_very_long_csv_lines_are_not_truncated(spark, tmp_path):
    long_field = 'a,""' * 200_000
    lines = [
        f'1,1,"{long_field}",2,80,4',
        f'2,1,"{long_field},2,80,4',
        "3,1,Hill,2,80,4" + "," * 200_000,
    ]
    parsed = sorted(
        catalog.listing_csv_ingest(
            spark, write_listing_lines(tmp_path, lines)
        ).collect()
    )
    assert [(row.listing_id, row.malformed) for row in parsed] == [
        (1, False),
        (None, True),
        (3, True),
    ]
    assert parsed[0].neighbourhood_group_cleansed == 'a,"' * 200_000


def test_batched_libsvm_parser_handles_numeric_limits_and_invalid_lines(spark):
    valid = {
        "007:1e-999 2147483647:-1.5E+2": (2**31 - 1, [2**31 - 1], [-150.0]),
        "1:4.9e-324 2:1.7976931348623157e308": (
            2,
            [1, 2],
            [5e-324, 1.7976931348623157e308],
        ),
        " 3:-0.0 ": (3, [], []),
    }
    invalid = [
        None,
        "",
        " ",
        "0:1",
        "2147483648:1",
        "9" * 400 + ":1",
        "1:1e999",
        "2:1 2:1",
        "1:1\n",
        "1:\u0663",
    ]
    lines_df = create_small_df(
        spark, zip([*valid, *invalid]), "libsvm_features string"
    ).repartition(1)
    expected = {line: (True, *vec) for line, vec in valid.items()} | dict.fromkeys(
        invalid, (False, None, None, None)
    )
    assert {
        row[0]: row[1:] for row in parse_libsvm(lines_df, in_batches=True).collect()
    } == expected


def test_batched_libsvm_parser_matches_default_on_corrupted_lines(spark):
    lines = generate_corrupted_texts(
        ["1:1.0 12:0.25 76:0.0", " 3:-2e-3  40:7 2147483647:1E30 "], ":: .-+eE0019\t"
    )
    lines_df = create_small_df(
        spark, enumerate(lines), "row_id int, libsvm_features string"
    )
    assert sorted(parse_libsvm(lines_df, in_batches=True).collect()) == sorted(
        parse_libsvm(lines_df).collect()
    )


def test_duplicate_tokens_are_validated_once_per_batch(monkeypatch):
    validated_tokens = []
    original_match = pc.match_substring_regex

    def match_spy(tokens, pattern):
        validated_tokens.extend(tokens.to_pylist())
        return original_match(tokens, pattern)

    monkeypatch.setattr(pc, "match_substring_regex", match_spy)
    monkeypatch.setattr(F, "arrow_udf", lambda schema: lambda function: function)
    parsed = parse_libsvm_vector(
        pa.array(["1:1.0 2:0.5 9:0.0", "2:0.5 9:0.0"] * 500)
    ).to_pylist()
    assert [tuple(row.values()) for row in parsed] == [
        (9, [1, 2], [1.0, 0.5]),
        (9, [2], [0.5]),
    ] * 500
    assert validated_tokens == ["1:1.0", "2:0.5", "9:0.0"]
