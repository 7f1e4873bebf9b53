"""Test the catalog jobs' persisted output and the results that the reference SQL does not determine."""

import math
from collections import Counter

from stayrank.operators.catalog import listing_bins
from stayrank.operators.frames import create_small_df
from stayrank.plans import catalog, catalog_sql
from stayrank.sources.tables import LISTINGS, LISTING_LINES
from tests.odd_tables import make_edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows, query_rows, write_table


def test_listing_bins_at_boundary_values(spark):
    cases = [
        ((None, None, None), (None, "null", "null")),
        ((0, -0.01, -1.0), ("0", "500+", "0-1")),
        ((10, 0.0, 1.99), ("10", "0-50", "0-1")),
        ((11, 50.99, 2.0), ("+10", "0-50", "2-3")),
        ((1, 50.995, 4.0), ("1", "51-100", "4-4.3")),
        ((1, 200.99, 4.4), ("1", "101-200", "4.4-4.8")),
        ((1, 300.99, 4.9), ("1", "201-300", "4.9-5.0")),
        ((1, 500.99, 5.0), ("1", "301-500", "4.9-5.0")),
        ((1, 501.0, 5.01), ("1", "500+", "out_of_range")),
    ]
    rows = [
        (listing_id, 1, "Hill", *values) for listing_id, (values, _) in enumerate(cases)
    ]
    binned = sorted(
        listing_bins(create_small_df(spark, rows, LISTINGS.schema)).collect()
    )
    assert [(row.accommodates, row.price_bin, row.rating_bin) for row in binned] == [
        bins for _, bins in cases
    ]


def test_ingest_quarantines_malformed_lines_with_raw_text_and_file_name(
    spark, odd_dir, tmp_path
):
    parsed_df = catalog.listing_csv_ingest(spark, odd_dir, str(tmp_path))
    malformed_by_id = dict(parsed_df.select("line_id", "malformed").collect())
    quarantined_df = spark.read.parquet(str(tmp_path / "deliveries/quarantine"))
    expected = [
        line
        for line in make_edge_case_rows(LISTING_LINES)
        if malformed_by_id.get(line[0])
    ]
    assert_same_rows(
        quarantined_df.select(
            "line_id", "file_name", "exported_at", "line_text"
        ).collect(),
        expected,
    )
    accepted = (
        spark.read.parquet(str(tmp_path / "deliveries/accepted"))
        .filter("listing_id >= 300")
        .collect()
    )
    assert {row.listing_id for row in accepted} == {300, 301, 302, 303, 312, 313}


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    lines = sorted(make_edge_case_rows(LISTING_LINES), key=lambda line: line[2])
    midpoint = len(lines) // 2
    for batch_index, batch in enumerate([lines[midpoint:], lines[:midpoint], lines]):
        input_dir = write_table(tmp_path / f"input-{batch_index}", LISTING_LINES, batch)
        write_table(input_dir, LISTINGS, make_edge_case_rows(LISTINGS))
        merged_df = catalog.catalog_upsert(spark, input_dir, str(tmp_path / "output"))
        if batch_index:
            assert_matches_sql(merged_df, odd_dir, catalog_sql.MERGED_CATALOG)
    assert (
        spark.read.schema("listing_id bigint")
        .parquet(str(tmp_path / "output/catalog/batch=3"))
        .count()
        == 0
    )


def test_sampling_rate_is_uniform_across_strata(spark, large_dir):
    listings = sorted(query_rows(large_dir, "FROM listings"))
    sampled_ids = {
        row.source_listing_id
        for row in catalog.catalog_sample_rekey(spark, large_dir).collect()
    }
    stratum_sizes = Counter()
    sample_counts = Counter()
    for index, (listing_id, _, neighbourhood, *_) in enumerate(listings):
        for stratum in (
            "all",
            ("half", 2 * index // len(listings)),
            ("neighbourhood", neighbourhood),
        ):
            stratum_sizes[stratum] += 1
            sample_counts[stratum] += listing_id in sampled_ids
    for stratum, size in stratum_sizes.items():
        assert (
            abs(sample_counts[stratum] - 0.05 * size)
            <= 4 * math.sqrt(0.0475 * size) + 1
        ), stratum


def test_sample_is_deterministic_and_round_trips_as_listings_table(
    spark, odd_dir, odd_dir_in_one_file, tmp_path
):
    sample = sorted(
        catalog.catalog_sample_rekey(
            spark, odd_dir, str(tmp_path), fraction=0.9
        ).collect()
    )
    assert sample == sorted(
        catalog.catalog_sample_rekey(spark, odd_dir_in_one_file, fraction=0.9).collect()
    )
    source_ids = sorted(row.source_listing_id for row in sample)
    attributes_by_id = {row[0]: row[1:] for row in make_edge_case_rows(LISTINGS)}
    assert sample == [
        (new_id, *attributes_by_id[source_id], source_id)
        for new_id, source_id in enumerate(source_ids, 1)
    ]
    assert_same_rows(
        LISTINGS.read(spark, str(tmp_path / "catalog_sample")).collect(),
        [row[:-1] for row in sample],
    )


def test_approximate_reach_is_within_tolerance_of_exact_count(spark, large_dir):
    exact_counts = {
        row[:3]: row[3:]
        for row in query_rows(large_dir, catalog_sql.EXACT_MONTHLY_REACH)
    }
    estimates = catalog.facet_reach_approx(spark, large_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        n_bookings, n_users = exact_counts[row[:3]]
        assert row.booking_count == n_bookings
        assert row.approx_users >= 1
        assert abs(row.approx_users - n_users) <= 0.05 * n_users + 1
