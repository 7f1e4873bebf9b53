"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries or restarts."""

import pytest

from stayrank.sources import tables
from stayrank.sources.versioned import AppendTable
from stayrank.streaming import bookings, catalog, recommendations, results_sql
from tests.odd_tables import make_edge_case_rows
from tests.support import assert_matches_sql, write_table

STREAMS = {
    bookings.stream_booking_ingest: (
        tables.BOOKING_EVENTS,
        results_sql.VALIDATED_EVENTS,
    ),
    bookings.stream_user_rfm: (tables.BOOKING_EVENTS, results_sql.RFM_FROM_EVENTS),
    bookings.stream_facet_bookings: (
        tables.BOOKING_EVENTS,
        results_sql.DAILY_FACET_BOOKINGS,
    ),
    catalog.stream_catalog_facets: (tables.LISTING_LINES, results_sql.MERGED_FACETS),
    recommendations.stream_fm_scoring: (
        tables.LIBSVM_ROWS,
        results_sql.TOP_SCORED_ROWS,
    ),
    recommendations.stream_top_recommendations: (
        tables.SCORE_LOG,
        results_sql.LATEST_RUN_RECOMMENDATIONS,
    ),
}

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_single_micro_batch_matches_batch_result(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, STREAMS[job][1])


@parametrize_streams
def test_stream_recovers_from_crash_and_processes_late_files(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    source_table, expected_sql = STREAMS[job]
    rows = make_edge_case_rows(source_table)
    data_dir = write_table(
        tmp_path / "input", source_table, rows[len(rows) // 3 :], files=2
    )
    for table in (tables.LISTINGS, tables.MODEL_TERMS):
        write_table(data_dir, table, make_edge_case_rows(table))
    original_write = AppendTable.write

    def write_and_crash(table, changes, batch):
        original_write(table, changes, batch)
        if batch == 2:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(AppendTable, "write", write_and_crash)
        job(spark, data_dir, str(tmp_path / "output"), files_per_batch=1)

    write_table(data_dir, source_table, rows[: len(rows) // 3])
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path / "output"), files_per_batch=1),
        odd_dir,
        expected_sql,
    )


@pytest.mark.parametrize(
    ("job", "quarantine", "count"),
    [
        (catalog.stream_catalog_facets, "catalog_facets", 12),
        (recommendations.stream_fm_scoring, "live_scoring", 16),
    ],
    ids=["catalogue lines", "LIBSVM lines"],
)
def test_malformed_lines_are_quarantined(
    spark, odd_dir, tmp_path, job, quarantine, count
):
    job(spark, odd_dir, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / quarantine / "quarantine")).count() == count
    )


def test_booking_ingest_uses_rocksdb_state_store_without_leaking_config(
    spark, odd_dir, tmp_path
):
    bookings.stream_booking_ingest(spark, odd_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "booking_ingest/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
