"""Tests for the output and rerun behaviour of the booking history jobs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stayrank.operators import history as operators
from stayrank.plans import history, history_sql
from stayrank.sources.booking_folders import PartitionedBookingsTable
from stayrank.sources.tables import BOOKINGS, BOOKING_EVENTS, GUESTS
from stayrank.sources.workspace import Workspace
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    query_rows,
    write_table,
)

RECEIVED_AT = datetime(2024, 6, 1)
THREE_BOOKING_EVENTS = [
    (9, 1, 10, 100.0, datetime(2024, 1, 1, 23, 59), RECEIVED_AT, None),
    (7, 1, 11, 40.0, datetime(2024, 1, 2, 0, 1), RECEIVED_AT, None),
    (8, 1, 12, 900.0, datetime(2024, 1, 2, 0, 1), RECEIVED_AT, None),
    (6, 1, None, None, datetime(2024, 1, 1), RECEIVED_AT, None),
]


def test_rerun_overwrites_history_users_and_invalid_events(spark, odd_dir, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "output"))
    history.booking_history_job(spark, odd_dir, workspace.root)
    assert (
        len(list(tmp_path.glob("output/history/bookings.parquet/booking_folder=*")))
        == 31
    )

    data_dir = write_table(tmp_path / "input", BOOKING_EVENTS, THREE_BOOKING_EVENTS * 2)
    history_df = history.booking_history_job(spark, data_dir, workspace.root)
    expected = [
        (1, 1, 9, 10, 100.0, 0, 100.0),
        (1, 2, 7, 11, 40.0, 1, 100.0),
        (1, 3, 8, 12, 900.0, 0, 80.0),
    ]
    assert_same_rows(history_df.collect(), expected)
    bookings_df = BOOKINGS.read(spark, workspace.path("history"))
    assert_same_rows(bookings_df.collect(), [row[:2] + row[3:] for row in expected])
    assert GUESTS.read(spark, workspace.path("history")).collect() == [
        (1, 3, date(2024, 1, 2))
    ]
    assert workspace.read("history/invalid_events").select(
        "event_id", "missing_field"
    ).collect() == [(6, "listing_id")]


def test_history_job_fails_when_rows_are_dropped(spark, tmp_path, monkeypatch):
    number_bookings = operators.number_bookings
    monkeypatch.setattr(
        operators,
        "number_bookings",
        lambda events: number_bookings(events.filter("event_id > 7")),
    )
    with pytest.raises(RuntimeError, match="disagrees"):
        history.booking_history_job(
            spark, write_table(tmp_path, BOOKING_EVENTS, THREE_BOOKING_EVENTS)
        )


def test_incremental_and_repeated_appends_match_single_append(spark, odd_dir, tmp_path):
    data_dir = write_table(tmp_path / "input", BOOKINGS, make_edge_case_rows(BOOKINGS))
    write_table(data_dir, GUESTS, make_edge_case_rows(GUESTS))
    events = make_edge_case_rows(BOOKING_EVENTS)
    early_events = [
        event for event in events if event[4] and event[4] < datetime(2024, 5, 1)
    ]
    for batch in (early_events, events, []):
        write_table(data_dir, BOOKING_EVENTS, batch)
        history_df = history.booking_history_append(
            spark, data_dir, str(tmp_path / "output")
        )
    assert_matches_sql(history_df, odd_dir, history_sql.APPENDED_HISTORY)

    frequencies = dict(query_rows(odd_dir, "SELECT user_id, frequency FROM guests"))
    query = f"SELECT user_id, count(*) FROM ({history_sql.APPENDED_HISTORY}) GROUP BY 1 HAVING count(event_id) > 0"
    frequencies.update(query_rows(odd_dir, query))
    users_df = spark.read.parquet(str(tmp_path / "output/appended_history/users"))
    assert_same_rows(
        users_df.select("user_id", "frequency").collect(), frequencies.items()
    )


def test_booking_partitions_are_read_and_overwritten_independently(spark, tmp_path):
    rows = [
        (user_id, number, 10, 50.0 * number, 1, None)
        for user_id in (1, 2)
        for number in (1, 2, 3)
    ]
    workspace = Workspace(spark, str(tmp_path / "output"))
    history.booking_rounds_store(
        spark, write_table(tmp_path / "input", BOOKINGS, rows), workspace.root
    )
    table = PartitionedBookingsTable(workspace, "bookings_by_number")

    assert (
        "last_price" not in workspace.read("bookings_by_number/booking_num=1").columns
    )
    assert_same_rows(
        table.read(1).collect(),
        [(user_id, 1, 10, 50.0, 1, None, None) for user_id in (1, 2)],
    )
    assert all("booking_num=3" in path for path in table.read(3).inputFiles())

    old_mtimes = get_file_mtimes(workspace.root)
    table.replace(
        2, table.read(3).filter("user_id = 1").withColumn("booking_num", F.lit(2))
    )
    changed_partitions = {
        path.parent.name
        for path, _ in old_mtimes.items() ^ get_file_mtimes(workspace.root).items()
    }
    assert changed_partitions == {"booking_num=2"}
    assert table.read(2).collect() == [(1, 2, 10, 150.0, 1, None, 100.0)]


def test_extreme_booking_numbers_get_separate_partitions(spark, tmp_path):
    booking_nums = (-1, 0, 1, 1000, 1001, 1002, 3_000_000)
    workspace = Workspace(spark, str(tmp_path / "output"))
    data_dir = write_table(
        tmp_path / "input",
        BOOKINGS,
        [(1, number, 10, 50.0, 1, None) for number in booking_nums],
    )
    bookings_df = history.booking_rounds_store(
        spark, data_dir, workspace.root, restate=(2, 1001, 9_000_000)
    )
    assert_matches_sql(bookings_df, data_dir, history_sql.BOOKINGS_WITH_LAST_PRICE)

    table = PartitionedBookingsTable(workspace, "bookings_by_number")
    old_mtimes = get_file_mtimes(workspace.root)
    table.replace(
        1001,
        table.read(1000).withColumns(
            {"booking_num": F.lit(1001), "price": F.lit(70.0)}
        ),
    )
    changed_partitions = {
        path.parent.name
        for path, _ in old_mtimes.items() ^ get_file_mtimes(workspace.root).items()
    }
    assert changed_partitions == {"booking_num=1001"}
    assert table.read(1001).collect() == [(1, 1001, 10, 70.0, 1, None, None)]
    assert all("booking_num=1002" in path for path in table.read(1002).inputFiles())
