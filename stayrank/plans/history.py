"""Jobs and reports on the booking history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.operators import history
from stayrank.operators.frames import union_by_name
from stayrank.operators.history import HISTORY_COLUMNS
from stayrank.registry import job
from stayrank.sources.booking_folders import PartitionedBookingsTable
from stayrank.sources.tables import BOOKINGS, BOOKING_EVENTS, GUESTS, LISTINGS
from stayrank.sources.workspace import Workspace

# Each booking number up to this one has its own partition; higher numbers share one overflow partition.
LAST_DEDICATED_PARTITION = 30


@job
def booking_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the numbered booking history and the users table from raw events, quarantining invalid ones.

    Both outputs are named after the input tables they can replace.
    The job fails if per-user booking counts differ between the written history and the source events.
    """
    workspace = Workspace(spark, output_dir)
    incomplete = history.with_missing_field(
        BOOKING_EVENTS.read_raw(spark, data_dir)
    ).dropna(subset="missing_field")
    workspace.replace(incomplete.distinct(), "history/invalid_events")

    events = BOOKING_EVENTS.read(spark, data_dir)
    users = workspace.write(
        history.build_users_table(history.filter_complete_events(events)),
        "history/guests.parquet",
    )
    partition_col = F.least("booking_num", F.lit(LAST_DEDICATED_PARTITION + 1))
    bookings = history.number_bookings(events).withColumn(
        "booking_folder", partition_col
    )
    stored_bookings = workspace.write(
        bookings, "history/bookings.parquet", folders_by="booking_folder"
    )

    mismatch_count = history.find_frequency_mismatches(users, stored_bookings).count()
    if mismatch_count:
        raise RuntimeError(
            f"The stored history disagrees with the feed for {mismatch_count} users."
        )
    return stored_bookings.select(*HISTORY_COLUMNS)


@job
def booking_history_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new events to a copy of the history, continuing booking numbers, day gaps and running averages.

    Events already in the copy are skipped. The users table is then rebuilt from the copy,
    so rerunning the job also recovers from a failure between the two writes.
    """
    workspace = Workspace(spark, output_dir)
    guests = GUESTS.read(spark, data_dir)
    schema = f"{BOOKINGS.schema}, event_id bigint, booked_at timestamp_ntz"
    table = workspace.append_table("appended_history/bookings", schema)
    table.start_from(BOOKINGS.read(spark, data_dir))
    table.write(
        history.build_incremental_bookings(
            table.read(), guests, BOOKING_EVENTS.read(spark, data_dir)
        )
    )

    bookings = table.read()
    active = history.build_users_table(bookings).dropna(subset="last_booked_on")
    workspace.replace(
        union_by_name([active, guests.join(active, "user_id", "left_anti")]),
        "appended_history/users",
    )
    return bookings.select(*HISTORY_COLUMNS)


@job
def booking_rounds_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    restate: Sequence[int] = (2,),
) -> DataFrame:
    """Write the history partitioned by booking number, adding the previous booking's price.

    The partitions listed in ``restate`` are then overwritten individually, as they would be after a correction.
    """
    with_previous = history.with_previous_booking(BOOKINGS.read(spark, data_dir))
    bookings = with_previous.withColumn("last_price", F.col("previous.price")).drop(
        "previous"
    )
    table = PartitionedBookingsTable(Workspace(spark, output_dir), "bookings_by_number")
    table.replace_all(bookings)
    for booking_num in restate:
        table.replace(booking_num, bookings)
    return table.read()


@job
def frequency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guests whose stored frequency does not match their row count in the history."""
    return history.find_frequency_mismatches(
        GUESTS.read(spark, data_dir), BOOKINGS.read_raw(spark, data_dir)
    )


@job
def booking_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the history for duplicates, gaps, unknown users and listings, null prices and incorrect averages."""
    return history.find_booking_problems(
        BOOKINGS.read_raw(spark, data_dir),
        GUESTS.read(spark, data_dir),
        LISTINGS.read(spark, data_dir),
    )


@job
def booking_round_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention by booking number: expected, actual and returning user counts."""
    return history.retention_by_booking_num(
        BOOKINGS.read(spark, data_dir), GUESTS.read(spark, data_dir)
    )
