"""Streaming jobs for booking events.

Events and their duplicates can arrive arbitrarily late. A watermark would drop late events or let
duplicates through, so these jobs use no watermark and keep every event ID in the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.facets import FACET
from stayrank.operators.catalog import listing_facets
from stayrank.operators.demand import daily_totals
from stayrank.operators.frames import summarise, union_by_name
from stayrank.operators.history import filter_complete_events, with_missing_field
from stayrank.operators.ordering import top_k
from stayrank.registry import job
from stayrank.sources.tables import BOOKING_EVENTS, LISTINGS
from stayrank.sources.workspace import Workspace
from stayrank.streaming.batches import FILES_PER_BATCH, run_batches

LATE_AFTER_HOURS = 24

_RFM_COLUMNS = [
    "user_id",
    "recency",
    "frequency",
    "monetary",
    "last_listing_id",
    "last_booked_at",
]

# A fixed-size, mergeable aggregate of a user's events, sufficient to compute their RFM metrics.
_SUMMARY_COLUMNS = ["user_id", "frequency", "spend", "earliest", "latest"]

_USERS_SCHEMA = (
    "user_id bigint, recency int, frequency int, monetary double, last_listing_id bigint, "
    "last_booked_at timestamp_ntz, spend double, "
    "earliest struct<booked_at: timestamp_ntz, event_id: bigint, price: double>, "
    "latest array<struct<booked_at: timestamp_ntz, event_id: bigint, listing_id: bigint>>"
)
_DAYS_SCHEMA = (
    "booking_day date, metadata_type string, metadata_value string, booking_count bigint, avg_price double, "
    "price_total double"
)


def _read_deduplicated_booking_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return filter_complete_events(
        BOOKING_EVENTS.stream(spark, data_dir, files_per_batch)
    ).dropDuplicates(["event_id"])


@job
def stream_booking_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Deduplicate and ingest booking events, flagging late events and quarantining incomplete ones."""
    workspace = Workspace(spark, output_dir)
    schema = f"{BOOKING_EVENTS.schema}, missing_field string, is_late boolean"
    accepted_table = workspace.append_table("booking_ingest/accepted", schema)
    quarantine_table = workspace.append_table("booking_ingest/quarantine", schema)

    def write_batch(events_df: DataFrame, batch_id: int) -> None:
        accepted_table.write(events_df.filter("missing_field IS NULL"), batch_id)
        quarantine_table.write(events_df.filter("missing_field IS NOT NULL"), batch_id)

    is_late = F.expr(
        f"coalesce(received_at > booked_at + INTERVAL {LATE_AFTER_HOURS} HOURS, false)"
    )
    deduplicated_df = BOOKING_EVENTS.stream(
        spark, data_dir, files_per_batch
    ).dropDuplicates(["event_id"])
    validated_df = with_missing_field(deduplicated_df).withColumn("is_late", is_late)
    run_batches(validated_df, workspace, "booking_ingest", write_batch, follow)
    return union_by_name([accepted_table.read(), quarantine_table.read()]).drop(
        "received_at", "note"
    )


def _to_booking_summaries(events_df: DataFrame) -> DataFrame:
    return events_df.selectExpr(
        "user_id",
        "1 AS frequency",
        "price AS spend",
        "struct(booked_at, event_id, price) AS earliest",
        "array(struct(booked_at, event_id, listing_id)) AS latest",
    )


def _merge_summaries_with_rfm(summaries_df: DataFrame) -> DataFrame:
    aggregations = {
        "frequency": "int(sum(frequency))",
        "spend": "sum(spend)",
        "earliest": "min(earliest)",
    }
    recent_events_df = top_k(
        summaries_df.select("user_id", F.explode("latest").alias("event")),
        ["user_id"],
        [F.desc("event")],
        2,
    )
    latest_df = summarise(
        recent_events_df, ["user_id"], latest="sort_array(collect_list(event), false)"
    )
    merged_df = summarise(summaries_df, ["user_id"], **aggregations).join(
        latest_df, "user_id"
    )
    return merged_df.selectExpr(
        "*",
        "datediff(date(latest[0].booked_at), date(get(latest, 1).booked_at)) AS recency",
        "(earliest.price + spend) / (frequency + 1D) AS monetary",
        "latest[0].listing_id AS last_listing_id",
        "latest[0].booked_at AS last_booked_at",
    )


@job
def stream_user_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update RFM metrics for returning users. Bookings may arrive out of order."""
    workspace = Workspace(spark, output_dir)
    users_table = workspace.upsert_table("user_rfm/users", _USERS_SCHEMA, ["user_id"])

    def write_batch(events_df: DataFrame, batch_id: int) -> None:
        existing_df = users_table.read_matching(events_df, batch_id).select(
            *_SUMMARY_COLUMNS
        )
        users_table.write(
            _merge_summaries_with_rfm(
                union_by_name([_to_booking_summaries(events_df), existing_df])
            ),
            batch_id,
        )

    run_batches(
        _read_deduplicated_booking_stream(spark, data_dir, files_per_batch),
        workspace,
        "user_rfm",
        write_batch,
        follow,
    )
    return users_table.read().filter("frequency > 1").select(*_RFM_COLUMNS)


@job
def stream_facet_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the booking count and average price per facet and booking date."""
    workspace = Workspace(spark, output_dir)
    facets_df = listing_facets(LISTINGS.read(spark, data_dir))
    daily_table = workspace.upsert_table(
        "facet_bookings/days", _DAYS_SCHEMA, ["booking_day"]
    )

    def write_batch(events_df: DataFrame, batch_id: int) -> None:
        existing_df = daily_table.read_matching(
            events_df.selectExpr("date(booked_at) AS booking_day"), batch_id
        )
        updated_df = summarise(
            union_by_name([daily_totals(events_df, facets_df), existing_df]),
            ["booking_day", *FACET],
            booking_count="sum(booking_count)",
            avg_price="sum(price_total) / sum(booking_count)",
            price_total="sum(price_total)",
        )
        daily_table.write(updated_df, batch_id)

    run_batches(
        _read_deduplicated_booking_stream(spark, data_dir, files_per_batch),
        workspace,
        "facet_bookings",
        write_batch,
        follow,
    )
    return daily_table.read().drop("price_total")
