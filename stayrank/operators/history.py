"""Build each user's numbered booking history from events, update it incrementally and validate it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.operators.frames import unpivot_columns, summarise, union_by_name
from stayrank.operators.ordering import Fold, with_preceding_aggregates
from stayrank.operators.skew import lookup_join

REQUIRED_FIELDS = ["user_id", "listing_id", "price", "booked_at"]
HISTORY_COLUMNS = [
    "user_id",
    "booking_num",
    "event_id",
    "listing_id",
    "price",
    "days_since_last",
    "running_avg_price",
]
AVERAGE_TOLERANCE = 0.001


def with_missing_field(events: DataFrame) -> DataFrame:
    """Add ``missing_field``: the name of each event's first null required field, or null if it is complete."""
    null_checks = [F.when(F.col(name).isNull(), name) for name in REQUIRED_FIELDS]
    return events.withColumn("missing_field", F.coalesce(*null_checks))


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Select ``event_id`` and the required fields, dropping events where any of them is missing."""
    return events.select("event_id", *REQUIRED_FIELDS).dropna()


def _with_running_booking_stats(events: DataFrame) -> DataFrame:
    return with_preceding_aggregates(
        filter_complete_events(events),
        ["user_id"],
        ["booked_at", "event_id"],
        earlier_count=Fold.count(),
        earlier_spend=Fold.sum("price"),
        first_price=Fold.first("price"),
        previous_day=Fold.last("date(booked_at)"),
    ).withColumn("first_price", F.coalesce("first_price", "price"))


def _as_history(
    stats_df: DataFrame, booking_num: str, previous_day: str, opening_total: str
) -> DataFrame:
    derived_cols = {
        "booking_num": F.expr(f"int({booking_num})"),
        "days_since_last": F.expr(
            f"greatest(datediff(date(booked_at), {previous_day}), 0)"
        ),
        "running_avg_price": F.expr(
            f"({opening_total} + earlier_spend) / ({booking_num})"
        ),
    }
    return stats_df.withColumns(derived_cols).select(*HISTORY_COLUMNS, "booked_at")


def number_bookings(events: DataFrame) -> DataFrame:
    """Convert deduplicated events to bookings with a sequence number, gap in days and running average price.

    The average reflects what was known before the booking: the first price plus all earlier prices, divided
    by the booking number. For later bookings, the first price counts twice and the current price is excluded.
    """
    return _as_history(
        _with_running_booking_stats(events),
        "earlier_count + 1",
        "previous_day",
        "first_price",
    )


def build_incremental_bookings(
    history: DataFrame, guests: DataFrame, events: DataFrame
) -> DataFrame:
    """Convert events not yet in ``history`` to bookings, continuing from each user's latest booking.

    If that booking has no ``booked_at``, its date falls back to the guest's ``last_booked_on``.
    """
    new_events = events.join(
        history.select("event_id").dropna(), "event_id", "left_anti"
    )
    latest_bookings = get_latest_bookings(history).join(guests, "user_id", "left")
    latest_bookings = latest_bookings.selectExpr(
        "user_id",
        "booking_num AS last_num",
        "coalesce(date(booked_at), last_booked_on) AS last_day",
        "running_avg_price * booking_num + price AS last_total",
    )
    return _as_history(
        lookup_join(
            _with_running_booking_stats(new_events),
            latest_bookings,
            ["user_id"],
            "left",
        ),
        booking_num="coalesce(last_num, 0) + earlier_count + 1",
        previous_day="coalesce(previous_day, last_day)",
        opening_total="IF(last_num IS NULL, first_price, last_total)",
    )


def build_users_table(bookings: DataFrame) -> DataFrame:
    """Build the users table from timestamped bookings, with each user's booking count and latest booking date."""
    return summarise(
        bookings,
        ["user_id"],
        frequency="int(count(*))",
        last_booked_on="date(max(booked_at))",
    )


def get_latest_bookings(bookings: DataFrame) -> DataFrame:
    """Return each user's booking with the highest ``booking_num``. Duplicate rows don't affect the result."""
    aggregates = {
        name: f"max_by({name}, booking_num)"
        for name in bookings.drop("user_id", "booking_num").columns
    }
    return summarise(
        bookings, ["user_id"], **aggregates, booking_num="max(booking_num)"
    )


def with_previous_booking(bookings: DataFrame) -> DataFrame:
    """Add the user's booking at ``booking_num - 1`` as the struct ``previous``, or null if it is missing.

    Unlike a window, a self-join on user and booking number distributes a long history across all tasks.
    """
    previous = bookings.selectExpr(
        "user_id", "booking_num AS previous_num", "struct(*) AS previous"
    )
    current = bookings.withColumn("previous_num", F.col("booking_num") - 1)
    return current.join(previous, ["user_id", "previous_num"], "left").select(
        *bookings.columns, "previous"
    )


def transitions(bookings: DataFrame) -> DataFrame:
    """Return the listing pairs of consecutive bookings, from ``listing_id_x`` to ``listing_id_y``."""
    pairs = with_previous_booking(bookings).selectExpr(
        "user_id",
        "booking_num",
        "previous.listing_id AS listing_id_x",
        "listing_id AS listing_id_y",
    )
    return pairs.filter("listing_id_x IS NOT NULL AND listing_id_y IS NOT NULL")


def find_frequency_mismatches(users: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the users whose ``frequency`` differs from their row count in ``bookings``, including duplicates."""
    counts = summarise(
        bookings,
        ["user_id"],
        tot_txns="count(*)",
        distinct_bookings="count(DISTINCT booking_num)",
    )
    joined_df = users.select("user_id", "frequency").join(counts, "user_id", "left")
    return joined_df.fillna(0, ["tot_txns", "distinct_bookings"]).filter(
        "frequency IS DISTINCT FROM tot_txns"
    )


def find_booking_problems(
    raw_bookings: DataFrame, guests: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Run data quality checks and return one row per booking and failed check."""
    bookings = with_previous_booking(
        summarise(raw_bookings, raw_bookings.columns, copies="count(*)")
    )
    for lookup_df, key in ((guests, "user_id"), (catalog, "listing_id")):
        bookings = lookup_join(
            bookings, lookup_df.selectExpr(key, f"true AS known_{key}"), [key], "left"
        )
    expected_avg = "(previous.running_avg_price * (booking_num - 1) + previous.price) / booking_num"
    checks = {
        "repeated": "copies > 1",
        "gap_before": "booking_num > 1 AND previous.booking_num IS NULL",
        "unknown_user": "known_user_id IS NULL",
        "unknown_listing": "known_listing_id IS NULL",
        "missing_price": "price IS NULL",
        "wrong_average": f"abs(running_avg_price - IF(booking_num = 1, price, {expected_avg})) > {AVERAGE_TOLERANCE}",
    }
    check_results = unpivot_columns(
        {problem: F.expr(sql) for problem, sql in checks.items()}, "problem", "found"
    )
    return (
        bookings.select("user_id", "booking_num", check_results)
        .filter("found")
        .drop("found")
    )


def retention_by_booking_num(bookings: DataFrame, guests: DataFrame) -> DataFrame:
    """For each booking number, count the users expected to reach it, those who did, and those who booked again."""
    next_bookings = bookings.selectExpr(
        "user_id", "booking_num - 1 AS booking_num", "true AS returned"
    )
    stats_df = summarise(
        bookings.join(next_bookings, ["user_id", "booking_num"], "left"),
        ["booking_num"],
        booked_users="count(*)",
        returning_users="count(returned)",
        avg_gap="avg(days_since_last)",
        avg_price="avg(price)",
    )
    guest_counts = summarise(
        guests.selectExpr("frequency AS booking_num").dropna(),
        ["booking_num"],
        guests="count(*)",
    )
    # Sort guest counts just before the matching booking stats, so the running sum covers frequency >= booking_num.
    order = [F.desc("booking_num"), F.asc_nulls_last("guests")]
    totals = with_preceding_aggregates(
        union_by_name([stats_df, guest_counts]), [], order, due_users=Fold.sum("guests")
    )
    return totals.filter("guests IS NULL").select(
        "booking_num", "due_users", *stats_df.columns[1:]
    )
