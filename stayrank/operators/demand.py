"""Demand metrics per listing and per facet. Bookings are aggregated per listing before joining the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.facets import FACET
from stayrank.operators.catalog import listing_bins
from stayrank.operators.frames import summarise, union_by_name
from stayrank.operators.skew import lookup_join

# HyperLogLog sketches with 2 ** 13 registers have a standard error of about 1.2%.
SKETCH_BITS = 13


def demand_by_listing(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate booking, user and price metrics for every listing that is in the catalogue or was booked."""
    prices = catalog.selectExpr("listing_id", "price AS catalog_price")
    valid_bookings = bookings.filter("listing_id IS NOT NULL").select(
        "user_id", "booking_num", "listing_id", "price"
    )
    per_user = summarise(
        lookup_join(valid_bookings, prices, ["listing_id"], "left"),
        ["listing_id", "user_id"],
        stays="count(*)",
        priced="count(price)",
        paid="sum(price)",
        off_price="count_if(price <> catalog_price)",
    )
    demand = summarise(
        per_user,
        ["listing_id"],
        booking_count="sum(stays)",
        user_count="count(*)",
        repeat_users="count_if(stays > 1)",
        avg_price_paid="try_divide(sum(paid), sum(priced))",
        off_price_bookings="sum(off_price)",
    )
    catalog_listings = prices.selectExpr(
        "listing_id", "true AS in_catalog", "catalog_price"
    )
    count_columns = [
        "booking_count",
        "user_count",
        "repeat_users",
        "off_price_bookings",
    ]
    return (
        catalog_listings.join(demand, "listing_id", "full")
        .fillna(False)
        .fillna(0, count_columns)
    )


def demand_by_facet(bookings: DataFrame, facets: DataFrame) -> DataFrame:
    """Compute listing, booking and user counts and the average price paid for each catalogue facet."""
    per_listing = summarise(
        bookings,
        ["listing_id"],
        stays="count(*)",
        priced="count(price)",
        paid="sum(price)",
    )
    booking_facets = lookup_join(
        bookings.select("user_id", "booking_num", "listing_id"), facets, ["listing_id"]
    )
    return summarise(
        union_by_name(
            [
                facets.join(per_listing, "listing_id", "left"),
                booking_facets.select(*FACET, "user_id").distinct(),
            ]
        ),
        FACET,
        listing_count="count(listing_id)",
        booked_listings="count(stays)",
        booking_count="coalesce(sum(stays), 0)",
        user_count="count(user_id)",
        avg_price_paid="try_divide(sum(paid), sum(priced))",
    )


def monthly_reach(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the event count and approximate distinct user count per month and facet.

    Events are pre-aggregated into one HyperLogLog sketch per month and facet combination. Only the sketches,
    which are far fewer than the events, are then unpivoted to the five facets and merged.
    """
    monthly_events = events.dropna(subset=["user_id", "booked_at"]).selectExpr(
        "event_id",
        "user_id",
        "listing_id",
        "trunc(date(booked_at), 'month') AS booking_month",
    )
    binned = listing_bins(catalog)
    facet_types = binned.drop("listing_id").columns
    sketches = summarise(
        lookup_join(monthly_events, binned, ["listing_id"]),
        ["booking_month", *facet_types],
        events="count(*)",
        users=f"hll_sketch_agg(user_id, {SKETCH_BITS})",
    )
    return summarise(
        sketches.unpivot(["booking_month", "events", "users"], facet_types, *FACET),
        ["booking_month", *FACET],
        booking_count="sum(events)",
        approx_users="hll_sketch_estimate(hll_union_agg(users))",
    )


def daily_totals(events: DataFrame, facets: DataFrame) -> DataFrame:
    """Compute ``booking_count`` and ``price_total`` per day and facet. Unknown listings have a null facet."""
    day = F.to_date("booked_at").alias("booking_day")
    per_listing = summarise(
        events, [day, "listing_id"], stays="count(*)", paid="sum(price)"
    )
    return summarise(
        lookup_join(per_listing, facets, ["listing_id"], "left"),
        ["booking_day", *FACET],
        booking_count="sum(stays)",
        price_total="sum(paid)",
    )
