"""Build labelled training examples and scoring candidates, each with the user's RFM context."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.randomness import SEED, random_key
from stayrank.functions.rfm import MEASURES
from stayrank.operators.frames import summarise, union_by_name
from stayrank.operators.history import get_latest_bookings
from stayrank.operators.ordering import Fold, with_preceding_aggregates
from stayrank.operators.sampling import draw_listings
from stayrank.operators.skew import lookup_join

# Composite key of an example within its data set.
EXAMPLE_KEY = ["user_id", "listing_id", "label", "frequency"]

NEGATIVES_PER_POSITIVE = 2
CANDIDATES_PER_USER = 99


def rfm_snapshot(bookings: DataFrame) -> DataFrame:
    """Compute the RFM context for each returning user's next booking from their latest booking."""
    return (
        get_latest_bookings(bookings)
        .filter("booking_num > 1")
        .selectExpr(
            "user_id",
            "days_since_last AS recency",
            "booking_num AS frequency",
            "(running_avg_price * booking_num + price) / (booking_num + 1D) AS monetary",
            "listing_id AS last_listing_id",
        )
    )


def positives(bookings: DataFrame) -> DataFrame:
    """Build positive examples from bookings, excluding each user's first because it has no RFM context."""
    return bookings.filter("booking_num > 1 AND listing_id IS NOT NULL").selectExpr(
        "user_id",
        "booking_num - 1 AS frequency",
        "listing_id",
        "1 AS label",
        "days_since_last AS recency",
        "running_avg_price AS monetary",
    )


def negatives(
    bookings: DataFrame,
    guests: DataFrame,
    catalog: DataFrame,
    *,
    ratio: int = NEGATIVES_PER_POSITIVE,
    exclude_first: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``ratio`` negative listings per positive for each guest, excluding that guest's positives.

    A first booking isn't a positive, so its listing may be sampled unless ``exclude_first`` is set.
    """
    positive_df = positives(bookings)
    requests = summarise(positive_df, ["user_id"], positives="count(*)").join(
        guests, "user_id", "left_semi"
    )
    requests = requests.withColumn("wanted", F.col("positives") * ratio)
    samples = draw_listings(
        requests, catalog, "negatives", bookings if exclude_first else positive_df, seed
    )
    return samples.withColumn("label", F.lit(0))


def training_examples(
    bookings: DataFrame,
    guests: DataFrame,
    catalog: DataFrame,
    *,
    ratio: int = NEGATIVES_PER_POSITIVE,
    exclude_first: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Union positives and negatives, giving each negative the RFM context of a random positive of the same user."""
    positive_df = with_preceding_aggregates(
        positives(bookings), ["user_id"], ["frequency"], lender=Fold.count()
    )
    samples = negatives(
        bookings, guests, catalog, ratio=ratio, exclude_first=exclude_first, seed=seed
    )
    context_index = F.pmod(
        random_key("context", seed, "user_id", "draw_no"), F.col("positives")
    )
    contexts = positive_df.select("user_id", "lender", *MEASURES)
    negative_df = samples.withColumn("lender", context_index).join(
        contexts, ["user_id", "lender"]
    )
    dfs = [
        positive_df.selectExpr("*", "frequency + 1 AS example_no"),
        negative_df.selectExpr("*", "draw_no AS example_no"),
    ]
    return union_by_name(dfs).select(
        "user_id", "label", "example_no", "listing_id", *MEASURES
    )


def scoring_candidates(
    bookings: DataFrame,
    catalog: DataFrame,
    *,
    per_user: int = CANDIDATES_PER_USER,
    exclude_booked: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Pair each returning user's current RFM context with ``per_user`` random listings, labelled 0."""
    requests = rfm_snapshot(bookings).select(
        "user_id", *MEASURES, F.lit(per_user).alias("wanted")
    )
    samples = draw_listings(
        requests, catalog, "candidates", bookings if exclude_booked else None, seed
    )
    return samples.selectExpr(
        "user_id",
        "draw_no AS candidate_no",
        "listing_id",
        "0 AS label",
        *MEASURES,
        "pool_size",
    )


def select_holdout_bookings(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hold out each user's latest booking if its listing is in the catalogue and they have an earlier repeat booking."""
    latest = summarise(
        bookings.filter("booking_num > 1"),
        ["user_id"],
        listing_id="max_by(listing_id, booking_num)",
        returned_before="min(booking_num) < max(booking_num)",
        booking_num="max(booking_num)",
    )
    holdout = lookup_join(
        latest.filter("returned_before"),
        catalog.select("listing_id"),
        ["listing_id"],
        "left_semi",
    )
    return holdout.selectExpr(
        "user_id", "booking_num", "listing_id AS target_listing_id"
    )


def backtest_candidates(
    bookings: DataFrame,
    catalog: DataFrame,
    holdout: DataFrame,
    *,
    per_user: int = CANDIDATES_PER_USER,
    seed: int = SEED,
) -> DataFrame:
    """Build scoring candidates with each user's ``holdout`` listing as candidate 0, excluding it from sampling."""
    contexts = rfm_snapshot(bookings).select("user_id", *MEASURES)
    targets = holdout.selectExpr(
        "user_id", "target_listing_id AS listing_id", "0 AS draw_no"
    )
    samples = draw_listings(
        contexts.withColumn("wanted", F.lit(per_user)),
        catalog,
        "candidates",
        targets,
        seed,
    )
    candidates = union_by_name([contexts.join(targets, "user_id"), samples])
    return candidates.selectExpr(
        "user_id", "draw_no AS candidate_no", "listing_id", "0 AS label", *MEASURES
    )


def compute_negative_pool_sizes(
    bookings: DataFrame,
    guests: DataFrame,
    catalog: DataFrame,
    ratio: int = NEGATIVES_PER_POSITIVE,
) -> DataFrame:
    """Compute each guest's negative pool size by subtracting from the catalogue size, without enumerating the pool."""
    user_listings = summarise(
        bookings.filter("listing_id IS NOT NULL"),
        ["user_id", "listing_id"],
        repeats="count_if(booking_num > 1)",
    )
    per_user = summarise(
        lookup_join(
            user_listings,
            catalog.selectExpr("listing_id", "true AS known"),
            ["listing_id"],
            "left",
        ),
        ["user_id"],
        positives="sum(repeats)",
        removed="count_if(known AND repeats > 0)",
        only_first="count_if(known AND repeats = 0)",
    )
    catalog_size = catalog.agg(F.count("*")).scalar()
    return (
        guests.join(per_user, "user_id", "left")
        .fillna(0)
        .withColumn("pool_size", catalog_size - F.col("removed"))
        .selectExpr(
            "user_id",
            "positives",
            "pool_size",
            f"least({ratio} * positives, pool_size) AS negatives",
            f"greatest({ratio} * positives - pool_size, 0) AS shortfall",
            "only_first > 0 AS first_in_pool",
        )
    )


def audit_examples(raw_examples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute data quality metrics per data set: duplicates, label conflicts, invalid context and unknown listings."""
    examples = summarise(
        raw_examples,
        ["data_set", *EXAMPLE_KEY, "recency", "monetary"],
        copies="count(*)",
    )
    per_interaction = summarise(
        examples,
        ["data_set", "user_id", "listing_id", "frequency"],
        copies="sum(copies)",
        labels="count(*)",
        booked="sum(label)",
        missing="count_if(recency IS NULL OR monetary IS NULL)",
        below_zero="count_if(least(recency, frequency, monetary) < 0)",
    )
    return summarise(
        lookup_join(
            per_interaction,
            catalog.selectExpr("listing_id", "true AS known"),
            ["listing_id"],
            "left",
        ),
        ["data_set"],
        raw_rows="sum(copies)",
        examples="sum(labels)",
        user_count="count(DISTINCT user_id)",
        positives="sum(booked)",
        negatives_per_positive="try_divide(sum(labels - booked), sum(booked))",
        conflicts="count_if(labels > 1)",
        missing_context="sum(missing)",
        negative_context="sum(below_zero)",
        unknown_listings="sum(IF(known, 0, labels))",
    )
