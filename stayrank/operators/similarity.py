"""Similarity score statistics and similarity-based recommendations from the booking history."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.randomness import SEED, random_key
from stayrank.functions.similarity import (
    ATTRIBUTES,
    NUMERIC_TERMS,
    SCORE_SCALE,
    Similarity,
    Weights,
    quantize_score,
)
from stayrank.operators.frames import summarise
from stayrank.operators.history import get_latest_bookings
from stayrank.operators.neighbours import IS_COMPLETE, PAIR, most_similar, similarity_of
from stayrank.operators.ordering import with_dense_ids
from stayrank.operators.skew import repeat_rows, lookup_join
from stayrank.sources.scratch import materialize

# At this sample size, the standard error of any proportion is at most 0.0005.
SAMPLED_PAIRS = 1_000_000


def attribute_ranges(catalog: DataFrame) -> DataFrame:
    """Return one row per numeric attribute with its count, minimum, maximum and range across listings."""
    range_exprs = [
        f"struct('{name}' AS column_name, count({name}) AS value_count, "
        f"double(min({name})) AS min_value, double(max({name})) AS max_value)"
        for name in NUMERIC_TERMS.values()
    ]
    stats_df = catalog.selectExpr(
        f"array({', '.join(range_exprs)}) AS ranges"
    ).selectExpr("inline(ranges)")
    return stats_df.selectExpr(
        "*", "IF(value_count > 1, max_value - min_value, NULL) AS max_diff"
    )


def score_pairs(
    pairs: DataFrame, catalog: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add similarity score columns to ``pairs``, keeping only pairs with both listings in the catalogue."""
    for side in ("x", "y"):
        join_key = f"listing_id_{side}"
        attributes = catalog.select(
            F.col("listing_id").alias(join_key), F.struct(*ATTRIBUTES).alias(side)
        )
        pairs = lookup_join(pairs, attributes, [join_key])
    return pairs.withColumns(similarity.scores).drop("x", "y")


def score_distribution(
    catalog: DataFrame,
    num_bands: int = 20,
    weights: Weights = Weights(),
    sample_size: int = SAMPLED_PAIRS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the share of all scored pairs in each of ``num_bands`` equal-width score bands.

    Listings are ordered randomly and each is paired with the next few, wrapping around at the end. Every listing
    is therefore sampled equally often and the cost is linear. The result is exact for a small catalogue.
    """
    similarity = similarity_of(catalog, weights)
    complete_df = catalog.filter(IS_COMPLETE).select(
        "listing_id", F.struct(*ATTRIBUTES).alias("x")
    )
    indexed_df = with_dense_ids(
        complete_df,
        [random_key("seating", seed, "listing_id"), "listing_id"],
        "seat",
        0,
    )
    num_listings = indexed_df.count()
    pairs_per_listing = min(
        num_listings // 2, math.ceil(sample_size / max(num_listings, 1))
    )

    left_df = (
        repeat_rows(
            indexed_df.withColumn("partners", F.lit(pairs_per_listing)),
            "partners",
            "step",
            ["seat"],
        )
        .withColumn("other_seat", F.expr(f"(seat + step + 1) % {max(num_listings, 1)}"))
        .filter(f"2 * (step + 1) < {num_listings} OR seat < other_seat")
    )
    pairs = lookup_join(
        left_df,
        indexed_df.selectExpr("seat AS other_seat", "x AS y"),
        ["other_seat"],
        even_keys=True,
    )
    score = quantize_score(similarity.scores["listing_sim"])
    band = (
        F.least(F.floor(score * num_bands / SCORE_SCALE), F.lit(num_bands - 1))
        .cast("int")
        .alias("band")
    )
    counts = summarise(pairs, [band], pairs="count(*)")
    return (
        summarise(
            counts,
            [],
            total="sum(pairs)",
            by_band="map_from_entries(collect_list(struct(band, pairs)))",
        )
        .withColumn("band", F.expr(f"explode(sequence(0, {num_bands - 1}))"))
        .selectExpr(
            "band",
            f"{math.comb(num_listings, 2)}L AS scored_pairs",
            "coalesce(try_element_at(by_band, band), 0) / total AS pair_share",
        )
    )


def find_neighbours_for_listings(
    listing_ids: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Search the full catalogue for the ``k`` nearest neighbours of each ``listing_id`` in ``listing_ids``."""
    query_listings = catalog.join(
        listing_ids.select("listing_id").distinct(), "listing_id", "left_semi"
    )
    return most_similar(catalog, k, subjects=materialize(query_listings, "subjects"))


def similar_to_last_booking(
    bookings: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` listings most similar to each user's most recently booked listing."""
    latest_df = get_latest_bookings(bookings).select("user_id", "listing_id")
    query_df = latest_df.withColumnRenamed("listing_id", "listing_id_x")
    return lookup_join(
        query_df, find_neighbours_for_listings(latest_df, catalog, k), ["listing_id_x"]
    ).selectExpr(
        "user_id",
        "similarity_rank",
        "listing_id_x AS last_listing_id",
        "listing_id_y AS listing_id",
        "listing_sim",
    )


def neighbour_hit_rates(
    transitions: DataFrame, catalog: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """For each cutoff k, compute the share of transitions between different listings that go to a top-k neighbour."""
    pair_counts = summarise(
        transitions.filter("listing_id_x <> listing_id_y"), PAIR, moves="count(*)"
    )
    pair_counts = materialize(pair_counts, "moves")
    ranks = find_neighbours_for_listings(
        pair_counts.selectExpr("listing_id_x AS listing_id"), catalog, max(cutoffs)
    )
    for join_key in PAIR:
        pair_counts = lookup_join(
            pair_counts,
            catalog.selectExpr(f"listing_id AS {join_key}"),
            [join_key],
            "left_semi",
        )
    hits = [
        f"struct({k} AS top_k, coalesce(sum(IF(similarity_rank <= {k}, moves, 0)), 0) AS hits)"
        for k in cutoffs
    ]
    totals = summarise(
        pair_counts.join(ranks.hint("merge"), PAIR, "left"),
        [],
        transitions="coalesce(sum(moves), 0)",
        by_cutoff=f"array({', '.join(hits)})",
    )
    return totals.selectExpr("transitions", "inline(by_cutoff)").selectExpr(
        "top_k", "transitions", "hits", "try_divide(hits, transitions) AS hit_rate"
    )
