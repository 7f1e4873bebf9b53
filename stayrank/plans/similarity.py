"""Jobs and reports on listing similarity."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.similarity import SCORE_COLUMNS, Weights
from stayrank.operators import graph, similarity
from stayrank.operators.catalog import get_listing_upserts
from stayrank.operators.history import transitions
from stayrank.operators.neighbours import (
    IS_COMPLETE,
    NEIGHBOURS,
    PAIR,
    most_similar,
    pairs_above,
    similarity_of,
)
from stayrank.operators.skew import lookup_join
from stayrank.plans.catalog import read_parsed_lines
from stayrank.registry import job
from stayrank.sources.scratch import materialize
from stayrank.sources.tables import BOOKINGS, LISTINGS
from stayrank.sources.workspace import Workspace

_RANKED_PAIR_COLUMNS = [*PAIR, "listing_sim", "similarity_rank"]


@job
def listing_similarity_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = NEIGHBOURS,
    weights: Sequence[float] = astuple(Weights()),
    single_file: bool = False,
) -> DataFrame:
    """Write each listing's k nearest neighbours, with the similarity score and its five components.

    ``weights`` is ordered as superhost, neighbourhood, accommodates, price and rating.
    """
    neighbours = most_similar(
        LISTINGS.read(spark, data_dir), k, weights=Weights.of(weights)
    )
    # Use repartition instead of coalesce so that only the write runs in a single task.
    neighbours = neighbours.repartition(1) if single_file else neighbours
    return Workspace(spark, output_dir).write(neighbours, "similar_listings")


@job
def similarity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of each numeric attribute, which is used to normalize its differences."""
    return similarity.attribute_ranges(LISTINGS.read(spark, data_dir))


@job
def near_identical_listings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9999
) -> DataFrame:
    """Find potential duplicate listings: all pairs with a similarity of at least ``threshold``."""
    pairs = pairs_above(LISTINGS.read(spark, data_dir), threshold)
    return pairs.drop("superhost_sim", "neighbourhood_sim")


@job
def similarity_distribution(
    spark: SparkSession, data_dir: str, *, bands: int = 20
) -> DataFrame:
    """Estimate the distribution of pairwise similarity scores, for tuning weights and thresholds."""
    return similarity.score_distribution(LISTINGS.read(spark, data_dir), bands)


@job
def similar_listings_reweighted(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    weights: Sequence[float] = (1.0, 1.0, 4.0, 10.0, 4.0),
) -> DataFrame:
    """Rank similar listings with custom weights, by default favouring price and size over location.

    ``weights`` is ordered as superhost, neighbourhood, accommodates, price and rating.
    """
    return most_similar(
        LISTINGS.read(spark, data_dir), k, weights=Weights.of(weights)
    ).select(*_RANKED_PAIR_COLUMNS)


@job
def similar_listings_in_neighbourhood(
    spark: SparkSession, data_dir: str, *, k: int = NEIGHBOURS
) -> DataFrame:
    """Rank each listing's most similar listings within its own neighbourhood."""
    listings = LISTINGS.read(spark, data_dir)
    neighbourhoods = listings.selectExpr(
        "listing_id AS listing_id_x", "neighbourhood_group_cleansed AS neighbourhood"
    )
    neighbours = most_similar(listings, k, within=["neighbourhood"])
    enriched = lookup_join(neighbours, neighbourhoods, ["listing_id_x"], even_keys=True)
    return enriched.select(*PAIR, "neighbourhood", "listing_sim", "similarity_rank")


@job
def similar_listings_approx(
    spark: SparkSession, data_dir: str, *, k: int = NEIGHBOURS
) -> DataFrame:
    """Rank similar listings, excluding null scores, for catalogs too large for an all-pairs comparison.

    The results are exact: the pruned search is cheap enough that no approximation is needed.
    """
    listings = LISTINGS.read(spark, data_dir)
    neighbours = most_similar(listings, k, subjects=listings.filter(IS_COMPLETE))
    scored = neighbours.filter("listing_sim IS NOT NULL")
    return scored.select(
        "listing_id_x", "similarity_rank", "listing_id_y", "listing_sim"
    )


@job
def new_listing_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = NEIGHBOURS
) -> DataFrame:
    """Find the k most similar existing listings for each new listing, without updating stored results."""
    listings = LISTINGS.read(spark, data_dir)
    upserts = get_listing_upserts(read_parsed_lines(spark, data_dir))
    new_listings = materialize(
        upserts.join(listings, "listing_id", "left_anti"), "newcomers"
    )
    return most_similar(listings, k, subjects=new_listings).select(
        *_RANKED_PAIR_COLUMNS
    )


@job
def next_similar_listings(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Recommend the k listings most similar to each user's last booked listing."""
    bookings = BOOKINGS.read_raw(spark, data_dir)
    return similarity.similar_to_last_booking(
        bookings, LISTINGS.read(spark, data_dir), k
    )


@job
def booking_transition_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between the listings in each user's consecutive bookings."""
    listings = LISTINGS.read(spark, data_dir)
    booking_transitions = transitions(BOOKINGS.read(spark, data_dir))
    scored = similarity.score_pairs(
        booking_transitions, listings, similarity_of(listings)
    )
    return scored.select("user_id", "booking_num", *PAIR, *SCORE_COLUMNS)


@job
def similarity_hit_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[int] = (1, 5, 10, 20, 50, 100),
) -> DataFrame:
    """Measure how often a user's next booking is among the previous listing's nearest neighbours."""
    booking_transitions = transitions(BOOKINGS.read(spark, data_dir))
    return similarity.neighbour_hit_rates(
        booking_transitions, LISTINGS.read(spark, data_dir), cutoffs
    )


@job
def similar_listing_groups(
    spark: SparkSession, data_dir: str, *, links: int = graph.EDGES_PER_LISTING
) -> DataFrame:
    """Group listings into connected components of the mutual k-NN graph, for diversifying recommendations."""
    listings = LISTINGS.read(spark, data_dir)
    return graph.find_mutual_components(
        graph.build_knn_edges(listings, links), listings
    )


@job
def multi_hop_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    links: int = graph.EDGES_PER_LISTING,
    max_hops: int = 4,
) -> DataFrame:
    """Expand each user's candidate set by traversing the k-NN graph from their last booked listing."""
    edges = graph.build_knn_edges(LISTINGS.read(spark, data_dir), links)
    return graph.find_graph_candidates(
        BOOKINGS.read_raw(spark, data_dir), edges, max_hops
    )
