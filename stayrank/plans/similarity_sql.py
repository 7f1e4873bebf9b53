"""Brute-force DuckDB reference queries that the tests compare with the output of the similarity jobs."""

from stayrank.plans.catalog_sql import MERGED_CATALOG

_DEFAULT_SCORE = (
    "0.20::DOUBLE * superhost_sim + 0.25::DOUBLE * neighbourhood_sim + 0.10 * accommodates_sim"
    " + 0.35 * price_sim + 0.10 * rating_sim"
)
_PRICE_WEIGHTED_SCORE = "(superhost_sim + neighbourhood_sim + 4 * accommodates_sim + 10 * price_sim + 4 * rating_sim) / 20"


def _numeric_similarity_sql(column: str) -> str:
    value_range = f"(SELECT max({column})::DOUBLE - min({column}) FROM listings)"
    return f"1 - abs(x.{column}::DOUBLE - y.{column}) / IF({value_range} = 0, 'inf'::DOUBLE, {value_range})"


def _scored_pairs_sql(left_table: str = "listings", score: str = _DEFAULT_SCORE) -> str:
    return f"""
    SELECT listing_id_x, listing_id_y, {score} AS listing_sim, * EXCLUDE (listing_id_x, listing_id_y)
    FROM (
        SELECT x.listing_id AS listing_id_x, y.listing_id AS listing_id_y,
            IF(x.host_is_superhost = y.host_is_superhost, 1, 0) AS superhost_sim,
            IF(x.neighbourhood_group_cleansed = y.neighbourhood_group_cleansed, 1, 0) AS neighbourhood_sim,
            {_numeric_similarity_sql("accommodates")} AS accommodates_sim, {_numeric_similarity_sql("price")} AS price_sim,
            {_numeric_similarity_sql("review_scores_rating")} AS rating_sim
        FROM {left_table} x, listings y)
    """


def _top_k_pairs_sql(pairs_sql: str, k: int) -> str:
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY listing_id_x ORDER BY round(listing_sim, 9) DESC NULLS LAST, listing_id_y
    )::INT AS similarity_rank
    FROM ({pairs_sql}) WHERE listing_id_x <> listing_id_y QUALIFY similarity_rank <= {k}
    """


_LAST_BOOKED_LISTINGS = """
SELECT user_id, listing_id FROM bookings
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY booking_num DESC) = 1
"""

_SIMILARITY_EDGES = f"""
SELECT listing_id_x AS source, listing_id_y AS target FROM ({_top_k_pairs_sql(_scored_pairs_sql(), 3)})
WHERE listing_sim IS NOT NULL
"""

SIMILAR_LISTINGS = _top_k_pairs_sql(_scored_pairs_sql(), 100)

SCORED_SIMILAR_LISTINGS = f"""
SELECT listing_id_x, similarity_rank, listing_id_y, listing_sim FROM ({SIMILAR_LISTINGS})
WHERE listing_sim IS NOT NULL
"""

REWEIGHTED_SIMILAR_LISTINGS = f"""
SELECT listing_id_x, listing_id_y, listing_sim, similarity_rank
FROM ({_top_k_pairs_sql(_scored_pairs_sql(score=_PRICE_WEIGHTED_SCORE), 10)})
"""

SIMILAR_LISTINGS_IN_NEIGHBOURHOOD = f"""
SELECT listing_id_x, listing_id_y, neighbourhood_group_cleansed AS neighbourhood, listing_sim, similarity_rank
FROM ({_top_k_pairs_sql(f"FROM ({_scored_pairs_sql()}) WHERE neighbourhood_sim = 1", 100)})
JOIN listings ON listing_id = listing_id_x
"""

NEW_LISTING_NEIGHBOURS = f"""
WITH newcomers AS (FROM ({MERGED_CATALOG}) WHERE outcome = 'inserted')
SELECT listing_id_x, listing_id_y, listing_sim, similarity_rank
FROM ({_top_k_pairs_sql(_scored_pairs_sql("newcomers"), 100)})
"""

NEAR_IDENTICAL_LISTINGS = f"""
SELECT * EXCLUDE (superhost_sim, neighbourhood_sim) FROM ({_scored_pairs_sql()})
WHERE listing_id_x < listing_id_y AND round(listing_sim, 9) >= 0.9999
"""

ATTRIBUTE_RANGES = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count({column}) AS value_count, min({column})::DOUBLE AS min_value,
        max({column})::DOUBLE AS max_value,
        (SELECT max(abs(x.{column}::DOUBLE - y.{column})) FROM listings x, listings y
         WHERE x.listing_id <> y.listing_id) AS max_diff
    FROM listings
    """ for column in ("accommodates", "price", "review_scores_rating"))

EXACT_SCORE_DISTRIBUTION = f"""
WITH scores AS (
    SELECT round(listing_sim, 9) AS score FROM ({_scored_pairs_sql()})
    WHERE listing_id_x < listing_id_y AND listing_sim IS NOT NULL
)
SELECT band::INT AS band, (SELECT count(*) FROM scores) AS scored_pairs,
    count(score) / (SELECT nullif(count(*), 0) FROM scores) AS pair_share
FROM range(20) bands(band)
LEFT JOIN scores ON score >= band / 20 AND (score < (band + 1) / 20 OR band = 19)
GROUP BY band
"""

SIMILAR_TO_LAST_BOOKING = f"""
SELECT user_id, similarity_rank, listing_id_x AS last_listing_id, listing_id_y AS listing_id, listing_sim
FROM ({_LAST_BOOKED_LISTINGS}) last JOIN ({SIMILAR_LISTINGS}) ON listing_id_x = last.listing_id
WHERE similarity_rank <= 10
"""

TRANSITION_SIMILARITY = f"""
SELECT DISTINCT later.user_id, later.booking_num, pairs.*
FROM bookings later
JOIN bookings earlier ON earlier.user_id = later.user_id AND earlier.booking_num = later.booking_num - 1
JOIN ({_scored_pairs_sql()}) pairs ON listing_id_x = earlier.listing_id AND listing_id_y = later.listing_id
"""

NEIGHBOUR_HIT_RATES = f"""
WITH moves AS (
    SELECT listing_id_x, similarity_rank
    FROM ({TRANSITION_SIMILARITY}) LEFT JOIN ({SIMILAR_LISTINGS}) USING (listing_id_x, listing_id_y)
    WHERE listing_id_x <> listing_id_y
)
SELECT top_k, count(listing_id_x) AS transitions, count(*) FILTER (similarity_rank <= top_k) AS hits,
    hits / nullif(transitions, 0) AS hit_rate
FROM unnest([1, 5, 10, 20, 50, 100]) cutoffs(top_k) LEFT JOIN moves ON true
GROUP BY top_k
"""

MUTUAL_NEIGHBOUR_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_SIMILARITY_EDGES}), mutual AS MATERIALIZED (
    SELECT source, target FROM links INTERSECT SELECT target, source FROM links
), reached(listing_id, other) AS (
    SELECT listing_id, listing_id FROM listings
    UNION
    SELECT listing_id, target FROM reached JOIN mutual ON source = other
)
SELECT listing_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM mutual WHERE source = listing_id)::INT AS link_count
FROM reached GROUP BY listing_id
"""

MULTI_HOP_CANDIDATES = f"""
WITH RECURSIVE links AS MATERIALIZED ({_SIMILARITY_EDGES}), walks(user_id, listing_id, hops) AS (
    SELECT user_id, listing_id, 0 FROM ({_LAST_BOOKED_LISTINGS})
    UNION
    SELECT user_id, target, hops + 1 FROM walks JOIN links ON source = listing_id WHERE hops < 4
)
SELECT user_id, listing_id, min(hops) AS hops
FROM walks ANTI JOIN bookings USING (user_id, listing_id) WHERE hops > 0 GROUP BY ALL
"""
