"""DuckDB reference queries for testing the stored model jobs, with pairwise interactions computed explicitly."""

from stayrank.plans.catalog_sql import LISTING_FACETS
from stayrank.plans.features_sql import (
    ENCODED_FEATURES,
    EXAMPLE_KEY_COLUMNS,
    FEATURE_NAME_COLUMNS,
    ASSEMBLED_FEATURES,
)
from stayrank.plans.vectors_sql import PARSED_LIBSVM

_VALID_ROWS = f"FROM ({PARSED_LIBSVM}) WHERE is_valid"

_ROW_FEATURES = f"""
SELECT row_id, data_set, label, unnest(feature_indexes) AS feature_index, unnest(feature_values) AS feature_value
{_VALID_ROWS}
"""


def _probabilities_sql(examples_sql: str, features_sql: str, key_cols: str) -> str:
    return f"""
    WITH known AS (
        SELECT {key_cols}, feature_index AS i, feature_value AS x, weight, factors
        FROM ({features_sql}) JOIN model_terms USING (feature_index)
    ), parts AS (
        SELECT {key_cols}, weight AS part FROM ({examples_sql}), model_terms WHERE feature_index = 0
        UNION ALL SELECT {key_cols}, weight * x FROM known
        UNION ALL SELECT {key_cols}, list_dot_product(a.factors, b.factors) * a.x * b.x
        FROM known a JOIN known b USING ({key_cols}) WHERE a.i < b.i
    )
    SELECT {key_cols}, 1 / (1 + exp(least(-sum(part), 700))) AS y_prob FROM parts GROUP BY ALL
    """


ROW_PROBABILITIES = f"""
SELECT row_id, data_set, user_id, listing_id, y_prob
FROM ({_probabilities_sql(_VALID_ROWS, _ROW_FEATURES, "row_id")}) JOIN libsvm_rows USING (row_id)
"""

STORED_MODEL_RECOMMENDATIONS = f"""
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(max(y_prob), 9) DESC, listing_id)::INT AS rec_rank,
    listing_id, max(y_prob) AS y_prob
FROM ({_probabilities_sql(f"SELECT DISTINCT {EXAMPLE_KEY_COLUMNS} FROM feature_log", ENCODED_FEATURES, EXAMPLE_KEY_COLUMNS)})
WHERE data_set = 'scoring' GROUP BY user_id, listing_id QUALIFY rec_rank <= 10
"""

RECOMMENDATION_REASONS = f"""
WITH deciding AS (
    FROM ({_probabilities_sql(f"SELECT DISTINCT {EXAMPLE_KEY_COLUMNS} FROM feature_log", ENCODED_FEATURES, EXAMPLE_KEY_COLUMNS)})
    WHERE data_set = 'scoring'
    QUALIFY row_number() OVER (PARTITION BY user_id, listing_id ORDER BY round(y_prob, 9) DESC, frequency, label) = 1
), present AS (
    SELECT user_id, rec_rank, listing_id, feature_index, {FEATURE_NAME_COLUMNS}, feature_value AS x, weight, factors
    FROM ({STORED_MODEL_RECOMMENDATIONS}) JOIN deciding USING (user_id, listing_id)
    JOIN ({ENCODED_FEATURES}) USING ({EXAMPLE_KEY_COLUMNS}) JOIN model_terms USING (feature_index) WHERE x <> 0
), shares AS (
    SELECT a.* EXCLUDE (x, weight, factors), sum(IF(a.feature_index = b.feature_index, a.weight * a.x,
        list_dot_product(a.factors, b.factors) * a.x * b.x / 2)) AS contribution
    FROM present a JOIN present b ON a.user_id = b.user_id AND a.rec_rank = b.rec_rank GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY user_id, rec_rank ORDER BY round(contribution, 9) DESC, feature_index)::INT AS reason_rank
FROM shares
"""

_LATEST_OFFERS = f"""
SELECT {EXAMPLE_KEY_COLUMNS} FROM offers WHERE data_set = 'scoring'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY frequency DESC, listing_id, label) = 1
"""

_ALL_PAIRS = f"SELECT user_id, listings.listing_id FROM ({_LATEST_OFFERS}), listings"

_ALL_PAIR_FEATURES = f"""
SELECT user_id, listing_id, feature_index, feature_value FROM (
    SELECT user_id, listings.listing_id, {FEATURE_NAME_COLUMNS}, feature_value
    FROM (FROM ({ASSEMBLED_FEATURES}) JOIN ({_LATEST_OFFERS}) USING ({EXAMPLE_KEY_COLUMNS})), listings
    WHERE feature_class <> 'listing'
    UNION ALL SELECT user_id, listing_id, 'listing', metadata_type, metadata_value, 1
    FROM ({_ALL_PAIRS}) JOIN ({LISTING_FACETS}) USING (listing_id)
) JOIN model_terms USING ({FEATURE_NAME_COLUMNS}) WHERE feature_index > 0 AND feature_value IS NOT NULL
"""

FULL_CATALOG_RECOMMENDATIONS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(y_prob, 9) DESC, listing_id)::INT AS rec_rank,
    listing_id, y_prob
FROM ({_probabilities_sql(_ALL_PAIRS, _ALL_PAIR_FEATURES, "user_id, listing_id")}) QUALIFY rec_rank <= 10
"""

FEATURE_INTERACTIONS = f"""
WITH known AS (
    SELECT row_id, label, t.feature_index, feature_value, factors
    FROM ({_ROW_FEATURES}) JOIN model_terms t USING (feature_index) WHERE data_set = 'training'
)
SELECT a.feature_index AS index_a, b.feature_index AS index_b, count(*) AS row_count,
    avg(a.label) AS positive_rate, any_value(list_dot_product(a.factors, b.factors)) AS strength,
    strength * avg(a.feature_value * b.feature_value) AS mean_effect
FROM known a JOIN known b ON a.row_id = b.row_id AND a.feature_index < b.feature_index
GROUP BY index_a, index_b
"""
