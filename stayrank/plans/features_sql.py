"""DuckDB reference queries for the feature jobs. Tests compare job output against them."""

from stayrank.plans.affinity_sql import AFFINITIES
from stayrank.plans.catalog_sql import LISTING_FACETS

EXAMPLE_KEY_COLUMNS = "data_set, user_id, listing_id, label, frequency"
FEATURE_NAME_COLUMNS = "feature_class, feature_type, feature_category"


def _rfm_bin_sql(
    measure: str,
    bottom_label: str,
    medium_threshold: float,
    top_label: str,
    top_threshold: float,
) -> str:
    return f"""
    SELECT {EXAMPLE_KEY_COLUMNS}, 'user_rfm', '{measure}', CASE
        WHEN {measure} < 0 THEN 'out_of_range'
        WHEN {measure} >= {top_threshold}::DOUBLE * top THEN '{top_label}'
        WHEN {measure} >= {medium_threshold}::DOUBLE * top THEN 'medium'
        WHEN {measure} >= 0 THEN '{bottom_label}' ELSE 'null' END, 1
    FROM (SELECT DISTINCT *, max({measure}) OVER (PARTITION BY data_set) AS top FROM offers)
    """


ASSEMBLED_FEATURES = f"""
SELECT {EXAMPLE_KEY_COLUMNS}, 'user_affinities' AS feature_class, metadata_type AS feature_type,
    metadata_value AS feature_category, affinity AS feature_value
FROM ({AFFINITIES})
UNION ALL SELECT {EXAMPLE_KEY_COLUMNS}, 'listing', metadata_type, metadata_value, 1
FROM (SELECT DISTINCT * FROM offers) JOIN ({LISTING_FACETS}) USING (listing_id)
UNION ALL {_rfm_bin_sql("recency", "high", 0.33, "low", 0.66)}
UNION ALL {_rfm_bin_sql("frequency", "low", 0.20, "high", 0.80)}
UNION ALL {_rfm_bin_sql("monetary", "low", 0.15, "high", 0.50)}
"""

REASSEMBLED_FEATURES = f"""
FROM ({ASSEMBLED_FEATURES}) WHERE feature_class <> 'user_affinities'
UNION ALL SELECT DISTINCT {EXAMPLE_KEY_COLUMNS}, {FEATURE_NAME_COLUMNS}, feature_value
FROM feature_log SEMI JOIN offers USING ({EXAMPLE_KEY_COLUMNS}) WHERE feature_class = 'user_affinities'
"""

RFM_BINS = f"""
PIVOT (FROM ({ASSEMBLED_FEATURES}) WHERE feature_class = 'user_rfm')
ON feature_type IN ('recency', 'frequency', 'monetary')
USING any_value(feature_category) AS bin GROUP BY {EXAMPLE_KEY_COLUMNS}
"""

FEATURE_DICTIONARY = f"""
SELECT *, row_number() OVER (
    ORDER BY feature_class, feature_type NULLS FIRST, feature_category NULLS FIRST)::INT AS feature_id
FROM (SELECT DISTINCT {FEATURE_NAME_COLUMNS} FROM feature_log WHERE data_set = 'training')
"""

ENCODED_FEATURES = f"""
SELECT DISTINCT {EXAMPLE_KEY_COLUMNS}, feature_index, feature_value
FROM feature_log JOIN model_terms USING ({FEATURE_NAME_COLUMNS})
WHERE feature_index > 0 AND feature_value IS NOT NULL
"""

_EXAMPLE_COUNTS = f"SELECT data_set, count(*) AS total FROM (SELECT DISTINCT {EXAMPLE_KEY_COLUMNS} FROM feature_log) GROUP BY ALL"

UNKNOWN_FEATURES = f"""
SELECT data_set, {FEATURE_NAME_COLUMNS}, count(*) AS example_count, count(DISTINCT user_id) AS user_count,
    count(*) / total AS example_share,
    bool_or(data_set = 'training') OVER (PARTITION BY {FEATURE_NAME_COLUMNS}) AS seen_in_training
FROM (SELECT DISTINCT * FROM feature_log) JOIN ({_EXAMPLE_COUNTS}) USING (data_set)
ANTI JOIN (FROM model_terms WHERE feature_index > 0) USING ({FEATURE_NAME_COLUMNS})
GROUP BY data_set, {FEATURE_NAME_COLUMNS}, total
"""

EXTENDED_DICTIONARY = f"""
WITH stored AS (FROM model_terms WHERE feature_index > 0), usage AS (
    SELECT {FEATURE_NAME_COLUMNS}, count(*) AS examples
    FROM (SELECT DISTINCT * FROM feature_log WHERE data_set = 'training') GROUP BY ALL
)
SELECT feature_index, {FEATURE_NAME_COLUMNS}, false AS is_new, coalesce(examples, 0) AS training_examples
FROM stored LEFT JOIN usage USING ({FEATURE_NAME_COLUMNS})
UNION ALL
SELECT (SELECT max(feature_index) FROM model_terms) + row_number() OVER (ORDER BY {FEATURE_NAME_COLUMNS}), {FEATURE_NAME_COLUMNS}, true, examples
FROM usage ANTI JOIN stored USING ({FEATURE_NAME_COLUMNS}) WHERE feature_type IS NOT NULL AND feature_category IS NOT NULL
"""

FEATURE_DRIFT = f"""
SELECT {FEATURE_NAME_COLUMNS},
    count(*) FILTER (data_set = 'training') AS training_count,
    count(*) FILTER (data_set = 'scoring') AS scoring_count,
    training_count / (SELECT total FROM ({_EXAMPLE_COUNTS}) WHERE data_set = 'training') AS training_share,
    scoring_count / (SELECT total FROM ({_EXAMPLE_COUNTS}) WHERE data_set = 'scoring') AS scoring_share,
    avg(feature_value) FILTER (data_set = 'training') AS training_mean,
    avg(feature_value) FILTER (data_set = 'scoring') AS scoring_mean
FROM (SELECT DISTINCT * FROM feature_log) GROUP BY {FEATURE_NAME_COLUMNS}
"""
