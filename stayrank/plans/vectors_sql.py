"""DuckDB reference queries that the tests compare with the output of the vector jobs."""

from stayrank.plans.features_sql import (
    ENCODED_FEATURES,
    EXAMPLE_KEY_COLUMNS,
    FEATURE_DICTIONARY,
    FEATURE_NAME_COLUMNS,
)

NUMBERED_SPARSE_ROWS = f"""
WITH kept AS (
    SELECT {EXAMPLE_KEY_COLUMNS}, list(feature_id ORDER BY feature_id) AS ids, list(feature_value ORDER BY feature_id) AS found
    FROM (SELECT DISTINCT * FROM feature_log WHERE feature_value IS NOT NULL)
    JOIN ({FEATURE_DICTIONARY}) USING ({FEATURE_NAME_COLUMNS}) GROUP BY ALL
)
SELECT {EXAMPLE_KEY_COLUMNS}, row_number() OVER (PARTITION BY data_set ORDER BY {EXAMPLE_KEY_COLUMNS}) AS row_id,
    coalesce(ids, []) AS feature_ids, coalesce(found, []) AS feature_values
FROM (SELECT DISTINCT {EXAMPLE_KEY_COLUMNS} FROM feature_log) LEFT JOIN kept USING ({EXAMPLE_KEY_COLUMNS})
"""

DENSE_VECTORS = f"""
SELECT {EXAMPLE_KEY_COLUMNS}, list(coalesce(feature_value, 0) ORDER BY feature_index)[2:] AS features,
    (count(*) FILTER (feature_value <> 0))::INT AS nonzero_count
FROM (SELECT DISTINCT {EXAMPLE_KEY_COLUMNS}, feature_index FROM feature_log, model_terms)
LEFT JOIN ({ENCODED_FEATURES}) USING ({EXAMPLE_KEY_COLUMNS}, feature_index)
GROUP BY ALL
"""

PARSED_LIBSVM = r"""
WITH words AS (
    SELECT row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT row_id, [t FOR t IN string_split(libsvm_features, ' ') IF t <> ''] AS tokens FROM libsvm_rows)
), tokens AS (
    SELECT *, try_cast(split_part(token, ':', 1) AS INT) AS i, try_cast(split_part(token, ':', 2) AS DOUBLE) AS x
    FROM words
), judged AS (
    SELECT *, (regexp_full_match(token, '[0-9]+:-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND isfinite(x)
        AND i > lag(i, 1, 0) OVER (PARTITION BY row_id ORDER BY place)) IS TRUE AS is_sound
    FROM tokens
), valid AS (
    SELECT row_id, max(max(i)) OVER () AS vector_size,
        coalesce(list(i ORDER BY place) FILTER (x <> 0), []) AS feature_indexes,
        coalesce(list(x ORDER BY place) FILTER (x <> 0), []) AS feature_values
    FROM judged GROUP BY row_id HAVING bool_and(is_sound)
)
SELECT row_id, data_set, user_id, listing_id, label, vector_size IS NOT NULL AS is_valid, vector_size,
    feature_indexes, feature_values
FROM libsvm_rows LEFT JOIN valid USING (row_id)
"""

_LINES_BY_ROW_ID = r"""
SELECT data_set, try_cast(regexp_extract(text, '^(-?[0-9]+)(\.0+)?( |$)', 1) AS BIGINT) AS row_id,
    count(*) AS line_count, any_value(regexp_replace(text, '^[^ ]*', '')) AS tokens
FROM (SELECT data_set, trim(line_text, ' ') AS text FROM libsvm_lines) WHERE text <> '' AND text NOT LIKE '#%'
GROUP BY ALL
"""

PARSED_SINGLE_LINES = f"""
WITH single_lines AS (
    SELECT examples.* REPLACE (tokens AS libsvm_features)
    FROM libsvm_rows examples JOIN ({_LINES_BY_ROW_ID}) USING (data_set, row_id) WHERE line_count = 1
)
FROM ({PARSED_LIBSVM.replace("libsvm_rows", "single_lines")})
"""

EXPORT_MISMATCHES = f"""
WITH lines AS ({_LINES_BY_ROW_ID}), written AS ({PARSED_SINGLE_LINES}), expected AS ({PARSED_LIBSVM})
SELECT name AS data_set,
    (SELECT count(*) FROM expected WHERE data_set = name) AS examples,
    (SELECT coalesce(sum(line_count), 0)::BIGINT FROM lines WHERE data_set = name) AS lines,
    (SELECT max(list_max(regexp_extract_all(tokens, '([0-9]+):', 1)::INT[]))
     FROM (SELECT data_set, IF(is_valid, tokens, '') AS tokens FROM written JOIN lines USING (data_set, row_id))
     WHERE data_set = name) AS vector_size,
    (SELECT count(*) FROM expected ANTI JOIN written USING (row_id, feature_indexes, feature_values)
     WHERE data_set = name)
    + (SELECT coalesce(sum(IF(row_id IS NULL, line_count, 1)), 0)::BIGINT
       FROM lines ANTI JOIN expected USING (data_set, row_id) WHERE data_set = name) AS mismatches
FROM unnest(['training', 'scoring']) data_sets(name)
"""
