"""DuckDB reference queries for the catalogue jobs. Tests compare job output against them."""

LISTING_FACETS = """
SELECT listing_id, 'host_is_superhost' AS metadata_type, host_is_superhost::VARCHAR AS metadata_value
FROM listings
UNION ALL
SELECT listing_id, 'neighbourhood', neighbourhood_group_cleansed FROM listings
UNION ALL
SELECT listing_id, 'accommodates', IF(accommodates > 10, '+10', accommodates::VARCHAR) FROM listings
UNION ALL
SELECT listing_id, 'price_bin', CASE
    WHEN price IS NULL THEN 'null' WHEN price < 0 OR price > 500.99 THEN '500+'
    WHEN price > 300.99 THEN '301-500' WHEN price > 200.99 THEN '201-300'
    WHEN price > 100.99 THEN '101-200' WHEN price > 50.99 THEN '51-100' ELSE '0-50' END
FROM listings
UNION ALL
SELECT listing_id, 'rating_bin', CASE
    WHEN rating IS NULL THEN 'null' WHEN rating > 5 THEN 'out_of_range'
    WHEN rating >= 4.9 THEN '4.9-5.0' WHEN rating >= 4.4 THEN '4.4-4.8'
    WHEN rating >= 4 THEN '4-4.3' WHEN rating >= 2 THEN '2-3' ELSE '0-1' END
FROM (SELECT listing_id, review_scores_rating AS rating FROM listings)
"""

PIVOTED_FACETS = f"""
PIVOT ({LISTING_FACETS})
ON metadata_type IN ('host_is_superhost', 'neighbourhood', 'accommodates', 'price_bin', 'rating_bin')
USING any_value(metadata_value) GROUP BY listing_id
"""

PARSED_LINES = r"""
WITH records AS (
    SELECT line_id, line_text, '("(?:[^"]|"")*"|[^",]*),' AS field_pattern
    FROM listing_lines WHERE line_text <> '' AND NOT starts_with(line_text, 'listing_id,')
), split AS (
    SELECT line_id, IF(
        regexp_full_match(line_text || ',', '(?:' || field_pattern || ')+'),
        [nullif(IF(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(line_text || ',', field_pattern, 1)],
        []) AS fields
    FROM records
), numbers AS (
    SELECT *,
        [IF(regexp_full_match(f, '-?[0-9]+'), f, NULL) FOR f IN fields] AS integers,
        [IF(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND isfinite(try_cast(f AS DOUBLE)),
            try_cast(f AS DOUBLE), NULL) FOR f IN fields] AS doubles
    FROM split
), typed AS (
    SELECT line_id, fields, try_cast(integers[1] AS BIGINT) AS listing_id,
        try_cast(integers[2] AS INT) AS host_is_superhost, fields[3] AS neighbourhood_group_cleansed,
        try_cast(integers[4] AS INT) AS accommodates, doubles[5] AS price, doubles[6] AS review_scores_rating
    FROM numbers
)
SELECT * EXCLUDE (fields),
    len(fields) <> 6 OR listing_id IS NULL
    OR (fields[2] IS NULL) <> (host_is_superhost IS NULL) OR (fields[4] IS NULL) <> (accommodates IS NULL)
    OR (fields[5] IS NULL) <> (price IS NULL) OR (fields[6] IS NULL) <> (review_scores_rating IS NULL)
    AS malformed
FROM typed
"""

DELIVERY_REPORT = f"""
WITH files AS (
    SELECT file_name, count(*) AS total_lines, count(*) FILTER (malformed IS NULL) AS skipped_lines,
        count(*) FILTER (malformed) AS malformed_lines, count(*) FILTER (NOT malformed) AS good_lines,
        count(DISTINCT p.listing_id) FILTER (NOT malformed) AS distinct_listings,
        count(DISTINCT p.listing_id) FILTER (NOT malformed AND l.listing_id IS NULL) AS new_listings,
        max(exported_at) AS cut_at, min(line_id) AS place
    FROM listing_lines LEFT JOIN ({PARSED_LINES}) p USING (line_id)
    LEFT JOIN listings l ON l.listing_id = p.listing_id
    GROUP BY file_name
)
SELECT * EXCLUDE (cut_at, place),
    EXISTS (FROM files other WHERE other.place < files.place AND other.cut_at > files.cut_at) AS arrived_late
FROM files
"""

MERGED_CATALOG = f"""
WITH winners AS (
    SELECT p.* EXCLUDE (malformed) FROM ({PARSED_LINES}) p JOIN listing_lines USING (line_id)
    WHERE NOT malformed
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY exported_at DESC, line_id DESC) = 1
), restated AS (
    SELECT * EXCLUDE (line_id) FROM winners INTERSECT SELECT * FROM listings
)
SELECT * EXCLUDE (line_id), CASE
    WHEN listing_id IN (SELECT listing_id FROM restated) THEN 'unchanged'
    WHEN listing_id IN (SELECT listing_id FROM listings) THEN 'updated' ELSE 'inserted' END AS outcome,
    line_id
FROM winners
UNION ALL
SELECT *, 'unchanged', NULL FROM listings ANTI JOIN winners USING (listing_id)
"""

CATALOG_PROBLEMS = """
WITH checks AS (
    SELECT listing_id, 'host_is_superhost' AS column_name, host_is_superhost NOT IN (0, 1) AS is_bad,
        'out_of_range' AS problem
    FROM listings
    UNION ALL SELECT listing_id, 'accommodates', accommodates < 1, 'out_of_range' FROM listings
    UNION ALL SELECT listing_id, 'price', price < 0, 'out_of_range' FROM listings
    UNION ALL SELECT listing_id, 'review_scores_rating', review_scores_rating < 0 OR review_scores_rating > 5,
        'out_of_range'
    FROM listings
    UNION ALL SELECT listing_id, 'neighbourhood_group_cleansed', n = '' OR n LIKE ' %' OR n LIKE '% ', 'untidy'
    FROM (SELECT listing_id, neighbourhood_group_cleansed AS n FROM listings)
)
SELECT listing_id, column_name, IF(is_bad, problem, 'missing') AS problem
FROM checks WHERE is_bad IS NOT FALSE
"""

FACET_DEMAND = f"""
SELECT metadata_type, metadata_value, count(DISTINCT f.listing_id) AS listing_count,
    count(DISTINCT b.listing_id) AS booked_listings, count(b.listing_id) AS booking_count,
    count(DISTINCT user_id) AS user_count, avg(price) AS avg_price_paid
FROM ({LISTING_FACETS}) f LEFT JOIN (SELECT DISTINCT * FROM bookings) b ON b.listing_id = f.listing_id
GROUP BY ALL
"""

EXACT_MONTHLY_REACH = f"""
SELECT date_trunc('month', booked_at)::DATE AS booking_month, metadata_type, metadata_value,
    count(DISTINCT event_id) AS booking_count, count(DISTINCT user_id) AS user_count
FROM booking_events JOIN ({LISTING_FACETS}) USING (listing_id)
WHERE user_id IS NOT NULL AND booked_at IS NOT NULL
GROUP BY ALL
"""

LISTING_DEMAND = """
WITH stays AS (
    SELECT *, count(*) OVER (PARTITION BY listing_id, user_id) AS times
    FROM (SELECT DISTINCT * FROM bookings WHERE listing_id IS NOT NULL)
)
SELECT coalesce(l.listing_id, s.listing_id) AS listing_id, l.listing_id IS NOT NULL AS in_catalog,
    l.price AS catalog_price, count(user_id) AS booking_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (times > 1) AS repeat_users, avg(s.price) AS avg_price_paid,
    count(*) FILTER (s.price <> l.price) AS off_price_bookings
FROM listings l FULL JOIN stays s ON s.listing_id = l.listing_id
GROUP BY ALL
"""
