"""DuckDB reference queries for the affinity jobs, joining full histories. Tests compare job output against them."""

from stayrank.plans.catalog_sql import LISTING_FACETS

_LONGEST_GAP = "(SELECT nullif(max(days_since_last), 0) FROM bookings)"

_ENGAGEMENT = f"""
SELECT *, days / {_LONGEST_GAP} AS radjf FROM (
    SELECT data_set, o.user_id, o.listing_id, label, frequency, segment, metadata_type, metadata_value,
        sum(days_since_last)::BIGINT AS days
    FROM (SELECT DISTINCT * FROM offers) o
    JOIN (SELECT DISTINCT * FROM bookings) b ON b.user_id = o.user_id AND booking_num <= frequency
    LEFT JOIN ({LISTING_FACETS}) f ON f.listing_id = b.listing_id
    GROUP BY ALL)
"""

AFFINITIES = f"""
SELECT * EXCLUDE (segment, days), IF(metadata_value IS NULL OR radjf IS NULL, NULL, coalesce(
    (days - min(days) OVER peers) / nullif(max(days) OVER peers - min(days) OVER peers, 0), 0)) AS affinity
FROM ({_ENGAGEMENT})
WINDOW peers AS (PARTITION BY data_set, segment, frequency, metadata_type, metadata_value)
"""

PEER_BOUNDS = f"""
SELECT data_set, segment, frequency, metadata_type, metadata_value, count(*) AS peer_rows,
    count(DISTINCT user_id) AS peer_users, min(radjf) AS min_radjf, max(radjf) AS max_radjf
FROM ({_ENGAGEMENT}) GROUP BY ALL
"""

LABEL_LIFT = f"""
WITH banded AS (
    SELECT metadata_type, label, CASE WHEN affinity >= 0.5 THEN 'high' WHEN affinity > 0 THEN 'low'
        WHEN affinity = 0 THEN 'zero' ELSE 'none' END AS band
    FROM (SELECT DISTINCT * FROM offers WHERE data_set = 'training')
    JOIN ({LISTING_FACETS}) USING (listing_id)
    LEFT JOIN ({AFFINITIES}) USING (data_set, user_id, listing_id, label, frequency, metadata_type, metadata_value)
)
SELECT metadata_type, band, count(*) AS offer_count, count(*) FILTER (label = 1) AS positives,
    avg(label) AS positive_rate, avg(label) / (SELECT nullif(avg(label), 0) FROM banded) AS lift
FROM banded GROUP BY metadata_type, band
"""

HISTORY_BEFORE_OFFERS = f"""
SELECT data_set, o.user_id, o.listing_id, label, frequency, count(booking_num) AS history_bookings,
    count(DISTINCT b.listing_id) AS history_listings,
    count(*) FILTER (b.listing_id = o.listing_id) AS times_booked,
    last(b.listing_id ORDER BY booking_num) AS last_listing_id,
    coalesce(sum(days_since_last), 0) / {_LONGEST_GAP} AS radj_sum
FROM (SELECT DISTINCT * FROM offers) o
LEFT JOIN (SELECT DISTINCT * FROM bookings) b ON b.user_id = o.user_id AND booking_num <= frequency
GROUP BY data_set, o.user_id, o.listing_id, label, frequency
"""

TASTE_PROFILES = f"""
SELECT user_id, metadata_type, metadata_value, count(*) AS booking_count,
    sum(days_since_last) / {_LONGEST_GAP} AS radjf,
    row_number() OVER (
        PARTITION BY user_id, metadata_type
        ORDER BY sum(days_since_last) DESC, count(*) DESC, metadata_value NULLS LAST
    )::INT AS taste_rank
FROM (SELECT DISTINCT * FROM bookings) JOIN ({LISTING_FACETS}) USING (listing_id)
GROUP BY user_id, metadata_type, metadata_value
"""

DECAYED_TASTES = f"""
WITH aged AS (
    SELECT *, sum(days_since_last) OVER (PARTITION BY user_id ORDER BY booking_num DESC) - days_since_last AS age
    FROM (SELECT DISTINCT * FROM bookings)
), tastes AS (
    SELECT user_id, metadata_type, metadata_value, sum(pow(0.5, age / 100)) AS engagement
    FROM aged JOIN ({LISTING_FACETS}) USING (listing_id) GROUP BY ALL
)
SELECT *, engagement / nullif(sum(engagement) OVER (PARTITION BY user_id, metadata_type), 0) AS engagement_share
FROM tastes
"""
