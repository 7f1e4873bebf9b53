"""DuckDB reference queries for the example jobs. Tests compare job output against them."""

RFM_SNAPSHOT = """
SELECT DISTINCT user_id, days_since_last AS recency, booking_num AS frequency,
    (running_avg_price * booking_num + price) / (booking_num + 1::DOUBLE) AS monetary,
    listing_id AS last_listing_id
FROM bookings QUALIFY booking_num = max(booking_num) OVER (PARTITION BY user_id) AND booking_num > 1
"""

POSITIVE_EXAMPLES = """
SELECT DISTINCT user_id, booking_num - 1 AS frequency, listing_id, 1 AS label, days_since_last AS recency,
    running_avg_price AS monetary
FROM bookings WHERE booking_num > 1 AND listing_id IS NOT NULL
"""

NEGATIVE_POOLS = f"""
WITH booked AS ({POSITIVE_EXAMPLES}), pool AS (
    SELECT user_id, listing_id FROM guests, listings EXCEPT SELECT user_id, listing_id FROM booked
), sizes AS (
    SELECT user_id, (SELECT count(*) FROM booked WHERE user_id = g.user_id) AS positives,
        (SELECT count(*) FROM pool WHERE user_id = g.user_id) AS pool_size
    FROM guests g
)
SELECT *, least(2 * positives, pool_size) AS negatives, 2 * positives - negatives AS shortfall,
    user_id IN (SELECT user_id FROM pool JOIN bookings USING (user_id, listing_id) WHERE booking_num = 1)
        AS first_in_pool
FROM sizes
"""

EXAMPLE_AUDIT = """
WITH once AS (
    SELECT *, count(*) OVER (PARTITION BY data_set, user_id, listing_id, frequency) AS labels
    FROM (SELECT DISTINCT * FROM offers)
)
SELECT data_set, (SELECT count(*) FROM offers WHERE data_set = once.data_set) AS raw_rows,
    count(*) AS examples, count(DISTINCT user_id) AS user_count, count(*) FILTER (label = 1) AS positives,
    (examples - positives) / nullif(positives, 0) AS negatives_per_positive,
    count(*) FILTER (labels = 2 AND label = 1) AS conflicts,
    count(*) FILTER (recency IS NULL OR monetary IS NULL) AS missing_context,
    count(*) FILTER (recency < 0 OR frequency < 0 OR monetary < 0) AS negative_context,
    count(*) FILTER (listing_id NOT IN (SELECT listing_id FROM listings)) AS unknown_listings
FROM once GROUP BY data_set
"""
