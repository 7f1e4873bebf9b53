"""DuckDB reference queries that the tests compare with the output of the history jobs."""

COMPLETE_EVENTS = """
SELECT DISTINCT event_id, user_id, listing_id, price, booked_at FROM booking_events
WHERE user_id IS NOT NULL AND listing_id IS NOT NULL AND price IS NOT NULL AND booked_at IS NOT NULL
"""

NUMBERED_HISTORY = f"""
SELECT user_id, (row_number() OVER in_order)::INT AS booking_num, event_id, listing_id, price,
    coalesce(booked_at::DATE - lag(booked_at::DATE) OVER in_order, 0)::INT AS days_since_last,
    (first(price) OVER in_order + coalesce(sum(price) OVER earlier, 0)) / row_number() OVER in_order
        AS running_avg_price
FROM ({COMPLETE_EVENTS})
WINDOW in_order AS (PARTITION BY user_id ORDER BY booked_at, event_id),
    earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

APPENDED_HISTORY = f"""
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY booked_at, event_id) AS step
    FROM ({COMPLETE_EVENTS})
), last AS (
    SELECT * FROM bookings LEFT JOIN guests USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY booking_num DESC) = 1
), chain AS (
    SELECT user_id, coalesce(booking_num, 0) AS booking_num, NULL::BIGINT AS event_id, listing_id, price,
        days_since_last, running_avg_price, last_booked_on AS day, 0::BIGINT AS step
    FROM (SELECT DISTINCT user_id FROM arrivals) LEFT JOIN last USING (user_id)
    UNION ALL
    SELECT a.user_id, c.booking_num + 1, a.event_id, a.listing_id, a.price,
        IF(c.day < a.booked_at::DATE, a.booked_at::DATE - c.day, 0)::INT,
        IF(c.booking_num = 0, a.price, (c.running_avg_price * c.booking_num + c.price) / (c.booking_num + 1)),
        a.booked_at::DATE, a.step
    FROM chain c JOIN arrivals a ON a.user_id = c.user_id AND a.step = c.step + 1
)
SELECT * EXCLUDE (day, step) FROM chain WHERE step > 0
UNION ALL BY NAME
SELECT DISTINCT * FROM bookings
"""

BOOKINGS_WITH_LAST_PRICE = """
SELECT DISTINCT b.*, IF(b.booking_num = 1, NULL, earlier.price) AS last_price
FROM bookings b
LEFT JOIN bookings earlier ON earlier.user_id = b.user_id AND earlier.booking_num = b.booking_num - 1
"""

FREQUENCY_MISMATCHES = """
SELECT user_id, frequency, count(booking_num) AS tot_txns, count(DISTINCT booking_num) AS distinct_bookings
FROM guests LEFT JOIN bookings USING (user_id)
GROUP BY user_id, frequency HAVING frequency IS NULL OR frequency <> tot_txns
"""

BOOKING_PROBLEMS = """
WITH linked AS (
    SELECT b.*, earlier.booking_num IS NULL AS is_orphan, IF(b.booking_num = 1, b.price,
        (earlier.running_avg_price * earlier.booking_num + earlier.price) / b.booking_num) AS expected
    FROM bookings b
    LEFT JOIN bookings earlier ON earlier.user_id = b.user_id AND earlier.booking_num = b.booking_num - 1
)
SELECT user_id, booking_num, 'repeated' AS problem FROM bookings GROUP BY ALL HAVING count(*) > 1
UNION SELECT user_id, booking_num, 'gap_before' FROM linked WHERE booking_num > 1 AND is_orphan
UNION SELECT user_id, booking_num, 'unknown_user' FROM bookings ANTI JOIN guests USING (user_id)
UNION SELECT user_id, booking_num, 'unknown_listing' FROM bookings ANTI JOIN listings USING (listing_id)
UNION SELECT user_id, booking_num, 'missing_price' FROM bookings WHERE price IS NULL
UNION SELECT user_id, booking_num, 'wrong_average' FROM linked WHERE abs(running_avg_price - expected) > 0.001
"""

RETENTION_BY_BOOKING_NUM = """
WITH stays AS (SELECT DISTINCT * FROM bookings)
SELECT s.booking_num, (SELECT count(*) FROM guests WHERE frequency >= s.booking_num) AS due_users,
    count(*) AS booked_users, count(later.user_id) AS returning_users, avg(s.days_since_last) AS avg_gap,
    avg(s.price) AS avg_price
FROM stays s LEFT JOIN stays later ON later.user_id = s.user_id AND later.booking_num - 1 = s.booking_num
GROUP BY s.booking_num
"""
