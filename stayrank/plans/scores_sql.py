"""DuckDB reference queries that the tests compare with the output of the score jobs."""

_SCORES = "SELECT DISTINCT * FROM score_log WHERE y_prob IS NOT NULL"
_LATEST_SCORES = (
    f"FROM ({_SCORES}) QUALIFY run_no = max(run_no) OVER (PARTITION BY user_id)"
)
_RANK = "row_number() OVER (PARTITION BY run_no, user_id ORDER BY y_prob DESC, listing_id)::INT AS rec_rank"

PRECISION_RECALL_CURVES = f"""
WITH counts AS (
    SELECT DISTINCT run_no, dense_rank() OVER falling AS point_no, y_prob AS threshold,
        (sum(label) OVER falling)::BIGINT AS true_positives,
        (sum(1 - label) OVER falling)::BIGINT AS false_positives,
        avg(label) OVER falling AS precision_rate,
        sum(label) OVER falling / nullif(sum(label) OVER (PARTITION BY run_no), 0) AS recall_rate
    FROM ({_SCORES}) WHERE label IS NOT NULL
    WINDOW falling AS (PARTITION BY run_no ORDER BY y_prob DESC)
)
SELECT * FROM counts
UNION ALL SELECT run_no, 0, NULL, 0, 0, precision_rate, 0 FROM counts WHERE point_no = 1
"""

PRECISION_RECALL_AREAS = f"""
WITH strips AS (
    SELECT *, (recall_rate - lag(recall_rate) OVER along) * (precision_rate + lag(precision_rate) OVER along) / 2
        AS area
    FROM ({PRECISION_RECALL_CURVES}) WINDOW along AS (PARTITION BY run_no ORDER BY point_no)
)
SELECT run_no, max(true_positives + false_positives) AS row_count, max(true_positives) AS positives,
    sum(area) AS pr_auc
FROM strips GROUP BY run_no
"""

RANKING_METRICS = f"""
WITH users AS (
    SELECT run_no, sum(label) AS positives, count(*) FILTER (label = 1 AND rec_rank <= 10) AS hits
    FROM (SELECT *, {_RANK} FROM ({_SCORES}) WHERE label IS NOT NULL)
    GROUP BY run_no, user_id HAVING positives > 0
)
SELECT run_no, count(*) AS user_count, avg(hits / 10) AS precision_at_10, avg(hits / positives) AS recall_at_10,
    avg((hits > 0)::INT) AS hit_rate
FROM users GROUP BY run_no
"""

TOP_RECOMMENDATIONS = f"SELECT run_no, user_id, {_RANK}, listing_id, y_prob FROM ({_SCORES}) QUALIFY rec_rank <= 10"

CURRENT_RECOMMENDATIONS = f"""
SELECT user_id, {_RANK}, listing_id, y_prob, run_no FROM ({_LATEST_SCORES}) QUALIFY rec_rank <= 10
"""

UNBOOKED_RECOMMENDATIONS = f"""
SELECT user_id, {_RANK}, listing_id, y_prob, run_no
FROM ({_LATEST_SCORES}) SEMI JOIN listings USING (listing_id) ANTI JOIN bookings USING (user_id, listing_id)
QUALIFY rec_rank <= 10
"""

CURRENT_RECOMMENDATIONS_WITH_PREVIOUS_RANKS = f"""
WITH replaced AS (
    SELECT user_id, listing_id, rec_rank AS previous_rank FROM ({TOP_RECOMMENDATIONS})
    QUALIFY dense_rank() OVER (PARTITION BY user_id ORDER BY run_no DESC) = 2
)
SELECT * FROM ({CURRENT_RECOMMENDATIONS}) LEFT JOIN replaced USING (user_id, listing_id)
"""

LISTING_EXPOSURE = f"""
WITH lists AS ({CURRENT_RECOMMENDATIONS})
SELECT listing_id, count(rec_rank) AS list_count, count(*) FILTER (rec_rank = 1) AS first_count,
    avg(rec_rank) AS avg_rank,
    count(rec_rank) / (SELECT nullif(count(DISTINCT user_id), 0) FROM lists) AS user_share,
    (SELECT count(DISTINCT (user_id, booking_num)) FROM bookings b WHERE b.listing_id = l.listing_id)
        AS booking_count
FROM listings l LEFT JOIN lists USING (listing_id) GROUP BY listing_id
"""
