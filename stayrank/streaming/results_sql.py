"""DuckDB reference queries over the full input, used in tests to verify each streaming job's final output."""

from stayrank.plans.catalog_sql import LISTING_FACETS, MERGED_CATALOG
from stayrank.plans.history_sql import COMPLETE_EVENTS
from stayrank.plans.scores_sql import TOP_RECOMMENDATIONS
from stayrank.plans.stored_model_sql import ROW_PROBABILITIES

VALIDATED_EVENTS = """
SELECT DISTINCT event_id, user_id, listing_id, price, booked_at,
    CASE WHEN user_id IS NULL THEN 'user_id' WHEN listing_id IS NULL THEN 'listing_id'
        WHEN price IS NULL THEN 'price' WHEN booked_at IS NULL THEN 'booked_at' END AS missing_field,
    (received_at - booked_at > INTERVAL 24 HOURS) IS TRUE AS is_late
FROM booking_events
"""

RFM_FROM_EVENTS = f"""
WITH users AS (
    SELECT user_id, sum(price) AS spend, list(e ORDER BY booked_at, event_id) AS stays
    FROM ({COMPLETE_EVENTS}) e GROUP BY user_id HAVING count(*) > 1
)
SELECT user_id, (stays[-1].booked_at::DATE - stays[-2].booked_at::DATE)::INT AS recency,
    len(stays)::INT AS frequency, (stays[1].price + spend) / (len(stays) + 1) AS monetary,
    stays[-1].listing_id AS last_listing_id, stays[-1].booked_at AS last_booked_at
FROM users
"""

DAILY_FACET_BOOKINGS = f"""
SELECT booked_at::DATE AS booking_day, metadata_type, metadata_value, count(*) AS booking_count,
    avg(price) AS avg_price
FROM ({COMPLETE_EVENTS}) LEFT JOIN ({LISTING_FACETS}) USING (listing_id) GROUP BY ALL
"""

MERGED_FACETS = f"""
WITH merged AS ({MERGED_CATALOG})
SELECT facets.*, line_id
FROM (WITH listings AS (FROM merged) {LISTING_FACETS}) facets JOIN merged USING (listing_id)
"""

TOP_SCORED_ROWS = f"""
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(y_prob, 9) DESC, listing_id, row_id)::INT AS rec_rank,
    row_id, listing_id, y_prob
FROM ({ROW_PROBABILITIES}) WHERE data_set = 'scoring' QUALIFY rec_rank <= 10
"""

LATEST_RUN_RECOMMENDATIONS = f"""
SELECT user_id, rec_rank, listing_id, y_prob, run_no FROM ({TOP_RECOMMENDATIONS})
QUALIFY run_no = max(run_no) OVER (PARTITION BY user_id)
"""
