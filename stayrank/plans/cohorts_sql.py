"""DuckDB reference queries for the cohort jobs. Tests compare job output against them."""

_WEIGHTS = {"recency": 0.3, "frequency": 0.4, "monetary": 0.3}


def _weighted(cap_template: str, extra_columns: str = "") -> str:
    bounds = ", ".join(
        f"min({m})::DOUBLE AS low_{m}, {cap_template.format(m)}::DOUBLE AS cap_{m}"
        for m in _WEIGHTS
    )
    weighted_columns = ", ".join(
        f"""CASE WHEN {m} IS NULL THEN NULL WHEN cap_{m} = low_{m} THEN 0
            ELSE {weight} * (least({m}, cap_{m}) - low_{m}) / (cap_{m} - low_{m}) END AS {m}_weighted"""
        for m, weight in _WEIGHTS.items()
    )
    return f"""
    WITH once AS (SELECT DISTINCT * FROM offers)
    SELECT data_set, user_id, listing_id, label, frequency, {weighted_columns}{extra_columns}
    FROM once JOIN (SELECT data_set, {bounds} FROM once GROUP BY data_set) USING (data_set)
    """


WEIGHTED_RFM = _weighted("max({0})")

CAPPED_WEIGHTED_RFM = _weighted(
    "list({0} ORDER BY {0} NULLS LAST)[(98 * count({0}) + 99) // 100]",
    ", (recency > cap_recency OR frequency > cap_frequency OR monetary > cap_monetary) IS TRUE AS was_capped",
)

SEGMENT_PROFILES = """
SELECT data_set, segment,
    row_number() OVER (PARTITION BY data_set ORDER BY avg(frequency) DESC, segment)::INT AS rfm_cohort,
    count(*) AS example_count, count(DISTINCT user_id) AS user_count, avg(frequency) AS avg_frequency,
    min(frequency) AS min_frequency, max(frequency) AS max_frequency, avg(recency) AS avg_recency,
    avg(monetary) AS avg_monetary
FROM (SELECT DISTINCT * FROM offers) GROUP BY data_set, segment
"""


def _cluster_assignments_sql(iteration: int) -> str:
    return f"""
    SELECT centre_no, p.*, pow(p.r - c.r, 2) + pow(p.f - c.f, 2) + pow(p.m - c.m, 2) AS error
    FROM points p, centres_{iteration} c
    QUALIFY row_number() OVER (PARTITION BY point_no ORDER BY error, centre_no) = 1
    """


_ITERATIONS = ", ".join(f"""centres_{iteration + 1} AS MATERIALIZED (
        SELECT centre_no, coalesce(avg(p.r), c.r) AS r, coalesce(avg(p.f), c.f) AS f, coalesce(avg(p.m), c.m) AS m
        FROM centres_{iteration} c LEFT JOIN ({_cluster_assignments_sql(iteration)}) p USING (centre_no) GROUP BY centre_no, c.r, c.f, c.m
    )""" for iteration in range(20))

REFINED_CENTROIDS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS point_no, recency_weighted AS r, frequency_weighted AS f, monetary_weighted AS m
    FROM ({WEIGHTED_RFM}) WHERE data_set = 'training' AND r IS NOT NULL AND m IS NOT NULL
), centres_0 AS MATERIALIZED (
    SELECT centre_no, r::DOUBLE AS r, f::DOUBLE AS f, m::DOUBLE AS m FROM (VALUES
        (1, 0.013, 0.011, 0.029), (2, 0.107, 0.007, 0.031), (3, 0.017, 0.151, 0.037), (4, 0.041, 0.009, 0.127)
    ) given(centre_no, r, f, m)
), {_ITERATIONS}
SELECT centre_no, c.r AS centre_recency, c.f AS centre_frequency, c.m AS centre_monetary,
    count(error) AS member_count, coalesce(sum(error), 0) AS squared_error
FROM centres_20 c LEFT JOIN ({_cluster_assignments_sql(20)}) USING (centre_no) GROUP BY ALL
"""
