"""DuckDB reference SQL for the ``sales`` queries."""

from shelfcast.queries.shared_sql import (
    HISTORY,
    HORIZON_LEADS,
    IS_COMPLETE,
    to_utc_date,
)


def _seasonal_terms(period: float, fourier_order: int) -> str:
    angle = f"2 * pi() * n * (ds - DATE '1970-01-01') / {period}"
    pairs = f"list_transform(range(1, {fourier_order + 1}), lambda n: [sin({angle}), cos({angle})])"
    return f"list_transform(flatten({pairs}), lambda x: if(abs(x) < 1e-9, 0, x))"


DAILY_HISTORY = f"WITH {HISTORY} SELECT store, item, ds, y FROM history"

DAILY_TOTALS = f"WITH {HISTORY} SELECT * FROM history"

SERIES_STATS = f"""
WITH {HISTORY},
series AS (
    SELECT store, item, count(*) AS n_records FROM sales_records
    WHERE store IS NOT NULL AND item IS NOT NULL GROUP BY ALL
)
SELECT store, item, series.n_records, count(ds) AS n_days, min(ds) AS ds_min, max(ds) AS ds_max,
    if(max(abs(y)) = 0, 1, max(abs(y))) AS y_scale, if(count(ds) >= 2, 'ok', 'too_short') AS status
FROM series LEFT JOIN history USING (store, item) GROUP BY ALL
"""

FUTURE_FRAME = f"""
WITH {HISTORY}
SELECT store, item, ds, y, 0 AS lead_days FROM history
UNION ALL
SELECT store, item, ds_max + lead_days, NULL, lead_days
FROM (SELECT store, item, max(ds) AS ds_max FROM history GROUP BY ALL), {HORIZON_LEADS}
"""

HISTORY_GAPS = f"""
WITH {HISTORY},
followed AS (
    SELECT *, max(ds) OVER () AS end_day,
        coalesce(lead(ds) OVER (PARTITION BY store, item ORDER BY ds) - 1, end_day) AS last_day
    FROM history
)
SELECT store, item, ds + 1 AS first_day, last_day, last_day - ds AS n_days,
    last_day = end_day AS is_open
FROM followed WHERE last_day > ds
"""

MODEL_FEATURES = f"""
WITH {HISTORY},
series AS (
    SELECT store, item, min(ds) AS ds_min, max(ds) AS ds_max, greatest(max(abs(y)), 1) AS y_scale
    FROM history GROUP BY ALL HAVING count(*) >= 2
)
SELECT store, item, ds, (ds - ds_min) / (ds_max - ds_min) AS t, y / y_scale AS y_scaled,
    {_seasonal_terms(7, 3)} AS weekly, {_seasonal_terms(365.25, 10)} AS yearly
FROM history JOIN series USING (store, item)
"""

CHANGEPOINTS = f"""
WITH {HISTORY},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store, item ORDER BY ds) - 1 AS day_no FROM history
),
series AS (
    SELECT store, item, min(ds) AS ds_min, max(ds) AS ds_max, 4 * count(*) // 5 AS h
    FROM history GROUP BY ALL
),
wanted AS (
    SELECT *, round(j * (h - 1) / least(25, h - 1))::BIGINT AS day_no
    FROM (SELECT *, unnest(generate_series(1, least(25, h - 1))) AS j FROM series)
)
SELECT store, item, j::INT AS j, ds, (ds - ds_min) / (ds_max - ds_min) AS t
FROM wanted JOIN numbered USING (store, item, day_no)
"""

HISTORY_OUTLIERS = f"""
WITH RECURSIVE {HISTORY},
passes AS (
    SELECT store, item, ds, y, 0 AS round_no, 0::DOUBLE AS expected, 0::DOUBLE AS sd,
        false AS removed, true AS goes_on
    FROM history
    UNION ALL
    SELECT *, bool_or(removed) OVER (PARTITION BY store, item) FROM (
        SELECT *, sqrt(avg((y - expected) ** 2) OVER (PARTITION BY store, item)) AS sd,
            abs(y - expected) > 3 * sd + 1e-6 AS removed
        FROM (
            SELECT store, item, ds, y, round_no + 1 AS round_no,
                avg(y) OVER (PARTITION BY store, item, isodow(ds)) AS expected
            FROM passes WHERE goes_on AND NOT removed
        )
    )
)
SELECT store, item, ds, y, round_no, expected, sd FROM passes WHERE removed
"""

FEED_QUALITY = f"""
WITH dated AS (SELECT *, {to_utc_date("received_at")} AS arrival FROM sales_records)
SELECT store, date_trunc('month', arrival)::DATE AS received_month, count(*) AS n_records,
    count(*) FILTER (NOT ({IS_COMPLETE})) AS n_incomplete,
    count(*) FILTER (sales < 0) AS n_negative,
    count(*) - count(DISTINCT (date, store, item, sales, received_at)) AS n_repeats,
    count(*) FILTER (arrival - date > 1) AS n_late, max(arrival - date)::INT AS max_delay_days
FROM dated GROUP BY ALL
"""

MERGED_HISTORY = f"""
SELECT *, CASE
    WHEN y_before IS NULL THEN 'inserted' WHEN y <> y_before THEN 'updated' ELSE 'kept'
END AS action
FROM (
    SELECT store, item, date AS ds,
        (sum(sales) FILTER (received_at < '2017-12-01 12:00:00+00'))::BIGINT AS y_before,
        sum(sales)::BIGINT AS y
    FROM sales_records WHERE {IS_COMPLETE} GROUP BY ALL
)
"""

# Exact distinct counts, used as the reference for the approximate monthly counts.
ACTIVE_SERIES = f"""
SELECT date_trunc('month', date)::DATE AS sales_month, count(*) AS n_records,
    count(DISTINCT (store, item)) AS n_series, count(DISTINCT store) AS n_stores,
    count(DISTINCT item) AS n_items
FROM sales_records WHERE {IS_COMPLETE} GROUP BY ALL
"""
