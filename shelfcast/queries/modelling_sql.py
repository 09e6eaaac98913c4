"""DuckDB reference SQL for the ``modelling`` baselines. Fitted models have no SQL equivalent."""

from shelfcast.queries.shared_sql import EVALUATION_CUTOFF, HISTORY, HORIZON_LEADS

LINEAR_TREND_FORECAST = f"""
WITH {HISTORY},
lines AS (
    SELECT store, item, ds_max, regr_slope(y, ds - ds_max) AS rise,
        regr_intercept(y, ds - ds_max) AS at_end
    FROM (SELECT *, max(ds) OVER (PARTITION BY store, item) AS ds_max FROM history)
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT store, item, ds_max + lead_days AS ds, if(abs(rise) < 1e-7, 0, rise) AS slope,
    if(abs(at_end + rise * lead_days) < 1e-7, 0, at_end + rise * lead_days) AS yhat
FROM lines, {HORIZON_LEADS}
"""

WEEKDAY_MEAN_ERRORS = f"""
WITH {HISTORY},
errors AS (
    SELECT store, item, y - avg(y) OVER (PARTITION BY store, item, isodow(ds)) AS e
    FROM history WHERE ds < {EVALUATION_CUTOFF}
)
SELECT store, item, count(*) AS n_days, avg(abs(e)) AS mae, avg(e * e) AS mse,
    sqrt(avg(e * e)) AS rmse
FROM errors GROUP BY ALL
"""

# Training history for the shipment forecast.
SHIPMENT_HISTORY = """
SELECT n_regionkey AS store, p_type AS item, l_shipdate::DATE AS ds, sum(l_quantity) AS y
FROM lineitem
JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
JOIN part ON l_partkey = p_partkey
WHERE isfinite(l_quantity) AND store IS NOT NULL AND item IS NOT NULL AND ds IS NOT NULL
GROUP BY ALL
"""
