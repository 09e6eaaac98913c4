"""DuckDB reference SQL for the ``archive`` queries."""

from shelfcast.queries.accuracy_sql import WITH_ACTUALS
from shelfcast.queries.shared_sql import HAS_INTERVAL, HISTORY

_LATEST_TRAINING_DATE = "(SELECT max(training_date) FROM saved_forecasts)"
_PREDICTIONS = (
    "predictions AS (SELECT * FROM saved_forecasts WHERE y IS NULL AND isfinite(yhat))"
)

PREVIEW = """
SELECT row_number() OVER (ORDER BY training_date DESC, store, item, ds)::INT AS row_no, *
FROM saved_forecasts QUALIFY row_no <= 20
"""

FORECAST_AUDIT = """
WITH marked AS (
    SELECT *,
        coalesce(isfinite(yhat) AND isfinite(yhat_lower) AND isfinite(yhat_upper), false) AS whole,
        ds - max(ds) FILTER (y IS NOT NULL) OVER (PARTITION BY training_date, store, item) AS ahead
    FROM saved_forecasts
)
SELECT training_date, store, item, count(y) AS n_history, count(*) - count(y) AS n_horizon,
    count(*) FILTER (NOT whole) AS n_missing,
    count(*) FILTER (whole AND (yhat < yhat_lower OR yhat > yhat_upper)) AS n_crossed,
    n_horizon = 90 AND count(*) FILTER (ahead BETWEEN 1 AND 90) = 90 AS horizon_complete,
    horizon_complete AND n_missing = 0 AND n_crossed = 0 AS passed
FROM marked GROUP BY training_date, store, item
"""

FORECAST_REVISIONS = f"""
WITH {_PREDICTIONS},
ranked AS (
    SELECT training_date, store, item, ds, yhat::DOUBLE AS yhat,
        dense_rank() OVER (PARTITION BY store, item ORDER BY training_date) AS run_no
    FROM predictions
)
SELECT b.training_date, store, item, a.training_date AS previous_date, count(*) AS n_days,
    sum(a.yhat) AS previous_total, sum(b.yhat) AS new_total,
    avg(abs(b.yhat - a.yhat)) AS mean_change, max(abs(b.yhat - a.yhat)) AS max_change
FROM ranked a JOIN ranked b USING (store, item, ds) WHERE b.run_no = a.run_no + 1 GROUP BY ALL
"""

ANOMALY_SPELLS = f"""
WITH latest AS (
    SELECT *, CASE WHEN y > yhat_upper THEN 'high' WHEN y < yhat_lower THEN 'low' END AS side
    FROM saved_forecasts QUALIFY training_date = max(training_date) OVER (PARTITION BY store, item)
),
breaches AS (
    SELECT *, lag((ds, side)) OVER (PARTITION BY store, item ORDER BY ds)
        IS DISTINCT FROM (ds - 1, side) AS opens
    FROM latest WHERE isfinite(y) AND {HAS_INTERVAL} AND side IS NOT NULL
),
spells AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY store, item ORDER BY ds) AS spell FROM breaches
)
SELECT store, item, training_date, min(ds) AS first_day, max(ds) AS last_day, count(*) AS n_days,
    side, sum(abs(y::DOUBLE - if(side = 'high', yhat_upper, yhat_lower)::DOUBLE)) AS excess
FROM spells GROUP BY store, item, training_date, side, spell
"""

WEEKLY_DEMAND = f"""
WITH {_PREDICTIONS}
SELECT date_trunc('week', ds)::DATE AS week_start,
    CASE WHEN store IS NOT NULL THEN 'store' WHEN item IS NOT NULL THEN 'item' ELSE 'total' END
        AS level,
    store, item, count(DISTINCT (store, item)) AS n_series, count(*) AS n_days,
    sum(yhat::DOUBLE) AS units
FROM predictions WHERE training_date = {_LATEST_TRAINING_DATE} AND ds >= training_date
GROUP BY week_start, GROUPING SETS ((store), (item), ())
"""

ARCHIVE_AFTER_RERUN = f"""
SELECT * FROM saved_forecasts WHERE training_date < {_LATEST_TRAINING_DATE} OR y IS NULL
"""

LATEST_FORECASTS = f"""
WITH {_PREDICTIONS}
SELECT store, item, ds, training_date, yhat, yhat_lower, yhat_upper, count(*) OVER day AS n_runs
FROM predictions WINDOW day AS (PARTITION BY store, item, ds)
QUALIFY training_date = max(training_date) OVER day
"""

BACKFILLED_ROWS = f"""
WITH {WITH_ACTUALS}
SELECT training_date, store, item, ds, o.y AS y_before, actual::FLOAT AS y,
    if(o.y IS NULL, 'filled', 'restated') AS action
FROM outcomes o WHERE actual IS NOT NULL AND o.y IS DISTINCT FROM actual::FLOAT
"""

INTERVAL_BREACHES = f"""
WITH {HISTORY},
intervals AS (
    SELECT * EXCLUDE (y) FROM saved_forecasts WHERE y IS NULL AND {HAS_INTERVAL}
    QUALIFY training_date = max(training_date) OVER (PARTITION BY store, item, ds)
)
SELECT store, item, ds, y, training_date, yhat_lower, yhat_upper,
    if(y > yhat_upper::DOUBLE, 'high', 'low') AS side
FROM history JOIN intervals USING (store, item, ds)
WHERE y NOT BETWEEN yhat_lower::DOUBLE AND yhat_upper::DOUBLE
"""
