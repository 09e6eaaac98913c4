"""DuckDB reference SQL for the ``accuracy`` queries."""

from shelfcast.queries.shared_sql import HAS_INTERVAL, HISTORY, SCORED

WITH_ACTUALS = f"""{HISTORY},
outcomes AS (
    SELECT f.*, h.y AS actual, f.yhat::DOUBLE - h.y AS e
    FROM saved_forecasts f LEFT JOIN history h USING (store, item, ds)
)"""

EVALUATION = f"""
WITH {SCORED}
SELECT training_date, store, item, avg(abs(e))::FLOAT AS mae, avg(e * e)::FLOAT AS mse,
    sqrt(avg(e * e))::FLOAT AS rmse
FROM scored GROUP BY ALL
"""

ACCURACY_ROLLUP = f"""
WITH {SCORED}
SELECT training_date,
    CASE WHEN store IS NOT NULL THEN 'store' WHEN item IS NOT NULL THEN 'item' ELSE 'total' END
        AS level,
    store, item, count(DISTINCT (store, item)) AS n_series, count(*) AS n_days,
    avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse
FROM scored GROUP BY training_date, GROUPING SETS ((store), (item), ())
"""

ACCURACY_DRIFT = f"""
WITH {SCORED},
runs AS (SELECT training_date, store, item, sqrt(avg(e * e)) AS rmse FROM scored GROUP BY ALL)
SELECT *, lag(training_date) OVER series AS previous_date, lag(rmse) OVER series AS previous_rmse,
    rmse / nullif(lag(rmse) OVER series, 0) AS ratio, min(rmse) OVER series AS best_rmse
FROM runs WINDOW series AS (PARTITION BY store, item ORDER BY training_date)
"""

WORST_SERIES = f"""
WITH {SCORED},
series AS (
    SELECT training_date, store, item, count(*) AS n_days, avg(abs(e)) AS mae,
        sum(abs(e)) / sum(abs(y::DOUBLE)) AS wape
    FROM scored GROUP BY ALL HAVING sum(abs(y::DOUBLE)) > 0
)
SELECT training_date,
    row_number() OVER (PARTITION BY training_date ORDER BY round(wape, 9) DESC, store, item)::INT
        AS place,
    store, item, n_days, mae, wape
FROM series QUALIFY place <= 20
"""

RESIDUAL_DIAGNOSTICS = f"""
WITH {SCORED},
centred AS (
    SELECT training_date, store, item, ds, e,
        e - avg(e) OVER (PARTITION BY training_date, store, item) AS r
    FROM scored
),
day_before AS (SELECT training_date, store, item, ds + 1 AS ds, r AS r_1 FROM centred),
week_before AS (SELECT training_date, store, item, ds + 7 AS ds, r AS r_7 FROM centred)
SELECT training_date, store, item, count(*) AS n_days, avg(e) AS mean_residual,
    sqrt(avg(r * r)) AS sd,
    if(sd < 1e-9, NULL, sum(r * r_1) / sum(r * r)) AS acf_1,
    if(sd < 1e-9, NULL, sum(r * r_7) / sum(r * r)) AS acf_7
FROM centred
LEFT JOIN day_before USING (training_date, store, item, ds)
LEFT JOIN week_before USING (training_date, store, item, ds)
GROUP BY training_date, store, item
"""

HORIZON_ACCURACY = f"""
WITH {WITH_ACTUALS}
SELECT training_date, store, item, count(*) AS n_days, avg(e) AS bias, avg(abs(e)) AS mae,
    avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse
FROM outcomes WHERE y IS NULL AND isfinite(e) GROUP BY ALL
"""

ACCURACY_BY_LEAD_TIME = f"""
WITH {WITH_ACTUALS},
leads AS (
    SELECT *, ds - max(ds) FILTER (y IS NOT NULL) OVER (PARTITION BY training_date, store, item)
        AS days_ahead
    FROM outcomes
)
SELECT training_date, days_ahead::INT AS lead_days, count(*) AS n_series, avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse, sum(abs(e)) / nullif(sum(abs(actual)), 0) AS wape
FROM leads WHERE days_ahead > 0 AND isfinite(e) GROUP BY ALL
"""

INTERVAL_COVERAGE = f"""
WITH {WITH_ACTUALS},
judged AS (
    SELECT training_date, store, if(y IS NULL, 'horizon', 'history') AS segment,
        coalesce(y::DOUBLE, actual::DOUBLE) AS outcome, yhat_lower::DOUBLE AS low,
        yhat_upper::DOUBLE AS high, interval_width::DOUBLE AS width
    FROM outcomes WHERE {HAS_INTERVAL}
)
SELECT training_date, store, segment, count(*) AS n_days,
    count(*) FILTER (outcome < low) AS n_below, count(*) FILTER (outcome > high) AS n_above,
    avg((outcome BETWEEN low AND high)::INT) AS coverage, avg(width) AS nominal,
    avg(high - low) AS mean_width
FROM judged WHERE isfinite(outcome) GROUP BY ALL
"""

SKILL_AGAINST_SEASONAL_NAIVE = f"""
WITH {WITH_ACTUALS},
known AS (SELECT * FROM saved_forecasts WHERE isfinite(y)),
rivals AS (
    SELECT o.training_date, o.store, o.item, o.e, k.y::DOUBLE - o.actual AS naive_e
    FROM outcomes o ASOF JOIN known k
        ON k.training_date = o.training_date AND k.store = o.store AND k.item = o.item
        AND isodow(k.ds) = isodow(o.ds) AND k.ds < o.ds
    WHERE o.y IS NULL AND isfinite(o.e)
)
SELECT training_date, store, item, count(*) AS n_days, avg(abs(e)) AS mae,
    avg(abs(naive_e)) AS naive_mae, mae / nullif(naive_mae, 0) AS relative_mae
FROM rivals GROUP BY training_date, store, item
"""

# Exact error distributions, used as the reference for the approximate quantiles.
SORTED_ERRORS = f"""
WITH {SCORED}
SELECT training_date, store, list(abs(e) ORDER BY abs(e)) AS errors FROM scored GROUP BY ALL
"""
