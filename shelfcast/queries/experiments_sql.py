"""DuckDB reference SQL for the ``experiments`` queries."""

from shelfcast.queries.shared_sql import SCORED, to_utc_date
from shelfcast.settings import DEFAULT_EXPERIMENT


def _entry_value(entries_col: str, name: str) -> str:
    return f"list_filter({entries_col}, lambda entry: entry.name = '{name}')[-1].value"


def _metric(name: str) -> str:
    expr = _entry_value("metrics", name)
    return f"if(isfinite({expr}), {expr}, NULL) AS {name}"


def _numeric_param(name: str, pattern: str, sql_type: str) -> str:
    expr = _entry_value("params", name)
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL) AS {name}"


def _boolean_param(name: str) -> str:
    expr = _entry_value("params", name)
    return f"CASE {expr} WHEN 'True' THEN true WHEN 'False' THEN false END AS {name}"


_SCORED_RUNS = f"""
counted AS (
    SELECT *, {_metric("rmse")} FROM tracked_runs
    WHERE status = 'FINISHED' AND run_name IS NOT NULL AND rmse IS NOT NULL
)"""

RUN_LOG = f"""
WITH {SCORED},
runs AS (
    SELECT *, avg(abs(e)) OVER run AS mae, avg(e * e) OVER run AS mse,
        '{DEFAULT_EXPERIMENT}' AS experiment, 'store=' || store || '_item' || item AS run_name
    FROM scored WINDOW run AS (PARTITION BY training_date, store, item)
    QUALIFY ds = min(ds) OVER run
)
SELECT experiment, training_date, run_name, 'metric' AS kind,
    unnest(['mae', 'mse', 'rmse']) AS name, unnest([mae, mse, sqrt(mse)]) AS metric_value,
    NULL::VARCHAR AS param_value
FROM runs
UNION ALL
SELECT experiment, training_date, run_name, 'param',
    unnest(['store', 'item', 'interval_width', 'growth', 'seasonality_mode', 'daily_seasonality',
            'weekly_seasonality', 'yearly_seasonality']),
    NULL,
    unnest([store::VARCHAR, item::VARCHAR, interval_width::VARCHAR, growth, seasonality_mode,
            if(daily_seasonality, 'True', 'False'), if(weekly_seasonality, 'True', 'False'),
            if(yearly_seasonality, 'True', 'False')])
FROM runs
"""

FLAT_RUNS = f"""
SELECT run_id, experiment, run_name, status,
    {_numeric_param("store", "[0-9]+", "BIGINT")}, {_numeric_param("item", "[0-9]+", "BIGINT")},
    {_metric("mae")}, {_metric("mse")}, {_metric("rmse")},
    {_numeric_param("interval_width", "[0-9]+([.][0-9]+)?", "DOUBLE")},
    {_entry_value("params", "growth")} AS growth,
    {_boolean_param("daily_seasonality")}, {_boolean_param("weekly_seasonality")},
    {_entry_value("params", "seasonality_mode")} AS seasonality_mode, {_boolean_param("yearly_seasonality")},
    EXISTS (
        SELECT 1 FROM tracked_runs later
        WHERE later.status = 'FINISHED' AND later.experiment = run.experiment
            AND later.run_name = run.run_name
            AND {to_utc_date("later.started_at")} = {to_utc_date("run.started_at")}
            AND (later.started_at, later.run_id) > (run.started_at, run.run_id)
    ) AS superseded
FROM tracked_runs run
"""

BEST_RUNS = f"""
WITH {_SCORED_RUNS}
SELECT run_name, count(*) OVER (PARTITION BY run_name) AS n_runs, run_id, experiment, rmse,
    {_entry_value("params", "seasonality_mode")} AS seasonality_mode,
    {_entry_value("params", "yearly_seasonality")} AS yearly_seasonality
FROM counted
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY rmse, started_at DESC, run_id DESC) = 1
"""

EXPERIMENT_COMPARISON = f"""
WITH {_SCORED_RUNS},
latest AS (
    SELECT * FROM counted QUALIFY row_number() OVER (
        PARTITION BY experiment, run_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT a.experiment AS experiment_a, b.experiment AS experiment_b, count(*) AS n_series,
    count(*) FILTER (a.rmse < b.rmse) AS a_wins, count(*) FILTER (b.rmse < a.rmse) AS b_wins,
    count(*) FILTER (a.rmse = b.rmse) AS n_ties, avg(a.rmse) AS mean_rmse_a,
    avg(b.rmse) AS mean_rmse_b
FROM latest a JOIN latest b ON a.run_name = b.run_name AND a.experiment < b.experiment GROUP BY ALL
"""
