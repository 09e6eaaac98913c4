"""Common table expressions and SQL helpers shared by the DuckDB queries."""

from statistics import NormalDist

EVALUATION_CUTOFF = "DATE '2018-01-01'"
HORIZON_LEADS = "(SELECT unnest(range(1, 91))::INT AS lead_days)"
IS_COMPLETE = (
    "date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL"
)
HAS_INTERVAL = (
    "isfinite(yhat_lower) AND isfinite(yhat_upper) AND yhat_lower <= yhat_upper"
)

HISTORY = f"""
history AS (
    SELECT store, item, date AS ds, sum(sales)::BIGINT AS y, count(*) AS n_records
    FROM sales_records WHERE {IS_COMPLETE} GROUP BY ALL
)"""

SCORED = f"""
scored AS (
    SELECT *, y::DOUBLE - yhat::DOUBLE AS e FROM saved_forecasts
    WHERE ds < {EVALUATION_CUTOFF} AND isfinite(y) AND isfinite(yhat)
)"""

CURRENT_MODELS = """
checked_models AS (
    SELECT *, coalesce(
        changepoints IS NOT NULL AND deltas IS NOT NULL AND weekly IS NOT NULL
        AND yearly IS NOT NULL AND daily_seasonality IS NOT NULL
        AND weekly_seasonality IS NOT NULL AND yearly_seasonality IS NOT NULL
        AND len(list_filter([y_scale, k, m, sigma] || changepoints || deltas || weekly || yearly,
                            lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND ds_min < ds_max AND y_scale > 0 AND sigma >= 0
        AND interval_width > 0 AND interval_width < 1
        AND len(changepoints) = len(deltas) AND len(weekly) % 2 = 0 AND len(yearly) % 2 = 0
        AND growth = 'linear' AND seasonality_mode IN ('multiplicative', 'additive'),
        false) AS usable
    FROM saved_models
),
current_models AS (
    SELECT * FROM checked_models WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY store, item ORDER BY training_date DESC, model_id DESC) = 1
)"""


def parse_date(expr: str) -> str:
    """Build SQL to parse a strict yyyy-MM-dd date, yielding null if it is invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {matches_format} AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"


def parse_request_date(expr: str) -> str:
    """Build SQL to parse a request date, ignoring any time suffix and yielding null if invalid."""
    trimmed = f"trim({expr}, ' ')"
    parsed_date = parse_date(f"left({trimmed}, 10)")
    return (
        f"CASE WHEN substr({trimmed}, 11, 1) IN ('', ' ', 'T') THEN {parsed_date} END"
    )


def to_utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def predicted(relation: str) -> str:
    """Build a subquery that adds predictions and interval bounds to ``relation``.

    The relation must have the model columns and ``ds``. DuckDB has no normal quantile function,
    so quantiles are precomputed for whole-percent interval widths.
    """
    quantiles = [NormalDist().inv_cdf(0.5 + percent / 200) for percent in range(1, 100)]
    return f"""(
    SELECT *,
        (ds - ds_min) / (ds_max - ds_min) AS t,
        m + k * t + {_sum_terms("deltas", "c * greatest(0, t - changepoints[i])")} AS g,
        {_fourier_series("weekly", 7)} AS weekly_wave,
        {_fourier_series("yearly", 365.25)} AS yearly_wave,
        weekly_wave + yearly_wave AS s,
        if(seasonality_mode = 'multiplicative', 1 + s, 1) AS factor,
        y_scale * if(seasonality_mode = 'multiplicative', g * (1 + s), g + s) AS yhat,
        {_sum_terms("deltas", "abs(c)")} / greatest(len(deltas), 1) AS b,
        ('{quantiles}'::DOUBLE[])[round(interval_width * 100)::INT] * y_scale * sqrt(
            sigma ** 2 + factor ** 2 * 2 * len(deltas) * b ** 2 * greatest(0, t - 1) ** 3 / 3
        ) AS margin,
        yhat - margin AS yhat_lower,
        yhat + margin AS yhat_upper
    FROM {relation}
)"""


def _sum_terms(array_expr: str, term: str) -> str:
    return f"coalesce(list_sum(list_transform({array_expr}, lambda c, i: {term})), 0)"


def _fourier_series(coefficients: str, period: float) -> str:
    angle = f"2 * pi() * ((i + 1) // 2) * (ds - DATE '1970-01-01') / {period}"
    return _sum_terms(coefficients, f"c * if(i % 2 = 1, sin({angle}), cos({angle}))")
