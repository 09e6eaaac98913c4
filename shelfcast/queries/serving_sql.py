"""DuckDB SQL equivalents of the queries in ``serving``."""

from shelfcast.queries.sales_sql import FUTURE_FRAME
from shelfcast.queries.shared_sql import (
    CURRENT_MODELS,
    HISTORY,
    HORIZON_LEADS,
    IS_COMPLETE,
    predicted,
    parse_request_date,
    to_utc_date,
)


def _url_decode(expr: str) -> str:
    """Build SQL to URL-decode byte by byte, which suffices as valid names, IDs and dates are ASCII."""
    tokens = (
        f"regexp_extract_all(replace({expr}, '+', ' '), '%[0-9A-Fa-f]{{2}}|%|[^%]+')"
    )
    decoded_token = "if(x[1] = '%' AND len(x) = 3, chr(('0x' || x[2:])::INT), x)"
    return f"coalesce(array_to_string(list_transform({tokens}, lambda x: {decoded_token}), ''), '')"


def _parse_canonical_id(expr: str) -> str:
    parsed_id = f"try_cast({expr} AS BIGINT)"
    return f"CASE WHEN {parsed_id}::VARCHAR = {expr} THEN {parsed_id} END"


_STATUS = """CASE
    WHEN model_id IS NULL THEN 'no_model' WHEN ds IS NULL THEN 'bad_date' ELSE 'ok'
END AS status"""

_REQUESTS = f"""
requests AS (
    SELECT DISTINCT request_id, received_at, store, item, {parse_request_date("date")} AS ds
    FROM scoring_requests
)"""

_REQUESTS_WITH_MODELS = f"""{CURRENT_MODELS}, {_REQUESTS},
asked AS (SELECT *, {_STATUS} FROM requests LEFT JOIN current_models USING (store, item))"""

PUBLISHED_MODELS = f"""
WITH {CURRENT_MODELS},
counts AS (
    SELECT store, item, count(*) FILTER (usable) AS n_usable,
        count(*) FILTER (NOT usable) AS n_rejected
    FROM checked_models GROUP BY ALL
)
SELECT store, item, model_id, training_date, n_usable, n_rejected
FROM counts LEFT JOIN current_models USING (store, item)
"""

SCORED_REQUESTS = f"""
WITH {_REQUESTS_WITH_MODELS}
SELECT request_id, store, item, ds, model_id, status, yhat, yhat_lower, yhat_upper
FROM {predicted("asked")}
"""

REQUEST_TRAFFIC = f"""
WITH {_REQUESTS_WITH_MODELS}
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, store,
    count(*) AS n_requests, count(*) FILTER (status = 'no_model') AS n_no_model,
    count(*) FILTER (status = 'bad_date') AS n_bad_date, count(*) FILTER (status = 'ok') AS n_ok
FROM asked GROUP BY ALL
"""

ANSWERED_POSTS = f"""
WITH {CURRENT_MODELS},
raw_fields AS (
    SELECT post_id, unnest(string_split(body, '&')) AS field,
        generate_subscripts(string_split(body, '&'), 1) AS field_no
    FROM form_posts
),
fields AS (
    SELECT post_id, field_no, {_url_decode("split_part(field, '=', 1)")} AS name,
        {_url_decode("regexp_replace(field, '^[^=]*=?', '')")} AS value
    FROM raw_fields
),
texts AS (
    SELECT post_id, arg_min(value, field_no) FILTER (name = 'date') AS date_text,
        arg_min(value, field_no) FILTER (name = 'store') AS store_text,
        arg_min(value, field_no) FILTER (name = 'item') AS item_text
    FROM form_posts LEFT JOIN fields USING (post_id) GROUP BY post_id
),
posts AS (
    SELECT post_id, {_parse_canonical_id("store_text")} AS store, {_parse_canonical_id("item_text")} AS item,
        {parse_request_date("date_text")} AS ds
    FROM texts
),
asked AS (SELECT *, {_STATUS} FROM posts LEFT JOIN current_models USING (store, item))
SELECT post_id, store, item, ds, status, yhat, yhat_lower, yhat_upper FROM {predicted("asked")}
"""

REPLAYED_REQUESTS = f"""
WITH {CURRENT_MODELS}, {_REQUESTS}, {HISTORY},
asked AS (
    SELECT r.*, c.* EXCLUDE (store, item)
    FROM requests r LEFT JOIN checked_models c
        ON c.usable AND c.store = r.store AND c.item = r.item
        AND c.training_date < {to_utc_date("r.received_at")}
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY training_date DESC, model_id DESC) = 1
)
SELECT request_id, store, item, ds, model_id, yhat, y AS actual
FROM {predicted("asked")} LEFT JOIN history USING (store, item, ds)
"""

SERIES_NEEDING_REFIT = f"""
WITH {CURRENT_MODELS},
counted AS (
    SELECT store, item, model_id,
        count(DISTINCT date) FILTER (model_id IS NULL OR date > ds_max) AS n_new_days,
        count(DISTINCT date) FILTER (
            date <= ds_max AND {to_utc_date("received_at")} > training_date) AS n_late_days
    FROM sales_records LEFT JOIN current_models USING (store, item)
    WHERE {IS_COMPLETE} GROUP BY ALL HAVING count(DISTINCT date) >= 2
),
interest AS (SELECT store, item, count(DISTINCT request_id) AS n FROM scoring_requests GROUP BY ALL)
SELECT store, item, model_id, CASE
    WHEN model_id IS NULL THEN 'no_model' WHEN n_late_days > 0 THEN 'late_sales' ELSE 'new_sales'
END AS reason, n_new_days, n_late_days, coalesce(n, 0) AS n_requests
FROM counted LEFT JOIN interest USING (store, item) WHERE n_new_days > 0 OR n_late_days > 0
"""

FORECAST_FROM_MODELS = f"""
WITH {CURRENT_MODELS},
days AS (SELECT * FROM ({FUTURE_FRAME}) JOIN current_models USING (store, item))
SELECT ds, store, item, y::FLOAT AS y, yhat::FLOAT AS yhat, yhat_upper::FLOAT AS yhat_upper,
    yhat_lower::FLOAT AS yhat_lower, interval_width::FLOAT AS interval_width, growth,
    daily_seasonality, weekly_seasonality, seasonality_mode, yearly_seasonality, training_date
FROM {predicted("days")}
"""

FORECAST_COMPONENTS = f"""
WITH {CURRENT_MODELS},
days AS (SELECT *, ds_max + lead_days AS ds FROM current_models, {HORIZON_LEADS})
SELECT store, item, ds, seasonality_mode, y_scale * g AS trend,
    if(seasonality_mode = 'additive', y_scale, trend) * weekly_wave AS weekly_effect,
    if(seasonality_mode = 'additive', y_scale, trend) * yearly_wave AS yearly_effect, yhat
FROM {predicted("days")}
"""

SERVING_ACCURACY = f"""
WITH {CURRENT_MODELS}, {HISTORY},
days AS (SELECT * FROM history JOIN current_models USING (store, item) WHERE ds > ds_max),
errors AS (
    SELECT store, item, model_id, count(*) AS n_days, avg(yhat - y) AS bias,
        avg(abs(yhat - y)) AS mae, sqrt(avg((yhat - y) ** 2)) AS rmse
    FROM {predicted("days")} GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(bias) < 1e-9, 0, bias) AS bias, if(mae < 1e-9, 0, mae) AS mae,
    if(rmse < 1e-9, 0, rmse) AS rmse)
FROM errors
"""

MODEL_VERSIONS = f"""
WITH {CURRENT_MODELS}, {HISTORY},
previous_models AS (
    SELECT * FROM checked_models ANTI JOIN current_models USING (model_id) WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY store, item ORDER BY training_date DESC, model_id DESC) = 1
),
new_days AS (SELECT * FROM history JOIN current_models USING (store, item) WHERE ds > ds_max),
old_days AS (SELECT * FROM history JOIN previous_models USING (store, item) WHERE ds > ds_max)
SELECT store, item, new.model_id, old.model_id AS previous_id, count(*) AS n_days,
    avg(abs(new.yhat - y)) AS mae, avg(abs(old.yhat - y)) AS previous_mae,
    mae > previous_mae * (1 + 1e-9) + 1e-9 AS is_worse
FROM {predicted("new_days")} new JOIN {predicted("old_days")} old USING (store, item, ds, y)
GROUP BY store, item, new.model_id, old.model_id
"""
