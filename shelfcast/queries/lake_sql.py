"""DuckDB reference SQL for the ``lake`` queries."""

from shelfcast.queries.shared_sql import IS_COMPLETE, parse_date


def _parse_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


LANDED = """
landed AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, file_name) - 1 AS n_skipped
    FROM csv_uploads WHERE dataset IN ('train', 'test', 'sample_submission')
    QUALIFY row_number() OVER (PARTITION BY dataset, file_name ORDER BY uploaded_at, upload_id) = 1
)"""

LANDED_RECORDS = rf"""{LANDED},
lines AS (
    SELECT dataset, file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM landed)
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
    FROM lines WHERE trim(line, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY dataset, file_name)
),
sales AS (
    SELECT *, {parse_date("fields[1]")} AS date, {_parse_integer("fields[2]", "BIGINT")} AS store,
        {_parse_integer("fields[3]", "BIGINT")} AS item, {_parse_integer("fields[4]", "INT")} AS sales
    FROM records WHERE dataset = 'train'
)"""

LANDED_HISTORY = f"""{LANDED_RECORDS},
history AS (
    SELECT store, item, date AS ds, sum(sales)::BIGINT AS y
    FROM sales WHERE {IS_COMPLETE} GROUP BY ALL
)"""

LANDED_FILES = f"""
WITH {LANDED}
SELECT dataset, file_name, upload_id, strlen(content) AS n_bytes, sha256(content) AS sha256,
    n_skipped
FROM landed
"""

SALES_CSV_RECORDS = (
    f"WITH {LANDED_RECORDS} SELECT file_name, date, store, item, sales FROM sales"
)

QUARANTINED_LINES = f"""
WITH {LANDED_RECORDS}
SELECT file_name, line_no, line, CASE
    WHEN len(fields) < 4 THEN 'short_line' WHEN date IS NULL THEN 'bad_date'
    WHEN store IS NULL THEN 'bad_store' WHEN item IS NULL THEN 'bad_item' ELSE 'bad_sales'
END AS reason
FROM sales WHERE NOT ({IS_COMPLETE})
"""

INGESTED_FILES = f"""
WITH {LANDED_RECORDS}
SELECT file_name, count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (NOT accepted) AS n_rejected, (sum(sales) FILTER (accepted))::BIGINT AS units,
    min(date) FILTER (accepted) AS first_day, max(date) FILTER (accepted) AS last_day
FROM (SELECT *, {IS_COMPLETE} AS accepted FROM sales) GROUP BY file_name
"""

# All submission columns except the predictions, which cannot be expressed in SQL.
SUBMISSION_REQUESTS = f"""
WITH {LANDED_HISTORY},
numbered AS (SELECT *, {_parse_integer("fields[1]", "BIGINT")} AS id FROM records),
ids AS (SELECT DISTINCT id FROM numbered WHERE dataset = 'sample_submission' AND id IS NOT NULL),
requests AS (
    SELECT id, line_no, {parse_date("fields[2]")} AS ds, {_parse_integer("fields[3]", "BIGINT")} AS store,
        {_parse_integer("fields[4]", "BIGINT")} AS item
    FROM numbered WHERE dataset = 'test'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
),
fitted AS (SELECT store, item, count(*) AS n_days FROM history GROUP BY ALL HAVING n_days >= 2)
SELECT id, store, item, ds, CASE
    WHEN line_no IS NULL THEN 'no_request' WHEN n_days IS NULL THEN 'no_model'
    WHEN ds IS NULL THEN 'bad_date' ELSE 'ok'
END AS status
FROM ids LEFT JOIN requests USING (id) LEFT JOIN fitted USING (store, item)
"""
