"""DuckDB SQL reference implementations of selected text queries."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS},
starts AS (
    SELECT doc_id, unnest(list_transform(
        range(1, greatest(len(words), 2)), lambda i: array_to_string(words[i:i + 1], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
shingles AS (SELECT DISTINCT * FROM starts),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
