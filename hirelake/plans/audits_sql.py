"""DuckDB SQL stating what the audits, schema helpers and numbering return.

Each statement runs over the tables registered as views under their own names.
"""

DUPLICATE_SOURCE_ROWS = """
WITH v AS (
  SELECT id, name, datetime, department_id, job_id, count(*) AS n
  FROM hire_rows WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, CAST(sum(n) AS BIGINT) AS ROWS, count(*) AS VARIANTS, count(*) = 1 AS EXACT_REPEAT
FROM v GROUP BY id HAVING sum(n) >= 2
"""

DEPARTMENT_NAME_COLLISIONS = """
SELECT department AS DEPARTMENT, count(*) AS IDS, min(id) AS MIN_ID, max(id) AS MAX_ID
FROM dept_source WHERE department IS NOT NULL GROUP BY department HAVING count(*) >= 2
"""

JOB_NAME_COLLISIONS = """
SELECT job AS JOB, count(*) AS IDS, min(id) AS MIN_ID, max(id) AS MAX_ID
FROM job_source WHERE job IS NOT NULL GROUP BY job HAVING count(*) >= 2
"""

LOAD_RECONCILIATION = """
WITH s AS (SELECT id, count(*) AS c FROM hire_rows GROUP BY id),
     t AS (SELECT id, count(*) AS c FROM wh_hires GROUP BY id)
SELECT COALESCE(s.id, t.id) AS id, COALESCE(s.c, 0) AS SOURCE_ROWS, COALESCE(t.c, 0) AS TARGET_ROWS
FROM s FULL OUTER JOIN t ON s.id IS NOT DISTINCT FROM t.id
WHERE COALESCE(s.c, 0) <> COALESCE(t.c, 0)
"""

REPEATED_LOADS = """
WITH f AS (SELECT * FROM wh_hires WHERE id IS NOT NULL),
l AS (SELECT id, count(DISTINCT batch_id) AS LOADS, count(*) AS ROWS,
             min(batch_id) AS FIRST_BATCH, max(batch_id) AS LAST_BATCH FROM f GROUP BY id),
c AS (SELECT id, count(*) AS variants
      FROM (SELECT DISTINCT id, name, datetime, department_id, job_id FROM f) GROUP BY id)
SELECT l.id, LOADS, ROWS, FIRST_BATCH, LAST_BATCH, variants = 1 AS SAME_CONTENT
FROM l JOIN c USING (id) WHERE LOADS >= 2
"""

BATCH_SUMMARY = """
SELECT batch_id, count(*) AS ROWS,
       min(TRY_CAST(id AS BIGINT)) AS MIN_ID, max(TRY_CAST(id AS BIGINT)) AS MAX_ID,
       count(DISTINCT id) AS DISTINCT_IDS
FROM wh_hires WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

BATCH_GAP_CHECK = """
WITH b AS (SELECT DISTINCT batch_id FROM wh_hires WHERE batch_id IS NOT NULL),
n AS (SELECT batch_id, lead(batch_id) OVER (ORDER BY batch_id) AS nxt FROM b)
SELECT batch_id + 1 AS GAP_START, nxt - 1 AS GAP_END, nxt - batch_id - 1 AS MISSING
FROM n WHERE nxt - batch_id > 1
"""

# Source hires cleaned for loading, numbered in the load order.
CLEANED_SOURCE = """
cleaned AS (
  SELECT id, name,
         CASE WHEN datetime IS NULL OR datetime = '' THEN '1910-01-01T00:00:00Z' ELSE datetime END AS datetime,
         CASE WHEN department_id = '' THEN 0 ELSE CAST(department_id AS DOUBLE) END AS department_id,
         CASE WHEN job_id = '' THEN 0 ELSE CAST(job_id AS DOUBLE) END AS job_id
  FROM hire_rows
),
positioned AS (
  SELECT *, row_number() OVER (
      ORDER BY TRY_CAST(id AS BIGINT) ASC NULLS LAST, name ASC NULLS FIRST, datetime ASC NULLS FIRST,
               department_id ASC NULLS FIRST, job_id ASC NULLS FIRST) - 1 AS pos
  FROM cleaned
)
"""

CHUNK_NUMBERING = (
    "WITH "
    + CLEANED_SOURCE
    + "SELECT id, name, datetime, department_id, job_id, CAST(1 + pos // 500 AS BIGINT) AS CHUNK FROM positioned"
)


def _profile(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        blanks = f"count(*) FILTER (WHERE {name} = '')" if kind == "text" else "0"
        spaces = (
            f"count(*) FILTER (WHERE {name} <> '' AND regexp_full_match({name}, '\\s+'))"
            if kind == "text"
            else "0"
        )
        nans = f"count(*) FILTER (WHERE isnan({name}))" if kind == "float" else "0"
        parts.append(
            f"SELECT '{table}' AS TABLE_NAME, '{name}' AS COLUMN_NAME, count(*) AS ROWS, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS NULLS, CAST({blanks} AS BIGINT) AS BLANKS, "
            f"CAST({spaces} AS BIGINT) AS SPACES, CAST({nans} AS BIGINT) AS NANS FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE = (
    _profile("hire_rows", [(c, "text") for c in ("id", "name", "datetime", "department_id", "job_id")])
    + "\nUNION ALL\n"
    + _profile(
        "wh_hires",
        [
            ("id", "text"),
            ("name", "text"),
            ("datetime", "text"),
            ("department_id", "float"),
            ("job_id", "float"),
            ("batch_id", "int"),
        ],
    )
)


def _match_plan(dimension: str, target: str, source: str, name: str) -> str:
    return f"""
SELECT '{dimension}' AS DIMENSION, t.id AS ID,
       CASE WHEN s.id IS NOT NULL THEN 'update' ELSE 'keep' END AS ACTION,
       t.{name} AS OLD_NAME,
       CASE WHEN s.id IS NOT NULL THEN s.nm ELSE t.{name} END AS NEW_NAME
FROM {target} t
LEFT JOIN (SELECT id, any_value({name}) AS nm FROM {source} WHERE id IS NOT NULL GROUP BY id) s ON t.id = s.id
UNION ALL
SELECT '{dimension}', d.id, 'insert', NULL, d.{name}
FROM {source} d
WHERE d.id IS NULL OR NOT EXISTS (SELECT 1 FROM {target} t WHERE t.id = d.id)
"""


UPSERT_MATCH_PLAN = (
    "SELECT *, OLD_NAME IS DISTINCT FROM NEW_NAME AS CHANGED FROM ("
    + _match_plan("departments", "wh_departments", "dept_source", "department")
    + " UNION ALL "
    + _match_plan("jobs", "wh_jobs", "job_source", "job")
    + ")"
)

UPPERCASE_COLUMN_NAMES = """
SELECT id AS ID, name AS NAME, datetime AS DATETIME, department_id AS DEPARTMENT_ID,
       job_id AS JOB_ID, batch_id AS BATCH_ID
FROM wh_hires
"""

NORMALIZE_TYPES_FOR_SINK = """
SELECT file_name, strftime(timezone('UTC', landed_at), '%Y-%m-%d %H:%M:%S') AS landed_at, line_no, line
FROM hire_files
"""

WAREHOUSE_SCHEMA_MAPPING = """
SELECT table_name AS TABLE_NAME, CAST(ordinal_position AS INTEGER) AS POSITION,
       upper(column_name) AS COLUMN_NAME,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'HUGEINT') THEN 'INT'
            WHEN data_type IN ('DOUBLE', 'FLOAT', 'REAL') THEN 'FLOAT'
            WHEN data_type = 'VARCHAR' THEN 'STRING'
            WHEN data_type = 'BOOLEAN' THEN 'BOOLEAN'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP'
            ELSE 'STRING' END AS WAREHOUSE_TYPE
FROM information_schema.columns
WHERE table_name IN ('wh_hires', 'hire_files', 'dept_source')
"""

AUDIT_ORACLES = {
    "duplicate_source_rows": DUPLICATE_SOURCE_ROWS,
    "department_name_collisions": DEPARTMENT_NAME_COLLISIONS,
    "job_name_collisions": JOB_NAME_COLLISIONS,
    "load_reconciliation": LOAD_RECONCILIATION,
    "repeated_loads": REPEATED_LOADS,
    "batch_summary": BATCH_SUMMARY,
    "batch_gap_check": BATCH_GAP_CHECK,
    "chunk_numbering": CHUNK_NUMBERING,
    "missing_value_profile": MISSING_VALUE_PROFILE,
    "upsert_match_plan": UPSERT_MATCH_PLAN,
    "uppercase_column_names": UPPERCASE_COLUMN_NAMES,
    "normalize_types_for_sink": NORMALIZE_TYPES_FOR_SINK,
    "warehouse_schema_mapping": WAREHOUSE_SCHEMA_MAPPING,
}
