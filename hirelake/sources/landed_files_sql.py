"""DuckDB SQL stating what the landed-file jobs return, over the ``hire_files`` view."""

from hirelake.plans.reports_sql import HIRES_BY_QUARTER_EVERY_YEAR

# Lines classified as header, blank or data; data lines split into unquoted
# fields and given the reason they cannot load (NULL when they can).
CLASSIFIED_LINES = r"""
WITH l AS (
  SELECT file_name, landed_at, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM hire_files
),
k AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank' ELSE 'data' END AS kind FROM l
),
f AS (
  SELECT *,
         CASE WHEN kind = 'data' THEN list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1),
           lambda x: CASE WHEN starts_with(x, '"')
                     THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?$', 1), '""', '"')
                     ELSE x END) END AS fields
  FROM k
),
r AS (
  SELECT *,
         CASE WHEN kind <> 'data' THEN NULL
              WHEN len(fields) <> 5 THEN 'field_count'
              WHEN NOT (fields[4] = '' OR regexp_full_match(fields[4], '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'))
                THEN 'department_key'
              WHEN NOT (fields[5] = '' OR regexp_full_match(fields[5], '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'))
                THEN 'job_key'
         END AS reason
  FROM f
),
loadable AS (
  SELECT file_name, landed_at, line_no,
         NULLIF(fields[1], '') AS id, NULLIF(fields[2], '') AS name,
         CASE WHEN fields[3] = '' THEN '1910-01-01T00:00:00Z' ELSE fields[3] END AS datetime,
         CASE WHEN fields[4] = '' THEN 0 ELSE CAST(trim(fields[4], ' ' || chr(9)) AS DOUBLE) END AS department_id,
         CASE WHEN fields[5] = '' THEN 0 ELSE CAST(trim(fields[5], ' ' || chr(9)) AS DOUBLE) END AS job_id
  FROM r WHERE kind = 'data' AND reason IS NULL
)
"""

_HIRE_TIME = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}Z')
     THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"""

CSV_SCAN = (
    CLASSIFIED_LINES
    + """
SELECT file_name, line_no, NULLIF(fields[1], '') AS id, NULLIF(fields[2], '') AS name,
       NULLIF(fields[3], '') AS datetime, NULLIF(fields[4], '') AS department_id, NULLIF(fields[5], '') AS job_id
FROM r WHERE kind = 'data' AND len(fields) = 5
"""
)

SEED_SOURCE_FROM_CSV = (
    CLASSIFIED_LINES
    + """
SELECT file_name, line_no, fields[1] AS id, fields[2] AS name, fields[3] AS datetime,
       fields[4] AS department_id, fields[5] AS job_id
FROM r WHERE kind = 'data' AND len(fields) = 5
"""
)

CSV_ROW_VALIDATION = (
    CLASSIFIED_LINES
    + r"""
SELECT file_name, line_no, reason, regexp_replace(line, '\r$', '') AS line FROM r WHERE reason IS NOT NULL
"""
)

HIRE_FILE_INVENTORY = (
    CLASSIFIED_LINES
    + """
SELECT file_name, max(landed_at) AS LANDED_AT, count(*) AS LINES,
       count(*) FILTER (WHERE kind = 'blank') AS BLANK,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS LOADABLE,
       count(*) FILTER (WHERE reason IS NOT NULL) AS QUARANTINED,
       min(CASE WHEN kind = 'data' AND reason IS NULL THEN """
    + _HIRE_TIME.format(c="NULLIF(fields[3], '')")
    + """ END) AS FIRST_HIRED_AT,
       max(CASE WHEN kind = 'data' AND reason IS NULL THEN """
    + _HIRE_TIME.format(c="NULLIF(fields[3], '')")
    + """ END) AS LAST_HIRED_AT
FROM r GROUP BY file_name
"""
)

LATE_HIRE_ROWS = (
    CLASSIFIED_LINES
    + """,
timed AS (
  SELECT *, """
    + _HIRE_TIME.format(c="datetime")
    + """ AS HIRED_AT, timezone('UTC', landed_at) AS landed FROM loadable
),
q AS (SELECT *, date_trunc('quarter', HIRED_AT) + INTERVAL 3 MONTH AS qend FROM timed WHERE HIRED_AT IS NOT NULL)
SELECT file_name, line_no, id, HIRED_AT, landed_at AS LANDED_AT,
       CAST(floor((epoch_us(landed) - epoch_us(qend)) / 86400000000) AS BIGINT) AS DAYS_LATE
FROM q WHERE landed >= qend
"""
)

LATE_HIRES_BY_QUARTER = (
    "SELECT CAST(year(HIRED_AT) AS INTEGER) AS YEAR, CAST(quarter(HIRED_AT) AS INTEGER) AS QUARTER, "
    "count(*) AS LATE_ROWS, count(DISTINCT file_name) AS LATE_FILES, max(DAYS_LATE) AS MAX_DAYS_LATE "
    "FROM (" + LATE_HIRE_ROWS + ") l GROUP BY 1, 2"
)

RESENT_HIRE_FILES = """
WITH c AS (
  SELECT file_name, max(landed_at) AS landed_at, list(line ORDER BY line_no) AS content, count(*) AS LINES
  FROM hire_files GROUP BY file_name
),
g AS (
  SELECT *, first_value(file_name) OVER w AS first_file, first_value(landed_at) OVER w AS first_landed
  FROM c WINDOW w AS (PARTITION BY content ORDER BY landed_at, file_name)
)
SELECT file_name, first_file AS FIRST_FILE, first_landed AS FIRST_LANDED_AT, LINES
FROM g WHERE first_landed < landed_at
"""

STREAMING_HIRES_BY_QUARTER = (
    CLASSIFIED_LINES
    + """,
wh_hires AS (SELECT id, name, datetime, department_id, job_id, CAST(NULL AS BIGINT) AS batch_id FROM loadable),
wh_departments AS (SELECT * FROM dept_source),
wh_jobs AS (SELECT * FROM job_source)
SELECT * FROM ("""
    + HIRES_BY_QUARTER_EVERY_YEAR
    + ") s"
)

LATEST_HIRE_ROWS = (
    CLASSIFIED_LINES
    + """
SELECT id, name, datetime, department_id, job_id, file_name, line_no FROM loadable
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
"""
)

LANDED_FILE_ORACLES = {
    "csv_scan": CSV_SCAN,
    "seed_source_from_csv": SEED_SOURCE_FROM_CSV,
    "csv_row_validation": CSV_ROW_VALIDATION,
    "hire_file_inventory": HIRE_FILE_INVENTORY,
    "late_hire_rows": LATE_HIRE_ROWS,
    "late_hires_by_quarter": LATE_HIRES_BY_QUARTER,
    "resent_hire_files": RESENT_HIRE_FILES,
}
