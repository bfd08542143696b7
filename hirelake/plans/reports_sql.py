"""DuckDB SQL stating what each report in ``reports`` and ``operators.cleaning`` returns.

These are independent restatements used by the tests: each runs over the
tables registered as views under their own names and must give the same rows
as the Spark plan. ``:year`` stands for the report year.
"""

# Fact rows with cleaned keys, the date text (NULL as the 1920 sentinel) and
# its strict parse: exactly y-M-dTH:m:sZ with one- or two-digit fields.
_KEYED_FACT = r"""
fact AS (
  SELECT *,
         CAST(trunc(CASE WHEN department_id IS NULL OR isnan(department_id) THEN 0
                         ELSE department_id END) AS BIGINT) AS dep_key,
         CASE WHEN job_id IS NULL OR isnan(job_id) THEN 0 ELSE job_id END AS job_key,
         COALESCE(datetime, '1920-01-01T00:00:00Z') AS dt
  FROM wh_hires
),
timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z')
              THEN try_strptime(dt, '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM fact
),
pairs AS (
  SELECT t.*, d.department AS DEPARTMENT, j.job AS JOB
  FROM timed t
  JOIN wh_departments d ON d.id = t.dep_key
  JOIN wh_jobs j ON j.id = t.job_key
)
"""

HIRES_BY_QUARTER = (
    "WITH "
    + _KEYED_FACT
    + """
SELECT DEPARTMENT, JOB,
       count(*) FILTER (WHERE quarter(ts) = 1) AS Q1, count(*) FILTER (WHERE quarter(ts) = 2) AS Q2,
       count(*) FILTER (WHERE quarter(ts) = 3) AS Q3, count(*) FILTER (WHERE quarter(ts) = 4) AS Q4
FROM pairs
WHERE year(ts) = :year AND DEPARTMENT IS NOT NULL AND JOB IS NOT NULL
GROUP BY DEPARTMENT, JOB
ORDER BY DEPARTMENT, JOB
"""
)

HIRES_BY_QUARTER_EVERY_YEAR = (
    "WITH "
    + _KEYED_FACT
    + """
SELECT CAST(year(ts) AS INTEGER) AS YEAR, DEPARTMENT, JOB,
       count(*) FILTER (WHERE quarter(ts) = 1) AS Q1, count(*) FILTER (WHERE quarter(ts) = 2) AS Q2,
       count(*) FILTER (WHERE quarter(ts) = 3) AS Q3, count(*) FILTER (WHERE quarter(ts) = 4) AS Q4
FROM pairs
WHERE ts IS NOT NULL AND DEPARTMENT IS NOT NULL AND JOB IS NOT NULL
GROUP BY 1, 2, 3
"""
)

_TOTALS = (
    "WITH "
    + _KEYED_FACT
    + """,
totals AS (
  SELECT d.id AS ID, t.DEPARTMENT, t.TOTAL_HIRED
  FROM (SELECT DEPARTMENT, count(*) AS TOTAL_HIRED FROM pairs
        WHERE year(ts) = :year AND DEPARTMENT IS NOT NULL GROUP BY DEPARTMENT) t
  JOIN wh_departments d ON d.department = t.DEPARTMENT
)
"""
)

DEPARTMENT_TOTALS = _TOTALS + "SELECT ID, DEPARTMENT, TOTAL_HIRED FROM totals"

MEAN_DEPARTMENT_HIRES = (
    _TOTALS
    + """
SELECT count(*) AS DEPARTMENT_ROWS, avg(TOTAL_HIRED) AS MEAN_HIRED,
       CAST(round_even(avg(TOTAL_HIRED), 0) AS BIGINT) AS ROUNDED_MEAN
FROM totals
"""
)

DEPARTMENTS_ABOVE_MEAN = (
    _TOTALS
    + """
SELECT ID, DEPARTMENT, TOTAL_HIRED FROM totals
WHERE TOTAL_HIRED > (SELECT round_even(avg(TOTAL_HIRED), 0) FROM totals)
"""
)

DEPARTMENTS_ABOVE_MEAN_EVERY_YEAR = (
    "WITH "
    + _KEYED_FACT
    + """,
totals AS (
  SELECT t.YEAR, d.id AS ID, t.DEPARTMENT, t.TOTAL_HIRED
  FROM (SELECT CAST(year(ts) AS INTEGER) AS YEAR, DEPARTMENT, count(*) AS TOTAL_HIRED FROM pairs
        WHERE ts IS NOT NULL AND DEPARTMENT IS NOT NULL GROUP BY 1, 2) t
  JOIN wh_departments d ON d.department = t.DEPARTMENT
),
means AS (SELECT YEAR, round_even(avg(TOTAL_HIRED), 0) AS m FROM totals GROUP BY YEAR)
SELECT t.YEAR, t.ID, t.DEPARTMENT, t.TOTAL_HIRED
FROM totals t JOIN means USING (YEAR)
WHERE t.TOTAL_HIRED > means.m
"""
)

ENRICHED_HIRES = (
    "WITH " + _KEYED_FACT + "SELECT JOB, DEPARTMENT, name AS NAME, dt AS DATETIME FROM pairs"
)

_MATCHES = r"""
keyed AS (
  SELECT *,
         CAST(trunc(CASE WHEN department_id IS NULL OR isnan(department_id) THEN 0
                         ELSE department_id END) AS BIGINT) AS DEPARTMENT_KEY,
         CASE WHEN job_id IS NULL OR isnan(job_id) THEN 0 ELSE job_id END AS JOB_KEY
  FROM wh_hires
),
flagged AS (
  SELECT *,
         EXISTS (SELECT 1 FROM wh_departments d WHERE d.id = keyed.DEPARTMENT_KEY) AS dep_hit,
         EXISTS (SELECT 1 FROM wh_jobs j WHERE j.id = keyed.JOB_KEY) AS job_hit
  FROM keyed
)
"""

ORPHAN_HIRES = (
    "WITH "
    + _MATCHES
    + """
SELECT id, datetime, batch_id, DEPARTMENT_KEY, JOB_KEY,
       CASE WHEN NOT dep_hit AND NOT job_hit THEN 'both'
            WHEN NOT dep_hit THEN 'department' ELSE 'job' END AS REASON
FROM flagged WHERE NOT dep_hit OR NOT job_hit
"""
)

UNPARSED_HIRE_DATES = (
    "WITH "
    + _MATCHES
    + r"""
SELECT id, datetime, batch_id FROM flagged
WHERE dep_hit AND job_hit
  AND COALESCE(datetime, '1920-01-01T00:00:00Z') <> ''
  AND (CASE WHEN regexp_full_match(COALESCE(datetime, '1920-01-01T00:00:00Z'),
                 '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z')
            THEN try_strptime(COALESCE(datetime, '1920-01-01T00:00:00Z'), '%Y-%m-%dT%H:%M:%SZ') END) IS NULL
"""
)

QUARTER_FLAGS = (
    "WITH "
    + _KEYED_FACT
    + """
SELECT id, batch_id, CAST(year(ts) AS INTEGER) AS YEAR, CAST(quarter(ts) AS INTEGER) AS QUARTER,
       CAST(quarter(ts) = 1 AS BIGINT) AS Q1, CAST(quarter(ts) = 2 AS BIGINT) AS Q2,
       CAST(quarter(ts) = 3 AS BIGINT) AS Q3, CAST(quarter(ts) = 4 AS BIGINT) AS Q4
FROM timed WHERE ts IS NOT NULL
"""
)

FILTER_HIRE_YEAR = (
    "WITH "
    + _KEYED_FACT
    + """
SELECT id, name, datetime, department_id, job_id, batch_id FROM timed WHERE year(ts) = :year
"""
)

CLEAN_FOR_REPORT = """
SELECT id, name, COALESCE(datetime, '1920-01-01T00:00:00Z') AS DATETIME,
       CAST(trunc(CASE WHEN department_id IS NULL OR isnan(department_id) THEN 0
                       ELSE department_id END) AS BIGINT) AS DEPARTMENT_KEY,
       CASE WHEN job_id IS NULL OR isnan(job_id) THEN 0 ELSE job_id END AS JOB_KEY,
       batch_id
FROM wh_hires
"""

KEY_TO_INTEGER = """
SELECT id, department_id,
       CAST(trunc(CASE WHEN department_id IS NULL OR isnan(department_id) THEN 0
                       ELSE department_id END) AS BIGINT) AS DEPARTMENT_KEY
FROM wh_hires
"""

CLEAN_FOR_LOAD = """
SELECT id, name,
       CASE WHEN datetime IS NULL OR datetime = '' THEN '1910-01-01T00:00:00Z' ELSE datetime END AS datetime,
       CASE WHEN department_id = '' THEN 0 ELSE CAST(department_id AS DOUBLE) END AS department_id,
       CASE WHEN job_id = '' THEN 0 ELSE CAST(job_id AS DOUBLE) END AS job_id
FROM hire_rows
"""

MISSING_TO_BLANK = """
SELECT COALESCE(id, '') AS id, COALESCE(name, '') AS name, COALESCE(datetime, '') AS datetime,
       COALESCE(department_id, '') AS department_id, COALESCE(job_id, '') AS job_id
FROM hire_rows
"""

PARSE_HIRE_DATETIME = r"""
SELECT id, datetime,
       CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z')
            THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') END AS HIRED_AT
FROM hire_rows
"""


def with_year(sql: str, year: int) -> str:
    """``sql`` with its ``:year`` placeholder set."""
    return sql.replace(":year", str(int(year)))


# The source extracts restated as a warehouse: hires cleaned for loading,
# source dimensions in place of the warehouse ones.
_SOURCE_AS_WAREHOUSE = """
WITH wh_hires AS (
  SELECT id, name,
         CASE WHEN datetime IS NULL OR datetime = '' THEN '1910-01-01T00:00:00Z' ELSE datetime END AS datetime,
         CASE WHEN department_id = '' THEN 0 ELSE CAST(department_id AS DOUBLE) END AS department_id,
         CASE WHEN job_id = '' THEN 0 ELSE CAST(job_id AS DOUBLE) END AS job_id,
         CAST(NULL AS BIGINT) AS batch_id
  FROM hire_rows
),
wh_departments AS (SELECT * FROM dept_source),
wh_jobs AS (SELECT * FROM job_source)
"""

SOURCE_HIRES_BY_QUARTER = (
    _SOURCE_AS_WAREHOUSE + "SELECT * FROM (" + HIRES_BY_QUARTER + ") r ORDER BY DEPARTMENT, JOB"
)
SOURCE_DEPARTMENTS_ABOVE_MEAN = _SOURCE_AS_WAREHOUSE + "SELECT * FROM (" + DEPARTMENTS_ABOVE_MEAN + ") r"

DEPARTMENT_HIRES_TREND = (
    "WITH "
    + _KEYED_FACT
    + """,
per_year AS (
  SELECT DEPARTMENT, CAST(year(ts) AS INTEGER) AS YEAR, count(*) AS HIRES
  FROM pairs WHERE ts IS NOT NULL AND DEPARTMENT IS NOT NULL GROUP BY 1, 2
)
SELECT a.DEPARTMENT, a.YEAR, a.HIRES, COALESCE(b.HIRES, 0) AS PREVIOUS_HIRES,
       a.HIRES - COALESCE(b.HIRES, 0) AS CHANGE
FROM per_year a LEFT JOIN per_year b ON b.DEPARTMENT = a.DEPARTMENT AND b.YEAR = a.YEAR - 1
"""
)
