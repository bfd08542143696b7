"""Reports over the warehouse: hand-checked cases and DuckDB restatements."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from hirelake import jobs
from hirelake.plans import reports
from hirelake.plans import reports_sql as S

FACT_SCHEMA = "id string, name string, datetime string, department_id double, job_id double, batch_id bigint"
NAN = float("nan")


@pytest.fixture()
def small(spark):
    """A warehouse where each hire row exercises one rule (names are made up)."""
    fact = spark.createDataFrame(
        [
            ("1", "Ana", "2021-01-01T00:00:00Z", 1.0, 1.0, 1),  # first second of Q1
            ("2", "Bo", "2021-03-31T23:59:59Z", 1.0, 3.0, 1),  # job 3 shares a name with job 1
            ("3", "", "2021-04-01T00:00:00Z", 1.0, 2.0, 1),  # blank name still counts
            ("4", "Di", "2021-9-30T1:2:3Z", 2.0, 2.0, 1),  # unpadded fields parse
            ("5", "Ed", "2021-12-31T23:59:59Z", 2.7, 2.0, 1),  # department key truncates to 2
            ("6", "Fay", "2022-01-01T00:00:00Z", 2.0, 2.0, 1),  # outside the year
            ("7", "Gil", "1910-01-01T00:00:00Z", 1.0, 1.0, 1),  # load-time sentinel
            ("8", "Hal", None, 1.0, 1.0, 1),  # NULL date: 1920 at report time
            ("9", "Ivy", "2021-05-05T00:00:00Z", 0.0, 1.0, 1),  # key 0 matches nothing
            ("10", "Jo", "2021-05-05T00:00:00Z", 3.0, None, 1),  # no job
            ("11", "Kit", "junk", 99.0, 1.0, 1),  # bad date on an orphan row
            ("12", "Lu", "2021-05-05T00:00:00Z", 1.0, 1.5, 1),  # job key is not truncated
            ("13", "Mo", "2021-05-05T00:00:00Z", NAN, 1.0, 1),  # NaN key is 0
            ("14", "Ned", "2021-02-30T00:00:00Z", 1.0, 1.0, 1),  # impossible date
        ],
        FACT_SCHEMA,
    )
    deps = spark.createDataFrame(
        [(1, "Sales"), (2, "Legal"), (3, "Support"), (None, "Sales")], "id bigint, department string"
    )
    jbs = spark.createDataFrame([(1, "Analyst"), (2, "Engineer"), (3, "Analyst")], "id bigint, job string")
    return fact, deps, jbs


def test_hires_by_quarter_small(small):
    rows = [tuple(r) for r in reports.hires_by_quarter(*small, 2021).collect()]
    assert rows == [
        ("Legal", "Engineer", 0, 0, 1, 1),
        ("Sales", "Analyst", 2, 0, 0, 0),
        ("Sales", "Engineer", 0, 1, 0, 0),
    ]


def test_missing_date_counts_in_1920(small):
    rows = [tuple(r) for r in reports.hires_by_quarter(*small, 1920).collect()]
    assert rows == [("Sales", "Analyst", 1, 0, 0, 0)]


def test_departments_above_mean_rounds_half_to_even(small):
    # Sales 3 (ids 1 and NULL), Legal 2: mean of 3, 3, 2 is 2.67 -> 3, nothing above.
    assert reports.departments_above_mean(*small, 2021).collect() == []
    fact, deps, jbs = small
    deps_unique = deps.where("id IS NOT NULL")
    # Sales 3, Legal 2: mean 2.5 rounds to 2, so only Sales is above it.
    rows = [tuple(r) for r in reports.departments_above_mean(fact, deps_unique, jbs, 2021).collect()]
    assert rows == [(1, "Sales", 3)]
    mean = reports.mean_department_hires(fact, deps_unique, jbs, 2021).first()
    assert (mean.DEPARTMENT_ROWS, mean.MEAN_HIRED, mean.ROUNDED_MEAN) == (2, 2.5, 2)


def test_department_totals_repeat_shared_names(small):
    rows = sorted((tuple(r) for r in reports.department_totals(*small, 2021).collect()), key=repr)
    assert rows == sorted([(1, "Sales", 3), (None, "Sales", 3), (2, "Legal", 2)], key=repr)


def test_empty_year_gives_empty_reports(small):
    assert reports.hires_by_quarter(*small, 1999).collect() == []
    assert reports.departments_above_mean(*small, 1999).collect() == []
    mean = reports.mean_department_hires(*small, 1999).first()
    assert (mean.DEPARTMENT_ROWS, mean.MEAN_HIRED, mean.ROUNDED_MEAN) == (0, None, None)


def test_orphans_and_unparsed(small):
    orphans = {r.id: r.REASON for r in reports.orphan_hires(*small).collect()}
    assert orphans == {"9": "department", "10": "job", "11": "department", "12": "job", "13": "department"}
    assert [r.id for r in reports.unparsed_hire_dates(*small).collect()] == ["14"]


def test_every_year_matches_single_year(small):
    every = reports.hires_by_quarter_every_year(*small)
    one = every.where("YEAR = 2021").drop("YEAR").orderBy("DEPARTMENT", "JOB").collect()
    assert one == reports.hires_by_quarter(*small, 2021).collect()


def test_department_hires_trend(small):
    rows = {(r.DEPARTMENT, r.YEAR): (r.HIRES, r.PREVIOUS_HIRES, r.CHANGE) for r in reports.department_hires_trend(*small).collect()}
    assert rows[("Legal", 2021)] == (2, 0, 2)
    assert rows[("Legal", 2022)] == (1, 2, -1)
    assert rows[("Sales", 1920)] == (1, 0, 1)


ORACLES = {
    "hires_by_quarter": S.with_year(S.HIRES_BY_QUARTER, 2021),
    "departments_above_mean": S.with_year(S.DEPARTMENTS_ABOVE_MEAN, 2021),
    "department_totals": S.with_year(S.DEPARTMENT_TOTALS, 2021),
    "mean_department_hires": S.with_year(S.MEAN_DEPARTMENT_HIRES, 2021),
    "hires_by_quarter_every_year": S.HIRES_BY_QUARTER_EVERY_YEAR,
    "departments_above_mean_every_year": S.DEPARTMENTS_ABOVE_MEAN_EVERY_YEAR,
    "enriched_hires": S.ENRICHED_HIRES,
    "department_hires_trend": S.DEPARTMENT_HIRES_TREND,
    "orphan_hires": S.ORPHAN_HIRES,
    "unparsed_hire_dates": S.UNPARSED_HIRE_DATES,
    "quarter_flags": S.QUARTER_FLAGS,
    "filter_hire_year": S.with_year(S.FILTER_HIRE_YEAR, 2021),
    "clean_for_report": S.CLEAN_FOR_REPORT,
    "key_to_integer": S.KEY_TO_INTEGER,
    "clean_for_load": S.CLEAN_FOR_LOAD,
    "missing_to_blank": S.MISSING_TO_BLANK,
    "parse_hire_datetime": S.PARSE_HIRE_DATETIME,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    ordered = name == "hires_by_quarter"
    assert_same_rows(getattr(jobs, name)(spark, path), ORACLES[name], path, ordered=ordered)
