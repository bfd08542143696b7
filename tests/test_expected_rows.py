"""Audits, cleaning rules and loads against rows worked out by hand (all names are made up)."""

from __future__ import annotations

import os
import uuid

import pytest

from hirelake import jobs
from hirelake.operators import cleaning
from hirelake.plans import audits, loads, reports
from hirelake.sources import landed_files
from hirelake.sources.warehouse import Warehouse

SOURCE = "id string, name string, datetime string, department_id string, job_id string"
FACT = "id string, name string, datetime string, department_id double, job_id double, batch_id bigint"
NAN = float("nan")
MAY = "2021-05-05T00:00:00Z"
BLANK_DATE, NO_DATE = "1910-01-01T00:00:00Z", "1920-01-01T00:00:00Z"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def warehouse(spark, scratch_dir):
    namespace = f"t_{uuid.uuid4().hex[:10]}"
    return Warehouse.create(spark, namespace, location=os.path.join(scratch_dir, namespace))


@pytest.fixture()
def fact(spark):
    return spark.createDataFrame(
        [
            ("1", "Ana", MAY, 1.0, 1.0, 1),
            ("1", "Ana", MAY, 1.0, 1.0, 3),  # loaded again, unchanged
            ("2", "Bo", MAY, NAN, None, 1),
            ("2", "Bo", "2021-11-05T00:00:00Z", NAN, None, 3),  # loaded again with another date
            ("10", None, None, 2.9, 2.5, 3),
            ("x", "Cy", "2020-02-29T23:59:59Z", -1.5, 1.0, 3),  # no integer id
            (None, "Di", "", None, 1.0, 3),
            (None, "Di", "2021-13-01T00:00:00Z", None, 1.0, None),
        ],
        FACT,
    )


def test_repeated_loads(fact):
    assert rows(audits.repeated_loads(fact)) == [("1", 2, 2, 1, 3, True), ("2", 2, 2, 1, 3, False)]


def test_batch_summary(fact):
    assert rows(audits.batch_summary(fact)) == [(1, 2, 1, 2, 2), (3, 5, 1, 10, 4)]


def test_duplicate_source_rows(spark):
    source = [("1", "Ana", None, "1", "1")] * 2 + [("2", "Bo", MAY, "1", "1"), ("2", "Bo", MAY, "1", ""), ("2", "Bo", MAY, "1", "")]
    source += [("3", "Cy", MAY, "1", "1"), (" 3", "Cy", MAY, "1", "1"), (None, "Di", MAY, "1", "1"), (None, "Di", MAY, "1", "1")]
    found = audits.duplicate_source_rows(spark.createDataFrame(source, SOURCE))
    assert rows(found) == [("1", 2, 1, True), ("2", 3, 2, False)]


def test_name_collisions(spark):
    names = [(1, "Sales"), (2, "sales"), (7, "Sales"), (None, "Sales"), (3, None), (4, None), (5, ""), (6, "")]
    found = audits.name_collisions(spark.createDataFrame(names, "id bigint, department string"), "department", "DEPARTMENT")
    assert rows(found) == [("", 2, 5, 6), ("Sales", 3, 1, 7)]


def test_load_reconciliation(spark, fact):
    source = [(i, None, None, None, None) for i in ("1", "2", "2", "4", None)]
    found = audits.load_reconciliation(spark.createDataFrame(source, SOURCE), fact)
    assert rows(found) == [("1", 1, 2), ("10", 0, 1), ("4", 1, 0), ("x", 0, 1), (None, 1, 2)]


def test_clean_for_report(fact):
    found = {(r.id, r.batch_id): (r.DATETIME, r.DEPARTMENT_KEY, r.JOB_KEY) for r in cleaning.clean_for_report(fact).collect()}
    assert found == {
        ("1", 1): (MAY, 1, 1.0),
        ("1", 3): (MAY, 1, 1.0),
        ("2", 1): (MAY, 0, 0.0),
        ("2", 3): ("2021-11-05T00:00:00Z", 0, 0.0),
        ("10", 3): (NO_DATE, 2, 2.5),
        ("x", 3): ("2020-02-29T23:59:59Z", -1, 1.0),
        (None, 3): ("", 0, 1.0),
        (None, None): ("2021-13-01T00:00:00Z", 0, 1.0),
    }


def test_missing_to_blank(spark):
    df = spark.createDataFrame([(1, None, True), (None, " ", None)], "a int, b string, c boolean")
    assert rows(cleaning.missing_to_blank(df)) == [("", " ", ""), ("1", "", "true")]


def test_quarter_flags(fact):
    assert rows(reports.quarter_flags(fact)) == [
        ("1", 1, 2021, 2, 0, 1, 0, 0),
        ("1", 3, 2021, 2, 0, 1, 0, 0),
        ("10", 3, 1920, 1, 1, 0, 0, 0),
        ("2", 1, 2021, 2, 0, 1, 0, 0),
        ("2", 3, 2021, 4, 0, 0, 0, 1),
        ("x", 3, 2020, 1, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("year, ids", [(2021, ["1", "1", "2", "2"]), (2020, ["x"]), (1920, ["10"]), (1910, [])])
def test_filter_hire_year(fact, year, ids):
    found = reports.filter_hire_year(fact, year)
    assert found.columns == fact.columns
    assert sorted(r.id for r in found.collect()) == ids


def test_enriched_hires(spark, fact):
    deps = spark.createDataFrame([(1, "Sales"), (1, "Shops"), (2, None), (0, "Nowhere")], "id bigint, department string")
    jbs = spark.createDataFrame([(1, "Clerk"), (2, "Cook")], "id bigint, job string")
    assert rows(reports.enriched_hires(fact, deps, jbs)) == [
        ("Clerk", "Nowhere", "Di", ""),
        ("Clerk", "Nowhere", "Di", "2021-13-01T00:00:00Z"),
        *[("Clerk", "Sales", "Ana", MAY)] * 2,
        *[("Clerk", "Shops", "Ana", MAY)] * 2,
    ]


def test_report_changes(spark):
    schema = "DEPARTMENT string, JOB string, Q1 bigint, Q2 bigint, Q3 bigint, Q4 bigint"
    before = spark.createDataFrame([("Sales", "Clerk", 1, 2, 0, 0), ("Legal", "Clerk", 5, 0, 0, 0)], schema)
    after = spark.createDataFrame([("Sales", "Clerk", 1, 3, 0, 1), ("Sales", "Cook", 0, 0, 7, 0)], schema)
    assert rows(reports.report_changes(before, after)) == [
        ("Legal", "Clerk", 1, 5, 0),
        ("Sales", "Clerk", 2, 2, 3),
        ("Sales", "Clerk", 4, 0, 1),
        ("Sales", "Cook", 3, 0, 7),
    ]


def test_reports_straight_from_the_source(spark, scratch_dir):
    hires = [("1", "Ana", MAY, "1", "1"), ("2", "Bo", MAY, "1", "1"), ("3", "Cy", MAY, "2", ""), ("4", "Di", "", "2", "1")]
    tables = {
        "hire_rows": (hires, SOURCE),
        "dept_source": ([(1, "Sales"), (2, "Legal")], "id bigint, department string"),
        "job_source": ([(1, "Clerk"), (0, "Unknown")], "id bigint, job string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert rows(jobs.source_hires_by_quarter(spark, scratch_dir)) == [
        ("Legal", "Unknown", 0, 1, 0, 0), ("Sales", "Clerk", 0, 2, 0, 0)
    ]
    # The mean of 2 and 1 is 1.5, which rounds to 2.
    assert rows(jobs.source_departments_above_mean(spark, scratch_dir)) == []
    assert rows(jobs.source_hires_by_quarter(spark, scratch_dir, 1910)) == [("Legal", "Clerk", 1, 0, 0, 0)]


def test_incremental_ingest_takes_higher_ids(spark, warehouse, fact):
    warehouse.append(fact, "wh_hires")
    source = [("9", "Old", MAY, "1", "1"), ("10", "Old", MAY, "1", "1"), ("11", "Ed", "", "", "2"), ("100", "Fay", MAY, None, "1")]
    source += [("z", "No integer", MAY, "1", "1"), (None, "No id", MAY, "1", "1")]
    loads.incremental_ingest(warehouse, spark.createDataFrame(source, SOURCE), 1)
    new = warehouse.read("wh_hires").where("batch_id > 3")
    assert rows(new) == [("100", "Fay", MAY, None, 1.0, 5), ("11", "Ed", BLANK_DATE, 0.0, 2.0, 4)]


def test_append_with_batch_id_is_one_batch(spark, warehouse, fact):
    warehouse.append(fact, "wh_hires")
    source = spark.createDataFrame([("1", "Ana", MAY, "1", "1"), ("5", "Gil", None, "3", "")], SOURCE)
    loads.append_with_batch_id(warehouse, source)
    new = warehouse.read("wh_hires").where("batch_id > 3")
    assert rows(new) == [("1", "Ana", MAY, 1.0, 1.0, 4), ("5", "Gil", BLANK_DATE, 3.0, 0.0, 4)]


@pytest.fixture()
def landed(spark):
    """Two landed files; the first line of each is its header."""
    header = "id,name,datetime,department_id,job_id"
    lines = [
        ("a.csv", "2021-04-01 00:00:00", 1, header),
        ("a.csv", "2021-04-01 00:00:00", 2, "1,Ana,2021-03-31T23:00:00Z,1,1"),  # lands as its quarter has just ended
        ("a.csv", "2021-04-01 00:00:00", 3, "2,Bo,2021-04-01T00:00:00Z,1,1"),  # its quarter is still running
        ("b.csv", "2021-04-11 12:00:00", 1, header),
        ("b.csv", "2021-04-11 12:00:00", 2, "3,Cy,2021-01-01T00:00:00Z,1,1"),
        ("b.csv", "2021-04-11 12:00:00", 3, "4,Di,2021-01-01T00:00:00Z,x,1"),  # cannot be loaded
        ("b.csv", "2021-04-11 12:00:00", 4, ""),
    ]
    files = spark.createDataFrame(lines, "file_name string, landed string, line_no bigint, line string")
    return files.selectExpr("file_name", "cast(landed AS timestamp) AS landed_at", "line_no", "line")


def test_late_hires_by_quarter(landed):
    assert rows(landed_files.late_hires_by_quarter(landed)) == [(2021, 1, 2, 2, 10)]


def test_file_inventory(landed):
    counts = landed_files.file_inventory(landed).select("file_name", "LINES", "BLANK", "LOADABLE", "QUARANTINED")
    assert rows(counts) == [("a.csv", 3, 0, 2, 0), ("b.csv", 4, 1, 1, 1)]
