"""Landed CSV hire files: parsing, validation, audits and the streaming ingest."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random
import re
import uuid

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from hirelake import jobs
from hirelake.plans.audits_sql import AUDIT_ORACLES
from hirelake.sources import landed_files
from hirelake.sources.landed_files_sql import LANDED_FILE_ORACLES

LANDED = dt.datetime(2021, 7, 15, 12, 0, 0)
HEADER = "id,name,datetime,department_id,job_id"

# Made-up file contents: names, ids and the damaged lines are invented for the test.
LINES = [
    "\ufeff" + HEADER + "\r",
    '1,"Doe, Jane",2021-01-05T08:00:00Z,1,2\r',
    '2,"Say ""Hi""",2021-2-3T4:5:6Z, 12 ,1e3',
    "",
    "\r",
    "3,Short,2021-01-01T00:00:00Z",
    "4,Extra,2021-01-01T00:00:00Z,1,2,3",
    "5,BadDep,2021-01-01T00:00:00Z,abc,1",
    "6,BadJob,2021-01-01T00:00:00Z,1,N/A",
    "7,Blank, ,1, ",
    ",,,,",
    "8,Late,2021-03-31T23:59:59Z,,",
]


@pytest.fixture()
def files(spark):
    rows = [("a.csv", LANDED, i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no bigint, line string")


def python_split(text: str) -> list[str]:
    return next(csv.reader([text]))


def test_fields_match_the_csv_module(files):
    got = {r.line_no: list(r.fields) for r in landed_files.classify_lines(files).where("kind = 'data'").collect()}
    for line_no, fields in got.items():
        text = LINES[line_no - 1].rstrip("\r")
        assert fields == python_split(text), line_no


def test_kinds_and_reasons(files):
    rows = {r.line_no: (r.kind, r.reason) for r in landed_files.classify_lines(files).collect()}
    assert rows[1] == ("header", None)
    assert rows[4] == ("blank", None) and rows[5] == ("blank", None)
    assert rows[6] == ("data", "field_count") and rows[7] == ("data", "field_count")
    assert rows[8] == ("data", "department_key") and rows[9] == ("data", "job_key")
    assert rows[10] == ("data", "job_key")
    assert rows[11] == ("data", None) and rows[12] == ("data", None)


def test_loaded_values(files):
    rows = {r.line_no: r for r in landed_files.loadable_rows(files).collect()}
    assert rows[2].name == "Doe, Jane" and rows[3].name == 'Say "Hi"'
    assert (rows[3].department_id, rows[3].job_id) == (12.0, 1000.0)
    assert rows[11].id is None and rows[11].datetime == "1910-01-01T00:00:00Z"
    assert (rows[12].department_id, rows[12].job_id) == (0.0, 0.0)


def test_late_rows_count_days_after_quarter_end(files):
    late = {r.line_no: r.DAYS_LATE for r in landed_files.late_rows(files).collect()}
    # Landed 2021-07-15 12:00: Q1 hires ended 2021-04-01, 105 whole days before.
    assert late[2] == 105 and late[12] == 105
    assert 11 in late  # the 1910 sentinel of an empty date is late too


def test_resent_files(spark):
    rows = []
    for name, landed in (("b.csv", LANDED), ("a.csv", LANDED), ("c.csv", LANDED + dt.timedelta(days=1))):
        rows += [(name, landed, 1, HEADER), (name, landed, 2, "1,A,x,1,1")]
    rows += [("d.csv", LANDED + dt.timedelta(days=2), 1, HEADER), ("d.csv", LANDED + dt.timedelta(days=2), 2, "2,A,x,1,1")]
    df = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no bigint, line string")
    got = {r.file_name: r.FIRST_FILE for r in landed_files.resent_files(df).collect()}
    assert got == {"c.csv": "a.csv"}


LANDED_QUERIES = [
    "csv_scan",
    "csv_row_validation",
    "hire_file_inventory",
    "late_hire_rows",
    "late_hires_by_quarter",
    "resent_hire_files",
]
AUDIT_QUERIES = [
    "duplicate_source_rows",
    "department_name_collisions",
    "job_name_collisions",
    "load_reconciliation",
    "repeated_loads",
    "batch_summary",
    "batch_gap_check",
    "missing_value_profile",
    "upsert_match_plan",
    "uppercase_column_names",
    "normalize_types_for_sink",
    "warehouse_schema_mapping",
]


@pytest.mark.parametrize("name", LANDED_QUERIES + AUDIT_QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    sql = LANDED_FILE_ORACLES.get(name) or AUDIT_ORACLES[name]
    assert_same_rows(getattr(jobs, name)(spark, path), sql, path)


def test_read_landed_files_from_disk(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing-csv")
    os.makedirs(folder)
    # Made-up hire file with CRLF line ends, a quoted comma and a final line break.
    with open(os.path.join(folder, "hires_1.csv"), "w", newline="") as f:
        f.write(HEADER + "\r\n" + '1,"Doe, Jane",2021-01-05T08:00:00Z,1,2\r\n' + "\r\n" + "2,Bo,2021-02-01T00:00:00Z,3,4\r\n")
    lines = landed_files.read_landed_files(spark, folder)
    rows = sorted((r.line_no, r.line) for r in lines.collect())
    assert rows == [
        (1, HEADER + "\r"),
        (2, '1,"Doe, Jane",2021-01-05T08:00:00Z,1,2\r'),
        (3, "\r"),
        (4, "2,Bo,2021-02-01T00:00:00Z,3,4\r"),
    ]
    parsed = sorted((r.line_no, r.name) for r in landed_files.csv_rows(lines).collect())
    assert parsed == [(2, "Doe, Jane"), (4, "Bo")]


def test_read_landed_files_numbers_lines_across_blocks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing-big")
    os.makedirs(folder)
    # Made-up hire lines, enough to span many read blocks of 2 KB.
    lines = [HEADER] + [f"{i},Name {i},2021-01-05T08:00:00Z,{i % 7},{i % 11}" for i in range(1, 3001)]
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = landed_files.read_landed_files(spark, folder)
        assert read.rdd.getNumPartitions() > 10
        got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((n, i + 1, line) for n in ("a.csv", "b.csv") for i, line in enumerate(lines))
    assert got == want


def test_records_of_several_lines_read_as_the_csv_module_does(spark, scratch_dir, monkeypatch):
    # Made up: fields of commas, quotes, line breaks and blank lines.
    rng = random.Random(11)
    cell = lambda: "".join(rng.choice(['"', ",", "\n", "a", " ", "\r\n", "é"]) for _ in range(rng.randrange(6)))
    os.makedirs(f"{scratch_dir}/csv")
    want = []
    for name in ("a", "b", "c"):
        with open(f"{scratch_dir}/csv/{name}.csv", "w", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(landed_files.HEADER)
            writer.writerows([[cell() for _ in range(5)] for _ in range(60)])
        with open(f"{scratch_dir}/csv/{name}.csv", newline="") as file:
            want += [tuple(r) for r in list(csv.reader(file))[1:]]
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    try:
        for size in (2, 7, 100_000):
            monkeypatch.setattr(landed_files, "SLICE_LINES", size)
            lines = landed_files.read_landed_files(spark, f"{scratch_dir}/csv")
            assert lines.rdd.getNumPartitions() > 3
            rows = landed_files.csv_rows(landed_files.whole_records(lines), empty_as_null=False)
            assert sorted(tuple(r)[2:] for r in rows.collect()) == sorted(want)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_the_texts_of_records_are_shuffled_once(spark, files, scratch_dir):
    files.select("line").write.text(os.path.join(scratch_dir, "csv"))
    records = landed_files.whole_records(landed_files.read_landed_files(spark, os.path.join(scratch_dir, "csv")))
    plan = records._jdf.queryExecution().executedPlan().toString()
    # Below every other exchange, the texts are only counted.
    assert len(re.findall(r"Exchange hashpartitioning\(file_name#\d+, _home#\d+L", plan)) == 1
    assert "SortMergeJoin" not in plan and "Union" not in plan


def test_a_quote_that_is_never_closed_fails(spark, monkeypatch):
    monkeypatch.setattr(landed_files, "MOST_RECORD_LINES", 5)
    lines = spark.createDataFrame([("f", i, '"' if i == 3 else "x") for i in range(1, 20)], "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="a quote is not closed: f, line 3"):
        landed_files.whole_records(lines.withColumn("landed_at", F.current_timestamp())).collect()
