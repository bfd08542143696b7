"""The command line runs a job over a folder of tables and writes its result."""

from __future__ import annotations

import os

from hirelake.__main__ import main


def test_run_writes_parquet(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    main(["run", "departments_above_mean", "--tables", sf001, "--year", "2021", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["ID", "DEPARTMENT", "TOTAL_HIRED"]
    assert written.count() > 0


def test_full_run_publishes_both_reports(spark, sf001, scratch_dir):
    main(["full-run", "--tables", sf001, "--warehouse", "cli_test_wh", "--location", os.path.join(scratch_dir, "wh")])
    assert spark.catalog.tableExists("cli_test_wh.SECTION2A")
    assert spark.catalog.tableExists("cli_test_wh.SECTION2B")


def test_full_run_from_a_source_database(spark, sf001, scratch_dir):
    from hirelake.sources import jdbc

    url = "jdbc:derby:memory:cli_source;create=true"
    derby = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for table, name in (("hire_rows", "HIRED_EMPLOYEES"), ("dept_source", "DEPARTMENTS"), ("job_source", "JOBS")):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        jdbc.create_or_append(rows.toDF(*[c.upper() for c in rows.columns]), url, name, properties=derby)
    main([
        "full-run", "--source-url", url, "--source-driver", derby["driver"],
        "--source-tables", "HIRED_EMPLOYEES,DEPARTMENTS,JOBS", "--split-column", "id",
        "--warehouse", "cli_db_wh", "--location", os.path.join(scratch_dir, "dbwh"),
    ])
    assert spark.table("cli_db_wh.wh_hires").count() == spark.read.parquet(f"{sf001}/hire_rows.parquet").count()
