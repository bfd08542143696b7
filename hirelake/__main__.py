"""Command line: run a job over a folder of Parquet tables, or a full load and publish.

    python -m hirelake run hires_by_quarter --tables /data/extracts --year 2021 --out /data/out/q
    python -m hirelake full-run --tables /data/extracts --warehouse warehouse --year 2021
    python -m hirelake full-run --source-url jdbc:postgresql://db/hr --source-driver org.postgresql.Driver \
        --warehouse warehouse

``run`` writes the job's result as Parquet to ``--out`` (or prints it); ``full-run``
ingests the source hires, departments and jobs into the warehouse namespace and
publishes both reports there. The sources are ``hire_rows``, ``dept_source`` and
``job_source`` in a folder of Parquet tables, or the tables named by
``--source-tables`` in a database reached over JDBC (user and password come from
``--source-user`` and the ``HIRELAKE_SOURCE_PASSWORD`` environment variable). With
``--split-column``, several tasks read the hires. The warehouse can be a database too:
``--catalog`` names a JDBC catalog of the session, and ``--control-dir`` a shared folder
for the bookkeeping of its loads.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from hirelake import jobs
from hirelake.plans import loads
from hirelake.session import configure
from hirelake.sources import jdbc
from hirelake.sources.extracts import read_extract
from hirelake.sources.warehouse import Warehouse


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hirelake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=_job_names())
    run.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    run.add_argument("--year", type=int, help="report year, for jobs that take one")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    full = sub.add_parser("full-run", help="ingest the sources and publish both reports")
    full.add_argument("--tables", help="folder with hire_rows, dept_source, job_source")
    full.add_argument("--source-url", help="JDBC URL of the source database instead of a folder")
    full.add_argument("--source-driver", help="JDBC driver class of the source database")
    full.add_argument("--source-user", help="user name for the source database")
    full.add_argument(
        "--source-tables",
        default="hired_employees,departments,jobs",
        help="source hire, department and job tables, comma-separated",
    )
    full.add_argument("--split-column", help="column of the hire table by which several tasks read it")
    full.add_argument("--catalog", help="catalog of the warehouse, if not the session's own")
    full.add_argument("--control-dir", help="shared folder for the bookkeeping of loads into another catalog")
    full.add_argument("--warehouse", required=True, help="catalog namespace of the warehouse")
    full.add_argument("--location", help="storage location when the namespace is created")
    full.add_argument("--year", type=int, default=2021)
    full.add_argument("--chunk-size", type=int, default=loads.CHUNK_SIZE)
    full.add_argument(
        "--fail-on-unparsed",
        action="store_true",
        help="stop before publishing when joined hires have dates that do not parse",
    )
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"hirelake {args.command}").getOrCreate())
    if args.command == "run":
        fn = getattr(jobs, args.job)
        kwargs = {"year": args.year} if args.year is not None and "year" in inspect.signature(fn).parameters else {}
        result = fn(spark, args.tables, **kwargs)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    else:
        if args.catalog:
            warehouse = Warehouse(spark, args.warehouse, args.catalog, args.control_dir)
        else:
            warehouse = Warehouse.create(spark, args.warehouse, args.location)
        if args.source_url:
            props = {"driver": args.source_driver} if args.source_driver else {}
            if args.source_user:
                props["user"] = args.source_user
                props["password"] = os.environ.get("HIRELAKE_SOURCE_PASSWORD", "")
            names = args.source_tables.split(",")
            deps, jbs = (jdbc.read_table(spark, args.source_url, n, props) for n in names[1:])
            # The database may change, or order its rows anew, while the load runs.
            hires = loads.snapshot(jdbc.read_table(spark, args.source_url, names[0], props, args.split_column))
        elif args.tables:
            hires, deps, jbs = (read_extract(spark, args.tables, n) for n in ("hire_rows", "dept_source", "job_source"))
        else:
            parser.error("full-run needs --tables or --source-url")
        loads.ingest_source(warehouse, hires, deps, jbs, args.chunk_size)
        loads.publish_reports(warehouse, args.year, fail_on_unparsed=args.fail_on_unparsed)
        warehouse.read(loads.REPORT_ABOVE_MEAN).show(50, truncate=False)


if __name__ == "__main__":
    main()
