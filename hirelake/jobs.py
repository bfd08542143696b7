"""Runnable jobs over a folder of table extracts.

Each function takes a ``SparkSession`` and the folder that holds the tables
(one Parquet dataset per table, named after it), applies the session settings
the plans rely on, and returns the job's result as a lazy DataFrame.

Tables: ``hire_rows`` (source hires, all text), ``dept_source`` and
``job_source`` (source dimensions), ``wh_hires`` (warehouse fact),
``wh_departments`` and ``wh_jobs`` (warehouse dimensions) and ``hire_files``
(raw lines of landed CSV hire files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import schema
from hirelake.operators import batching, cleaning, upsert
from hirelake.plans import audits, reports
from hirelake.sources import landed_files
from hirelake.session import checkpoint_dir, configure
from hirelake.sources.extracts import read_extract


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_extract(spark, folder, n) for n in names]


def _warehouse(spark: SparkSession, folder: str) -> list[DataFrame]:
    return _tables(spark, folder, "wh_hires", "wh_departments", "wh_jobs")


# Reports over the warehouse ---------------------------------------------------


def hires_by_quarter(spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Hires of one year per department and job name, split by calendar quarter."""
    return reports.hires_by_quarter(*_warehouse(spark, folder), year)


def departments_above_mean(
    spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Departments whose hires in one year exceed the half-to-even rounded mean."""
    return reports.departments_above_mean(*_warehouse(spark, folder), year)


def department_totals(spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Hires of one year per department name, with every department id of that name."""
    return reports.department_totals(*_warehouse(spark, folder), year)


def mean_department_hires(
    spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """The mean hires per department row in one year and its rounded threshold."""
    return reports.mean_department_hires(*_warehouse(spark, folder), year)


def hires_by_quarter_every_year(spark: SparkSession, folder: str) -> DataFrame:
    """The quarterly report for every year at once."""
    return reports.hires_by_quarter_every_year(*_warehouse(spark, folder))


def departments_above_mean_every_year(spark: SparkSession, folder: str) -> DataFrame:
    """The above-mean report for every year, each year against its own mean."""
    return reports.departments_above_mean_every_year(*_warehouse(spark, folder))


def department_hires_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per department and year, with the previous year's hires and the change."""
    return reports.department_hires_trend(*_warehouse(spark, folder))


def enriched_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse hire joined to its department and job rows."""
    return reports.enriched_hires(*_warehouse(spark, folder))


def orphan_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse hires whose department or job key matches no dimension row."""
    return reports.orphan_hires(*_warehouse(spark, folder))


def unparsed_hire_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Joined warehouse hires whose non-blank date text does not parse."""
    return reports.unparsed_hire_dates(*_warehouse(spark, folder))


def approx_distinct_names_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct employee names per department name, all years."""
    return reports.approx_distinct_names_per_department(*_warehouse(spark, folder))


def quarter_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Year, quarter and quarter flags of every warehouse hire with a valid time."""
    (fact,) = _tables(spark, folder, "wh_hires")
    return reports.quarter_flags(fact)


def filter_hire_year(spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Warehouse hires whose parsed hire time falls in one year."""
    (fact,) = _tables(spark, folder, "wh_hires")
    return reports.filter_hire_year(fact, year)


# Cleaning ---------------------------------------------------------------------


def clean_for_load(spark: SparkSession, folder: str) -> DataFrame:
    """Source hires cleaned for loading (blank keys 0, missing dates the 1910 sentinel)."""
    (hires,) = _tables(spark, folder, "hire_rows")
    return cleaning.clean_for_load(hires)


def clean_for_report(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse hires keyed for reporting (missing keys 0, NULL dates the 1920 sentinel)."""
    (fact,) = _tables(spark, folder, "wh_hires")
    return cleaning.clean_for_report(fact)


def key_to_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Integer department join keys of the warehouse hires."""
    (fact,) = _tables(spark, folder, "wh_hires")
    return cleaning.key_to_integer(fact)


def missing_to_blank(spark: SparkSession, folder: str) -> DataFrame:
    """The source hire extract with every NULL replaced by ''."""
    (hires,) = _tables(spark, folder, "hire_rows")
    return cleaning.missing_to_blank(hires)


def parse_hire_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Source hire times parsed strictly; NULL where the text is not a valid time."""
    (hires,) = _tables(spark, folder, "hire_rows")
    return cleaning.parse_hire_datetime(hires)


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank, blank-only and NaN counts per column of the hire tables."""
    hires, fact = _tables(spark, folder, "hire_rows", "wh_hires")
    return cleaning.missing_value_profile({"hire_rows": hires, "wh_hires": fact})


# Source-side reports -------------------------------------------------------------


def _source_for_reports(spark: SparkSession, folder: str) -> list[DataFrame]:
    hires, deps, jbs = _tables(spark, folder, "hire_rows", "dept_source", "job_source")
    return [cleaning.clean_for_load(hires), deps, jbs]


def source_hires_by_quarter(
    spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """The quarterly report computed straight from the source extracts."""
    return reports.hires_by_quarter(*_source_for_reports(spark, folder), year)


def source_departments_above_mean(
    spark: SparkSession, folder: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """The above-mean report computed straight from the source extracts."""
    return reports.departments_above_mean(*_source_for_reports(spark, folder), year)


# Audits ---------------------------------------------------------------------------


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source hire ids occurring more than once, exact repeats told from re-entries."""
    (hires,) = _tables(spark, folder, "hire_rows")
    return audits.duplicate_source_rows(hires)


def department_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Department names carried by more than one source department id."""
    (deps,) = _tables(spark, folder, "dept_source")
    return audits.name_collisions(deps, "department", "DEPARTMENT")


def job_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Job titles carried by more than one source job id."""
    (jbs,) = _tables(spark, folder, "job_source")
    return audits.name_collisions(jbs, "job", "JOB")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Hire ids whose row counts differ between the source extract and the fact."""
    hires, fact = _tables(spark, folder, "hire_rows", "wh_hires")
    return audits.load_reconciliation(hires, fact)


def repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Hire ids the fact holds from more than one load batch."""
    (fact,) = _tables(spark, folder, "wh_hires")
    return audits.repeated_loads(fact)


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and id range of every load batch in the fact."""
    (fact,) = _tables(spark, folder, "wh_hires")
    return audits.batch_summary(fact)


def batch_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of batch numbers missing between the lowest and highest batch."""
    (fact,) = _tables(spark, folder, "wh_hires")
    return audits.batch_gaps(fact)


def upsert_match_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How upserting the source dimensions would treat every target and source row."""
    deps, jbs, wh_deps, wh_jbs = _tables(
        spark, folder, "dept_source", "job_source", "wh_departments", "wh_jobs"
    )
    d = upsert.match_plan(wh_deps, deps, "id", "department").select(
        F.lit("departments").alias("DIMENSION"), "*"
    )
    j = upsert.match_plan(wh_jbs, jbs, "id", "job").select(F.lit("jobs").alias("DIMENSION"), "*")
    return d.unionByName(j)


# Schemas and value forms ------------------------------------------------------------


def uppercase_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse fact with upper-case column names."""
    (fact,) = _tables(spark, folder, "wh_hires")
    return schema.uppercase_columns(fact)


def normalize_types_for_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Landed-file rows in the value forms a text-typed sink accepts."""
    (files,) = _tables(spark, folder, "hire_files")
    return schema.normalize_for_text_sink(files)


def warehouse_schema_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse column names and types for the columns of three hire tables."""
    names = ("wh_hires", "hire_files", "dept_source")
    return schema.schema_mapping(spark, dict(zip(names, _tables(spark, folder, *names))))


def conform_to_target_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned source hires cast to the fact's column types by name."""
    hires, fact = _tables(spark, folder, "hire_rows", "wh_hires")
    return schema.conform_to_schema(cleaning.clean_for_load(hires), fact.schema)


# Landed CSV files -------------------------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV hire files parsed into rows of five text fields."""
    (files,) = _tables(spark, folder, "hire_files")
    return landed_files.csv_rows(files)


def csv_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of landed hire files that cannot be loaded, with the reason."""
    (files,) = _tables(spark, folder, "hire_files")
    return landed_files.quarantined_lines(files)


def hire_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: arrival, line counts by kind and hire-time range."""
    (files,) = _tables(spark, folder, "hire_files")
    return landed_files.file_inventory(files)


def late_hire_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hires in landed files that arrived after their hire quarter had ended."""
    (files,) = _tables(spark, folder, "hire_files")
    return landed_files.late_rows(files)


def late_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Per hire quarter, how many hires in landed files arrived after it ended."""
    (files,) = _tables(spark, folder, "hire_files")
    return landed_files.late_hires_by_quarter(files)


def resent_hire_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose content repeats an earlier file's."""
    (files,) = _tables(spark, folder, "hire_files")
    return landed_files.resent_files(files)


def chunk_numbering(spark: SparkSession, folder: str, chunk_size: int = 500) -> DataFrame:
    """Cleaned source hires numbered in fixed-size chunks of the load order."""
    (hires,) = _tables(spark, folder, "hire_rows")
    checkpoint_dir(spark)
    return batching.number_in_chunks(cleaning.clean_for_load(hires), chunk_size)
