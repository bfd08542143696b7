"""Cleaning rules for hire rows at load time and at report time.

Source extracts carry every column as text; the warehouse fact stores keys as
doubles. Missing values come in three forms (NULL, ``''`` and NaN) and each rule
says which forms it covers.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.dates import hire_time, load_date_text, report_date_text
from hirelake.functions.keys import (
    bad_key_text,
    department_key,
    job_key,
    key_number,
    number_from_key_text,
)
from hirelake.functions.schema import lower_names

FACT_KEY_COLUMNS = ("department_id", "job_id")
SOURCE_COLUMNS = ("id", "name", "datetime", "department_id", "job_id")


def _as_number(df: DataFrame, name: str) -> F.Column:
    if isinstance(df.schema[name].dataType, T.StringType):
        return number_from_key_text(F.col(name), name)
    return F.col(name).cast("double")


def clean_for_load(hires: DataFrame) -> DataFrame:
    """Clean source hire rows before they are appended to the warehouse fact.

    * ``department_id``, ``job_id``: ``''`` becomes 0, number text becomes its
      double value, NULL stays NULL; text that is no number fails the query.
    * ``datetime``: ``''`` or NULL becomes the 1910 sentinel, other text is kept.
    * ``id`` and ``name`` are unchanged. No row is dropped.

    Column names match without regard to case. Applying it to rows it has already
    cleaned changes nothing.
    """
    hires = lower_names(hires)
    return hires.select(
        F.col("id").cast("string").alias("id"),
        F.col("name").cast("string").alias("name"),
        load_date_text(F.col("datetime").cast("string")).alias("datetime"),
        _as_number(hires, "department_id").alias("department_id"),
        _as_number(hires, "job_id").alias("job_id"),
    )


def clean_for_load_flagged(hires: DataFrame, flag: str = "_bad_key") -> DataFrame:
    """``clean_for_load`` that marks key text which is no number instead of failing.

    The key is NULL in a marked row and ``flag`` is true; callers count the
    marked rows and stop before writing anything.
    """
    hires = lower_names(hires)
    texts = [c for c in FACT_KEY_COLUMNS if isinstance(hires.schema[c].dataType, T.StringType)]

    def number(name: str) -> F.Column:
        if name in texts:
            c = F.col(name)
            return F.when(c == F.lit(""), F.lit(0.0)).otherwise(key_number(c))
        return F.col(name).cast("double")

    # A step of its own, so the flag comes from the numbers and no key is parsed twice.
    cleaned = hires.select(
        F.col("id").cast("string").alias("id"),
        F.col("name").cast("string").alias("name"),
        load_date_text(F.col("datetime").cast("string")).alias("datetime"),
        *[number(c).alias(c) for c in FACT_KEY_COLUMNS],
        *[F.col(c).isNotNull().alias(f"_had_{c}") for c in texts],
    )
    bad = reduce(or_, [F.col(f"_had_{c}") & F.col(c).isNull() for c in texts], F.lit(False))
    return cleaned.select(*SOURCE_COLUMNS, bad.alias(flag))


def count_rows_and_bad_keys(hires: DataFrame) -> DataFrame:
    """One row: ``__rows`` and, per text key column, how many values are not numbers.

    Lets a load fail before anything is written instead of mid-write.
    """
    hires = lower_names(hires)
    checks = [
        F.count_if(bad_key_text(F.col(c))).alias(c)
        for c in FACT_KEY_COLUMNS
        if isinstance(hires.schema[c].dataType, T.StringType)
    ]
    return hires.agg(F.count(F.lit(1)).alias("__rows"), *checks)


def assert_keys_are_numbers(hires: DataFrame) -> int:
    """Raise ``ValueError`` if any key text in ``hires`` is not a number; else return
    the number of rows (both from one pass)."""
    row = count_rows_and_bad_keys(hires).first().asDict()
    rows = row.pop("__rows")
    bad = {k: v for k, v in row.items() if v}
    if bad:
        raise ValueError(f"key text that is not a number, per column: {bad}")
    return rows


def clean_for_report(fact: DataFrame) -> DataFrame:
    """Warehouse fact rows keyed for the report joins.

    ``DATETIME`` is ``datetime`` with NULL read as the 1920 sentinel (``''``
    stays ``''``); ``DEPARTMENT_KEY`` is ``department_id`` with NULL or NaN as 0,
    truncated toward zero; ``JOB_KEY`` is ``job_id`` with NULL or NaN as 0,
    fraction kept. No row is dropped and no text is trimmed.
    """
    return fact.select(
        "id",
        "name",
        report_date_text(F.col("datetime")).alias("DATETIME"),
        department_key(F.col("department_id")).alias("DEPARTMENT_KEY"),
        job_key(F.col("job_id")).alias("JOB_KEY"),
        "batch_id",
    )


def key_to_integer(fact: DataFrame) -> DataFrame:
    """``department_id`` with its integer join key (NULL or NaN as 0, truncated)."""
    return fact.select(
        "id", "department_id", department_key(F.col("department_id")).alias("DEPARTMENT_KEY")
    )


def missing_to_blank(df: DataFrame) -> DataFrame:
    """Every NULL, in every column, becomes ``''``; all columns become text.

    ``DataFrame.fillna('')`` would skip non-text columns, so each column is cast
    to text first.
    """
    return df.select(
        [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns]
    )


def parse_hire_datetime(hires: DataFrame) -> DataFrame:
    """Each row's ``id`` and ``datetime`` with ``HIRED_AT``, its strictly parsed time."""
    return hires.select("id", "datetime", hire_time(F.col("datetime")).alias("HIRED_AT"))


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Count NULL, ``''``, blank-only text and NaN per column of each table.

    Every table is scanned once, with one aggregate per column; the results of
    the tables are stacked into one row per (table, column).
    """
    parts = []
    for table_name, df in tables.items():
        zero = F.lit(0).cast("long")
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for field in df.schema.fields:
            c = F.col(field.name)
            is_text = isinstance(field.dataType, T.StringType)
            is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
            aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
            aggs.append(
                (F.count_if(c == F.lit("")) if is_text else zero).alias(f"{field.name}__blanks")
            )
            aggs.append(
                (
                    F.count_if((c != F.lit("")) & c.rlike(r"^\s+\z")) if is_text else zero
                ).alias(f"{field.name}__spaces")
            )
            aggs.append(
                (F.count_if(F.isnan(c)) if is_float else zero).alias(f"{field.name}__nans")
            )
        wide = df.agg(*aggs)
        stacked = ", ".join(
            f"'{f.name.lower()}', `{f.name}__nulls`, `{f.name}__blanks`, "
            f"`{f.name}__spaces`, `{f.name}__nans`"
            for f in df.schema.fields
        )
        parts.append(
            wide.selectExpr(
                f"'{table_name}' AS TABLE_NAME",
                "__rows AS ROWS",
                f"stack({len(df.schema.fields)}, {stacked}) "
                "AS (COLUMN_NAME, NULLS, BLANKS, SPACES, NANS)",
            ).select(
                "TABLE_NAME",
                "COLUMN_NAME",
                F.col("ROWS").cast("long").alias("ROWS"),
                F.col("NULLS").cast("long").alias("NULLS"),
                F.col("BLANKS").cast("long").alias("BLANKS"),
                F.col("SPACES").cast("long").alias("SPACES"),
                F.col("NANS").cast("long").alias("NANS"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
