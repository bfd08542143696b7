"""Reading table extracts stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def extract_path(folder: str, name: str) -> str:
    """The path of table ``name`` in an extract folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` from the extract folder ``folder``.

    Parquet keeps column pruning and predicate pushdown available to every
    plan built on top of the returned DataFrame.
    """
    return spark.read.parquet(extract_path(folder, name))
