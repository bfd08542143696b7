"""Joining the hire fact to its department and job dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(table: DataFrame, name_col: str, key_alias: str, name_alias: str) -> DataFrame:
    """The (id, name) pairs of a dimension table that can match a key.

    NULL ids never match, so they are removed at the scan. Ids are read as
    integers whatever their stored type, so a dimension whose ids arrive as
    text still joins.
    """
    return table.where(F.col("id").isNotNull()).select(
        F.col("id").try_cast("long").alias(key_alias), F.col(name_col).alias(name_alias)
    )
