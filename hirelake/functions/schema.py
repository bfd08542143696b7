"""Schema-level helpers: warehouse names and types, and value forms for sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def uppercase_columns(df: DataFrame) -> DataFrame:
    """``df`` with every column name upper-cased, in the same order; values unchanged."""
    return df.toDF(*[c.upper() for c in df.columns])


def warehouse_type(data_type: T.DataType) -> str:
    """The warehouse column type used when a table is created from a frame.

    Integers map to INT, floating types to FLOAT, text to STRING, booleans to
    BOOLEAN and timestamps of either kind to TIMESTAMP; anything else
    (decimal, date, arrays, maps, structs) is stored as STRING.
    """
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "INT"
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return "FLOAT"
    if isinstance(data_type, T.StringType):
        return "STRING"
    if isinstance(data_type, T.BooleanType):
        return "BOOLEAN"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    return "STRING"


def warehouse_spark_type(data_type: T.DataType) -> T.DataType:
    """The Spark type a column is stored as in a warehouse table created from a frame."""
    return {
        "INT": T.LongType(),
        "FLOAT": T.DoubleType(),
        "STRING": T.StringType(),
        "BOOLEAN": T.BooleanType(),
        "TIMESTAMP": data_type,
    }[warehouse_type(data_type)]


def to_warehouse_types(df: DataFrame) -> DataFrame:
    """``df`` with upper-case names and every column cast to its warehouse type."""
    return df.select(
        [F.col(f.name).cast(warehouse_spark_type(f.dataType)).alias(f.name.upper()) for f in df.schema.fields]
    )


def schema_mapping(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its position, upper-case name and warehouse type.

    Only the schemas are read; no rows are scanned.
    """
    rows = [
        (table, position, field.name.upper(), warehouse_type(field.dataType))
        for table, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "TABLE_NAME string, POSITION int, COLUMN_NAME string, WAREHOUSE_TYPE string"
    )


def normalize_for_text_sink(df: DataFrame) -> DataFrame:
    """Value forms a text-typed sink accepts, chosen per column type.

    Numbers stay numbers; booleans become ``'True'``/``'False'``; timestamps
    become ``yyyy-MM-dd HH:mm:ss`` text in the session time zone (UTC), with the
    fraction of a second dropped; strings are unchanged; NULL stays NULL.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.initcap(c.cast("string"))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        out.append(c.alias(f.name))
    return df.select(out)


def lower_names(df: DataFrame) -> DataFrame:
    """``df`` with lower-case column names; many databases fold names to upper case."""
    return df.toDF(*[c.lower() for c in df.columns])


def sink_column_name(name: str) -> str:
    """A column name as a database sink stores it: hyphens become underscores."""
    return name.replace("-", "_")


def conform_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Cast ``df`` to ``target``'s types by column name, case ignored.

    The output has the target's names in the target's order, limited to the
    columns ``df`` has; target columns that ``df`` lacks are left out (never
    filled with NULL, which would overwrite values on a merge). A column of
    ``df`` that the target lacks is an error.
    """
    by_lower = {f.name.lower(): f for f in target.fields}
    extra = [c for c in df.columns if c.lower() not in by_lower]
    if extra:
        raise ValueError(f"columns not in the target schema: {extra}")
    source = {c.lower(): c for c in df.columns}
    return df.select(
        [
            F.col(source[f.name.lower()]).cast(f.dataType).alias(f.name)
            for f in target.fields
            if f.name.lower() in source
        ]
    )
