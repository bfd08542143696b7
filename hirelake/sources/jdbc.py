"""Source tables over a JDBC connection.

Reads split the table into slices that are fetched in parallel. Writes go in
parallel to a table of their own, from which the database takes over all rows in
one transaction. The caller supplies the JDBC URL and driver class; no vendor
connector is needed.
"""

from __future__ import annotations

import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.schema import conform_to_schema, normalize_for_text_sink, sink_column_name

# These databases have no OFFSET ... FETCH.
_LIMIT_FIRST = ("jdbc:mysql:", "jdbc:mariadb:")


def _connect(spark: SparkSession, url: str, properties: dict[str, str] | None):
    """A ``java.sql.Connection``, for statements that move no rows out of the database."""
    java = spark._jvm.java
    settings = java.util.Properties()
    for key, value in (properties or {}).items():
        settings.setProperty(key, value)
    if "driver" not in (properties or {}):
        return java.sql.DriverManager.getConnection(url, settings)
    loader = java.lang.Thread.currentThread().getContextClassLoader()
    return loader.loadClass(properties["driver"]).newInstance().connect(url, settings)


def execute(spark: SparkSession, url: str, statement: str, properties: dict[str, str] | None = None) -> None:
    """Run one statement in the database, as a transaction of its own."""
    connection = _connect(spark, url, properties)
    try:
        connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()


def quote_mark(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> str:
    """What the database puts around a name."""
    connection = _connect(spark, url, properties)
    try:
        return connection.getMetaData().getIdentifierQuoteString().strip()
    finally:
        connection.close()


def _even_keys(
    spark: SparkSession, url: str, table: str, name: str, slices: int, properties: dict[str, str] | None
) -> list[str]:
    """Keys that part ``table`` into at most ``slices`` ranges of about as many rows each.

    The database's own order decides. Each key is looked up from the one before, so all
    lookups together pass once over an index of the column. Keys with a backslash are left
    out, since databases read it differently in a literal; their ranges hold more rows.
    Large objects have no order, so a column of them gives no keys.
    """
    connection = _connect(spark, url, properties)
    try:
        kind = connection.prepareStatement(f"SELECT {name} FROM {table}").getMetaData().getColumnType(1)
        if kind in (spark._jvm.java.sql.Types.CLOB, spark._jvm.java.sql.Types.NCLOB):
            return []
        count = connection.createStatement().executeQuery(f"SELECT COUNT({name}) FROM {table}")
        count.next()
        step = max(1, -(-count.getLong(1) // slices))
        one = f"LIMIT 1 OFFSET {step}" if url.startswith(_LIMIT_FIRST) else f"OFFSET {step} ROWS FETCH NEXT 1 ROWS ONLY"
        following = connection.prepareStatement(f"SELECT {name} FROM {table} WHERE {name} > ? ORDER BY {name} {one}")
        keys, key = [], ""
        while True:
            following.setString(1, key)
            found = following.executeQuery()
            if not found.next():
                return [k for k in keys if "\\" not in k]
            key = found.getString(1)
            keys.append(key)
    finally:
        connection.close()


def _key_ranges(name: str, keys: list[str]) -> list[str]:
    """Conditions of which each row meets exactly one; NULL is in the first range."""
    literals = ["'" + key.replace("'", "''") + "'" for key in keys]
    first = f"{name} IS NULL OR {name} < {literals[0]}"
    middle = [f"{name} >= {a} AND {name} < {b}" for a, b in pairwise(literals)]
    return [first, *middle, f"{name} >= {literals[-1]}"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_column: str | None = None,
    slices: int = 16,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Every row and column of ``table``.

    With ``split_column``, several tasks fetch the table. A numeric column is split
    into ``slices`` even ranges between its lowest and highest value, and a text column
    into ranges of about as many rows each, in the database's own order. Choose a column
    that leads an index: the database then reads each row once in total. Without an index
    it scans the table for every slice, and one task is the better choice. A text column
    that cannot be ordered (CLOB) is read by one task.
    """
    settings = {"fetchsize": str(fetch_size), **(properties or {})}
    whole = spark.read.jdbc(url, table, properties=settings)
    if split_column is None:
        return whole
    field = next(f for f in whole.schema if f.name.lower() == split_column.lower())
    mark = quote_mark(spark, url, properties)
    name = f"{mark}{field.name}{mark}"
    if isinstance(field.dataType, T.StringType):
        keys = _even_keys(spark, url, table, name, slices, properties)
        return spark.read.jdbc(url, table, predicates=_key_ranges(name, keys), properties=settings) if keys else whole
    ends = f"(SELECT MIN({name}) AS LOWEST, MAX({name}) AS HIGHEST FROM {table}) ENDS"
    lowest, highest = spark.read.jdbc(url, ends, properties=settings).select(
        F.floor(F.col("LOWEST")).cast("long"), F.ceil(F.col("HIGHEST")).cast("long")
    ).first()
    if lowest is None or lowest == highest:
        return whole
    return spark.read.jdbc(
        url, table, column=field.name, lowerBound=lowest, upperBound=highest + 1, numPartitions=slices, properties=settings
    )


def create_or_append(
    df: DataFrame,
    url: str,
    table: str,
    declared_types: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append all rows of ``df`` to ``table`` or, if the write fails, none.

    A missing table is created with the declared column types, and text for all
    other columns. Booleans and timestamps become text as in
    ``normalize_for_text_sink``, and a hyphen in a column name becomes an underscore.
    """
    spark = df.sparkSession
    declared = {sink_column_name(c).lower(): t for c, t in (declared_types or {}).items()}
    rows = normalize_for_text_sink(df)
    rows = rows.toDF(*[sink_column_name(c) for c in rows.columns])
    rows = rows.select([F.col(c) if c.lower() in declared else F.col(c).cast("string").alias(c) for c in rows.columns])

    def write(part: DataFrame, target: str, mode: str) -> None:
        types = ", ".join(f"`{c}` {declared[c.lower()]}" for c in part.columns if c.lower() in declared)
        writer = part.write.option("batchsize", batch_size)
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(url, target, mode, properties)

    write(rows.limit(0), table, "ignore")
    rows = conform_to_schema(rows, spark.read.jdbc(url, table, properties=properties).schema)
    arriving = f"{table}_{uuid.uuid4().hex[:12]}".upper()
    write(rows.limit(0), arriving, "error")
    mark = quote_mark(spark, url, properties)
    columns = ", ".join(f"{mark}{c}{mark}" for c in rows.columns)
    try:
        write(rows, arriving, "append")
        execute(spark, url, f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {arriving}", properties)
    finally:
        execute(spark, url, f"DROP TABLE {arriving}", properties)
