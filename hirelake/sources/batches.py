"""Tables that grow by many small batches, as streams write them.

Each batch is a partition of an ordinary Parquet table, named by its number. A batch is
written completely to a folder of its own, and one catalog step then shows it. No step
looks at the batches that are there already, so the last one costs what the first did.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelake.sources.names import quote, text_literal


class Batches:
    """A table of the session catalog with a partition for each value of ``column``."""

    def __init__(self, warehouse, table: str, schema: T.StructType, column: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.table = table
        self.name = warehouse.name(table)
        self.column = column
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema if f.name != column])
        self.location = warehouse.table_location(table)

    @classmethod
    def open(cls, warehouse, table: str, schema: T.StructType, column: str) -> Batches | None:
        """The table, created if missing; None if it has other columns or is not divided by ``column`` alone."""
        name = warehouse.name(table)
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema if f.name != column)
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {quote(column)} BIGINT) USING parquet PARTITIONED BY ({quote(column)})"
        )
        found = warehouse.spark.catalog.listColumns(name)
        same = {c.name for c in found} == set(schema.names) and [c.name for c in found if c.isPartition] == [column]
        return cls(warehouse, table, schema, column) if same else None

    def add(self, rows: DataFrame, number: int) -> bool:
        """Show ``rows``, which lack the column, as batch ``number``.

        False if the number is taken, or if the table got versions meanwhile. Its copy may
        or may not hold the batch then, so look before adding it in another way.
        """
        folder = f"{self.location}/{uuid.uuid4().hex}"
        rows.to(self.schema).write.parquet(folder)
        try:
            self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION ({quote(self.column)} = {number}) LOCATION {text_literal(folder)}")
            return not self.warehouse.locked(f"commit_{self.table}")
        except AnalysisException as error:
            if any(known in (error.getCondition() or "") for known in ("ALREADY_EXIST", "NOT_FOUND", "NOT_VIEW")):
                return False
            raise
