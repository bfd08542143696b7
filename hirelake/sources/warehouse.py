"""The warehouse: tables in one namespace of a Spark catalog.

Works with the session catalog (Parquet tables under the namespace's location)
and with any catalog the session names, such as a JDBC catalog. Names are
quoted, so ``_`` and ``%`` in a table name are ordinary characters and a name
is never treated as a pattern.

Writes are whole Spark jobs: a failed append leaves no rows behind, and a
replacement is written completely before it takes the old rows' place. In the
session catalog every change shows in one catalog step (``versions``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.claims import CatalogLocks, FileLocks, exclusive
from hirelake.sources import jdbc
from hirelake.sources.batches import Batches
from hirelake.sources.names import quote
from hirelake.sources.versions import TableChanged, Version, Versions


class TableNotFound(LookupError):
    """Raised when a warehouse table that must exist does not."""


class Warehouse:
    """Tables in ``catalog.namespace``; ``catalog`` None means the session catalog."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        catalog: str | None = None,
        control_dir: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.catalog = catalog
        self._control_dir = control_dir
        self._versions = Versions(self) if catalog in (None, "spark_catalog") else None

    @classmethod
    def create(
        cls, spark: SparkSession, namespace: str, location: str | None = None
    ) -> "Warehouse":
        """Create (if missing) a session-catalog namespace, optionally at ``location``."""
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")
        return cls(spark, namespace)

    def name(self, table: str) -> str:
        """The fully qualified, quoted name of ``table``."""
        parts = ([self.catalog] if self.catalog else []) + [self.namespace, table]
        return ".".join(quote(p) for p in parts)

    def exists(self, table: str) -> bool:
        """True only for a table of exactly this name in the namespace."""
        try:
            return self.spark.catalog.tableExists(self.name(table))
        except AnalysisException as error:
            if "NOT_FOUND" in (error.getCondition() or ""):
                return False
            raise

    def read(self, table: str) -> DataFrame:
        """The whole table; ``TableNotFound`` when there is no such table."""
        if not self.exists(table):
            raise TableNotFound(f"no table {self.name(table)}")
        # Another session (a streaming micro-batch, a concurrent load) may have
        # written since this session last listed the table's files.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def _create(self, df: DataFrame, table: str) -> None:
        """Create ``table`` in another catalog from ``df``'s schema and rows in one job."""
        df.writeTo(self.name(table)).create()

    def create_empty(self, table: str, like: DataFrame) -> None:
        """Create ``table`` with ``like``'s schema and no rows, if it does not exist."""
        if self.exists(table):
            return
        if self._versions:
            self._versions.create(table, like.schema)
        else:
            self._create(like.limit(0), table)

    def tables(self) -> list[str]:
        """The names of all tables, without those that only hold rows of versions."""
        return sorted(name for name in self.names() if not name.startswith("_rows_"))

    def names(self) -> list[str]:
        """The names of all tables in the namespace."""
        place = ".".join(quote(p) for p in (self.catalog, self.namespace) if p)
        return [r["tableName"] for r in self.spark.sql(f"SHOW TABLES IN {place}").collect()]

    def lock(self, name: str):
        """An exclusive lock for the duration of a block, kept in the control folder if one is set, else in the catalog."""
        return exclusive(self._locks(), name)

    def locked(self, name: str) -> bool:
        """Whether someone holds the lock ``name`` right now."""
        return self._locks().held(name)

    def _locks(self) -> CatalogLocks | FileLocks:
        if self._versions and not self.has_control_dir():
            return CatalogLocks(self)
        return FileLocks(f"{self.control_dir().rstrip('/')}/_locks")

    def _versioned(self, table: str) -> bool:
        """Whether ``table`` has versions; an ordinary table of the session catalog gets them now."""
        if self._versions and self._versions.current(table) is None:
            self._versions.adopt(table)
        return self._versions is not None

    def steps_done(self, table: str, load_id: str) -> int:
        """How many steps of a restartable load ``table`` holds (session catalog only)."""
        now = self._versions.current(table)
        return now.done.get(load_id, 0) if now else 0

    def _database(self) -> dict[str, str]:
        """The connection properties of a JDBC catalog, ``url`` among them; none for other catalogs."""
        prefix = f"spark.sql.catalog.{self.catalog}."
        found = {k.removeprefix(prefix): v for k, v in self.spark.conf.getAll.items() if k.startswith(prefix)}
        return found if "url" in found else {}

    def _append_to_catalog(self, df: DataFrame, table: str) -> None:
        """Append in one commit. Spark commits to a database task by task, so the rows
        arrive in a table of their own first, from which the database takes them over."""
        database = self._database()
        if not database:
            df.writeTo(self.name(table)).append()
            return
        url = database.pop("url")
        mark = jdbc.quote_mark(self.spark, url, database)
        arriving = f"{table}__ARRIVING_{uuid.uuid4().hex[:12].upper()}"
        columns = ", ".join(f"{mark}{c}{mark}" for c in df.columns)
        source, target = (f"{mark}{self.namespace}{mark}.{mark}{t}{mark}" for t in (arriving, table))
        self._create(df.limit(0), arriving)
        try:
            df.writeTo(self.name(arriving)).append()
            jdbc.execute(self.spark, url, f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}", database)
        finally:
            self.drop(arriving)

    def append(self, df: DataFrame, table: str, step: tuple[str, int] | None = None) -> None:
        """Append ``df`` by column name, creating the table from its schema when missing.

        A missing or extra column fails the write before any row is written. In the
        session catalog, ``step`` makes an append repeatable (see ``Versions.append``).
        """
        if not self._versioned(table):
            if not self.exists(table):
                self._create(df.limit(0), table)
            self._append_to_catalog(self._in_order(df, table), table)
            return
        self.create_empty(table, df)
        self._versions.append(self._in_order(df, table), table, step)

    def batches(self, table: str, like: DataFrame, column: str) -> Batches | None:
        """``table`` as one that takes whole batches (``Batches``), created if missing; None if it is of another kind."""
        if self._versions is None:
            return None
        self.restore(table)
        return Batches.open(self, table, like.schema, column)

    def _in_order(self, df: DataFrame, table: str) -> DataFrame:
        target = self.spark.table(self.name(table)).columns
        have, want = {c.lower() for c in df.columns}, {c.lower() for c in target}
        if have != want:
            raise ValueError(f"columns of {self.name(table)} are {sorted(want)}, got {sorted(have)}")
        return df.select(*[quote(c) for c in target])

    def drop(self, table: str) -> bool:
        """Drop ``table`` if it exists; returns whether it existed."""
        existed = self.exists(table)
        if self._versions and (not existed or self._versions.current(table)):
            self._versions.drop(table)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        return existed

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(old)} RENAME TO {quote(self.namespace)}.{quote(new)}")

    def restore(self, table: str) -> None:
        """Bring back a table that an interrupted ``replace`` or ``adopt`` left under another name."""
        if self.exists(table):
            return
        if self._versions:
            self._versions.adopt(table)
            return
        kept = [n for n in self.names() if n.lower().startswith(f"{table}__OLD_".lower())]
        if kept:
            self._rename(kept[0], table)

    def table_detail(self, table: str, name: str) -> str | None:
        """One entry of the catalog's description of ``table``, such as its Location; None if it has none."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        # A column may have the same name, but columns come first.
        return next((r["data_type"] for r in reversed(rows) if r["col_name"] == name), None)

    def table_location(self, table: str) -> str:
        return self.table_detail(table, "Location").rstrip("/")

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace ``table``'s rows and schema with ``df``'s; a missing table is created.

        The new rows are written completely first. In the session catalog, readers then
        find them in one catalog step. In a database, the old table is renamed aside,
        the new one renamed into place and only then is the old one dropped; if that
        fails, the old table is renamed back, and after a stop ``restore`` finds it.
        """
        if self._versioned(table):
            self.create_empty(table, df)
            self._versions.overwrite(df, table)
            return
        self._swap(df, table)

    def _swap(self, df: DataFrame, table: str, confirm: Callable[[], None] = lambda: None) -> None:
        """``replace`` in a database; ``confirm`` may still stop it when the new rows are written."""
        tag = uuid.uuid4().hex[:12].upper()
        staging, backup = f"{table}__STAGING_{tag}", f"{table}__OLD_{tag}"
        self._create(df, staging)
        try:
            confirm()
        except Exception:
            self.spark.sql(f"DROP TABLE {self.name(staging)}")
            raise
        had_table = self.exists(table)
        if had_table:
            self._rename(table, backup)
        try:
            self._rename(staging, table)
        except Exception:
            if had_table:
                self._rename(backup, table)
            raise
        if had_table:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(backup)}")

    def update(
        self, table: str, change: Callable[[DataFrame], DataFrame], step: tuple[str, int] | None = None
    ) -> tuple[Version, Version] | None:
        """Replace the rows of an existing ``table`` by what ``change`` makes of them.

        Returns the versions before and after, if there are any and something was done.

        Changes that others make at the same time are kept: in the session catalog,
        ``change`` is repeated on the new rows; in a database, others wait. A ``step``
        that the table already holds is left out (session catalog only).
        """
        if not self._versioned(table):
            with self.lock(f"update_{table}") as confirm:
                self.restore(table)
                self._swap(change(self.read(table)), table, confirm)
            return None
        while True:
            base = self._versions.current(table)
            if step and base.done.get(step[0], 0) >= step[1]:
                return None
            try:
                return base, self._versions.overwrite(change(self.read_version(base)), table, base, step)
            except TableChanged:
                continue

    def version(self, table: str) -> Version | None:
        """The version of ``table`` that readers see; None in a database, which has none."""
        return self._versions.current(table) if self._versioned(table) else None

    def read_version(self, version: Version) -> DataFrame:
        """The rows of one version, whatever has been written since."""
        return self.version_rows(version).drop("_part", "_file")

    def version_rows(self, version: Version) -> DataFrame:
        """``read_version``, each row with its ``_part`` and the name of its file, ``_file``."""
        return self._versions.rows(version)

    def exchange(self, table: str, base: Version | None, gone: DataFrame, same: Column, new: DataFrame | None = None) -> None:
        """Replace the rows that match ``gone`` by ``new``; see ``Versions.exchange``. A database rewrites the table."""
        if self._versions:
            self._versions.exchange(table, base, gone, same, new)
            return
        left = self.read(table).join(gone, same, "left_anti")
        self.replace(left.unionByName(new) if new is not None else left, table)

    def highest(self, table: str, column: str) -> int | None:
        """The largest value of an integer ``column``, None if it has none; see ``Versions.highest``."""
        now = self._versions.current(table) if self._versions else None
        return self._versions.highest(now, column) if now else self.read(table).agg(F.max(column)).first()[0]

    def unused(self, table: str) -> list[str]:
        """Statements that drop the rows of earlier versions; see ``Versions.unused``."""
        return self._versions.unused(table)

    def location(self) -> str:
        """The storage location of the namespace (session catalog only)."""
        rows = self.spark.sql(f"DESCRIBE NAMESPACE {quote(self.namespace)}").collect()
        info = {r[0]: r[1] for r in rows}
        return info.get("Location", "")

    def has_control_dir(self) -> bool:
        """Whether a shared folder for load bookkeeping was named."""
        return bool(self._control_dir)

    def control_dir(self) -> str:
        """A shared folder for load bookkeeping (batch-number claims, append locks).

        Defaults to the namespace's location in the session catalog; a warehouse
        in another catalog (a database) names one when it is built.
        """
        if self._control_dir:
            return self._control_dir
        if self.catalog:
            raise ValueError("a warehouse outside the session catalog needs control_dir")
        return self.location()
