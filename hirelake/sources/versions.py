"""Versions of a warehouse table: immutable parts behind a view.

The table that readers see is a view. Its rows lie in a storage table, which is
partitioned by part. Each write puts its rows into a part of its own that the view
does not show yet. One change of the view then shows the part, hides what it
replaces, or both, so readers always find a whole table with whole loads. New
columns get a storage table of their own and arrive in the same single step.

Old parts stay on disk for queries that still read them (see ``unused``).
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.sources.names import quote, text_literal

PART = "_part"
FILE = "_file"
FIRST = "first"
# A view names each replaced file. Beyond this many, the whole table is written anew.
MOST_REPLACED = 5000
MOST_MARKS = 1000


@dataclass(frozen=True)
class Version:
    """What readers of a table see.

    ``parts`` of the storage table, but none of the ``replaced`` files, which are
    listed by part. ``done`` says for each restartable load how many of its steps
    this version holds.
    """

    storage: str
    number: int = 0
    parts: tuple[str, ...] = ()
    replaced: dict[str, list[str]] = field(default_factory=dict)
    done: dict[str, int] = field(default_factory=dict)

    @property
    def hidden(self) -> list[str]:
        """The names of all replaced files."""
        return [name for names in self.replaced.values() for name in names]

    def slices(self) -> dict[str, str]:
        """For each part a name that changes when some of its files are replaced."""
        return {p: f"{p}:{len(self.replaced.get(p, ()))}" for p in self.parts}


class TableChanged(RuntimeError):
    """Another writer has changed the table since the version that a write was based on."""


class Versions:
    """The versioned tables of a warehouse in the session catalog."""

    def __init__(self, warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._highest: dict[tuple[str, str], tuple[set[str], int | None]] = {}

    def _columns(self, storage: str) -> T.StructType:
        return T.StructType([f for f in self.spark.table(self.warehouse.name(storage)).schema if f.name != PART])

    def current(self, table: str) -> Version | None:
        """The version that readers see now; None for a missing or an ordinary table."""
        if not self.warehouse.exists(table):
            return None
        note = re.search(r"/\*(.*?)\*/", self.warehouse.table_detail(table, "View Text") or "")
        if not note:
            return None
        kept = json.loads(note[1])
        return Version(**kept | {"parts": tuple(kept["parts"])})

    def _query(self, version: Version) -> str:
        # A star in the note could end the comment.
        note = json.dumps(asdict(version)).replace("*", "\\u002a").replace("'", "\\u0027")
        columns = ", ".join(quote(f.name) for f in self._columns(version.storage))
        shown = f"{PART} IN ({', '.join(map(text_literal, version.parts))})" if version.parts else "false"
        if version.hidden:
            shown += f" AND _metadata.file_name NOT IN ({', '.join(map(text_literal, version.hidden))})"
        return f"SELECT /*{note}*/ {columns} FROM {self.warehouse.name(version.storage)} WHERE {shown}"

    def _publish(self, table: str, version: Version) -> None:
        """Show ``version`` to readers: the one catalog step of every change."""
        self.spark.sql(f"ALTER VIEW {self.warehouse.name(table)} AS {self._query(version)}")

    def rows(self, version: Version) -> DataFrame:
        """The rows of ``version``, each with its part and the name of its file."""
        shown = self.spark.table(self.warehouse.name(version.storage)).where(F.col(PART).isin(list(version.parts)))
        if version.hidden:
            shown = shown.where(~F.col("_metadata.file_name").isin(version.hidden))
        return shown.select(*[quote(f.name) for f in self._columns(version.storage)], PART, F.col("_metadata.file_name").alias(FILE))

    def _new_storage(self, table: str, schema: T.StructType) -> str:
        storage = f"_rows_{uuid.uuid4().hex[:12]}_{table}"
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE {self.warehouse.name(storage)} ({columns}, {PART} STRING) USING parquet PARTITIONED BY ({PART})")
        return storage

    def _write_part(self, df: DataFrame, storage: str) -> str:
        """Write ``df`` as a new part of ``storage`` that no reader sees yet."""
        part = uuid.uuid4().hex[:12]
        folder = f"{self.warehouse.table_location(storage)}/{PART}={part}"
        df.to(T.StructType([T.StructField(f.name, f.dataType) for f in self._columns(storage)])).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.warehouse.name(storage)} ADD PARTITION ({PART} = '{part}')")
        return part

    def _storages(self, table: str) -> list[str]:
        """All storage tables that ``table`` has had, and the ordinary table that it may have been."""
        own = re.compile(rf"_rows_[0-9a-f]{{12}}_{re.escape(table)}(__{FIRST})?", re.IGNORECASE)
        return [name for name in self.warehouse.names() if own.fullmatch(name)]

    def _commit(self, table: str, change: Callable[[Version], Version], base: Version | None = None) -> Version:
        with self.warehouse.lock(f"commit_{table}") as confirm:
            now = self.current(table)
            if now is None or (base is not None and now.number != base.number):
                raise TableChanged(f"{table} has changed since it was read")
            new = replace(change(now), number=now.number + 1)
            confirm()
            self._publish(table, new)
            return new

    def create(self, table: str, schema: T.StructType) -> bool:
        """Create ``table`` without rows; False if it exists already."""
        storage = self._new_storage(table, schema)
        try:
            self.spark.sql(f"CREATE VIEW {self.warehouse.name(table)} AS {self._query(Version(storage))}")
            return True
        except AnalysisException as error:
            self.spark.sql(f"DROP TABLE {self.warehouse.name(storage)}")
            if "ALREADY_EXISTS" not in (error.getCondition() or ""):
                raise
            return False

    def adopt(self, table: str) -> None:
        """Turn an ordinary table into a versioned one, which takes over its files.

        This happens once, before the first write. Readers can miss the table
        between the two steps; if it stops there, the next call ends it.
        """
        if not self._storages(table) and not self.warehouse.exists(table):
            return
        with self.warehouse.lock(f"commit_{table}"):
            held = [t for t in self._storages(table) if t.lower().endswith(f"__{FIRST}")]
            if self.current(table) is not None or not (held or self.warehouse.exists(table)):
                return
            if self.warehouse.exists(table):
                old = self.spark.table(self.warehouse.name(table))
                storage = self._new_storage(table, old.schema)
                held = [f"{storage}__{FIRST}"]
                divided = any(c.isPartition for c in self.spark.catalog.listColumns(self.warehouse.name(table)))
                if divided or self.warehouse.table_detail(table, "Provider").lower() != "parquet":
                    self._write_part(old, storage)
                self.spark.sql(f"ALTER TABLE {self.warehouse.name(table)} RENAME TO {self.warehouse.name(held[0])}")
            storage = held[0][: -len(f"__{FIRST}")]
            parts = self._parts(storage)
            if not parts:
                place = text_literal(self.warehouse.table_location(held[0]))
                self.spark.sql(f"ALTER TABLE {self.warehouse.name(storage)} ADD PARTITION ({PART} = '{FIRST}') LOCATION {place}")
                parts = [FIRST]
            self.spark.sql(f"CREATE VIEW {self.warehouse.name(table)} AS {self._query(Version(storage, parts=tuple(parts)))}")

    def _parts(self, storage: str) -> list[str]:
        """All parts of a storage table, shown or not."""
        return [r[0].removeprefix(f"{PART}=") for r in self.spark.sql(f"SHOW PARTITIONS {self.warehouse.name(storage)}").collect()]

    def append(self, df: DataFrame, table: str, step: tuple[str, int] | None = None) -> None:
        """Show the rows of ``df`` in ``table``, all at once.

        ``step`` names a restartable load and the number of this step (from 1). A
        step that the table already holds is left out, so it can be repeated.
        """
        while True:
            base = self.current(table)
            if base is None:
                raise TableChanged(f"{table} is gone")
            if step and base.done.get(step[0], 0) >= step[1]:
                return
            part = self._write_part(df, base.storage)

            def add(now: Version) -> Version:
                if now.storage != base.storage:
                    raise TableChanged(table)
                if step and now.done.get(step[0], 0) >= step[1]:
                    return now
                return replace(now, parts=(*now.parts, part), done=_marked(now.done, step))

            try:
                self._commit(table, add)
                return
            except TableChanged:
                continue

    def overwrite(self, df: DataFrame, table: str, base: Version | None = None, step: tuple[str, int] | None = None) -> Version:
        """Show the rows and columns of ``df`` instead of the table's; return the new version.

        With ``base``, ``TableChanged`` is raised if the table is no longer at that version.
        """
        now = base or self.current(table)
        same = [(f.name, f.dataType) for f in self._columns(now.storage)] == [(f.name, f.dataType) for f in df.schema]
        storage = now.storage if same else self._new_storage(table, df.schema)
        try:
            part = self._write_part(df, storage)
            return self._commit(table, lambda now: Version(storage, parts=(part,), done=_marked(now.done, step)), base)
        except Exception:
            if not same and (self.current(table) or now).storage != storage:
                self.spark.sql(f"DROP TABLE {self.warehouse.name(storage)}")
            raise

    def exchange(self, table: str, base: Version, gone: DataFrame, same: Column, new: DataFrame | None = None) -> None:
        """Take rows out of ``table`` that match a row of ``gone`` by ``same``, and add ``new``, in one step.

        Only files that hold such rows are written again.
        """
        rows = self.rows(base)
        hit = rows.join(gone, same, "left_semi").select(PART, FILE).distinct().limit(MOST_REPLACED + 1).collect()
        if len(hit) + len(base.hidden) > MOST_REPLACED:
            parts, replaced, affected = [], {}, rows
        else:
            files = self._files(rows)
            replaced = {p: [*base.replaced.get(p, ()), *(r[FILE] for r in hit if r[PART] == p)] for p in base.parts}
            parts = [p for p in base.parts if files[p] - set(replaced[p])]
            replaced = {p: replaced[p] for p in parts if replaced[p]}
            affected = rows.where(F.col(FILE).isin([r[FILE] for r in hit])) if hit else None
        left = affected.join(gone, same, "left_anti").drop(PART, FILE) if affected is not None else None
        written = new if left is None else left if new is None else left.unionByName(new)
        if written is not None:
            parts.append(self._write_part(written, base.storage))
        self._commit(table, lambda now: replace(now, parts=tuple(parts), replaced=replaced), base)

    def _files(self, rows: DataFrame) -> dict[str, set[str]]:
        """The names of the files of each part that ``rows`` reads."""
        files = defaultdict(set)
        for path in rows.inputFiles():
            folder, name = unquote(path).rsplit("/", 1)
            folder = folder.rsplit("/", 1)[1]
            # Only the files of an ordinary table that was taken over lie elsewhere.
            files[folder.removeprefix(f"{PART}=") if folder.startswith(f"{PART}=") else FIRST].add(name)
        return files

    def highest(self, version: Version, column: str) -> int | None:
        """The largest value of an integer ``column``.

        Parts never change, so those that an earlier call has looked at are not opened again.
        """
        slices = version.slices()
        seen, highest = self._highest.get((version.storage, column), (set(), None))
        if not seen <= set(slices.values()):
            seen, highest = set(), None
        new = tuple(part for part, name in slices.items() if name not in seen)
        if new:
            found = self._highest_stored(replace(version, parts=new), column)
            highest = max((value for value in (highest, found) if value is not None), default=None)
            self._highest[version.storage, column] = set(slices.values()), highest
        return highest

    def _highest_stored(self, version: Version, column: str) -> int | None:
        """``highest``, from the statistics in the files' footers.

        Rows are read in two cases only: in the files of an ordinary table that was taken
        over, whose columns may stand in another order, and if the column has NULLs, as a
        file of NULLs has no largest value.
        """
        rows, name = self.rows(version), quote(column)
        hidden, files = set(version.hidden), [unquote(path) for path in rows.inputFiles()]
        own = [f for f in files if f"/{PART}=" in f and f.rsplit("/", 1)[1] not in hidden]
        found = []
        if own:
            footers = self._footers(own, version.storage)
            total, filled = footers.agg(F.count("*"), F.count(name)).first()
            if total == filled:
                found.append(footers.agg(F.max(name)).first()[0])
                rows = rows.where(F.col(PART) == FIRST)
        if not found or FIRST in version.parts:
            found.append(rows.agg(F.max(name)).first()[0])
        return max((value for value in found if value is not None), default=None)

    def _footers(self, files: list[str], storage: str) -> DataFrame:
        """``files``, in a session that answers counts and extremes without reading columns."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session.read.schema(self._columns(storage)).parquet(*files)

    def drop(self, table: str) -> None:
        """Drop ``table`` with all its versions."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.warehouse.name(table)}")
        for storage in self._storages(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.warehouse.name(storage)}")

    def unused(self, table: str) -> list[str]:
        """Statements that drop what the current version no longer shows, for when no query reads it any more."""
        now, found = self.current(table), []
        for storage in self._storages(table):
            name = self.warehouse.name(storage)
            if storage.lower() == now.storage.lower():
                found += [f"ALTER TABLE {name} DROP PARTITION ({PART} = '{p}')" for p in self._parts(storage) if p not in now.parts]
            elif not (FIRST in now.parts and storage.lower() == f"{now.storage}__{FIRST}".lower()):
                found.append(f"DROP TABLE {name}")
        return found


def _marked(done: dict[str, int], step: tuple[str, int] | None) -> dict[str, int]:
    """``done`` with ``step``, without the marks of loads long past."""
    kept = {k: v for k, v in done.items() if not step or k != step[0]} | (dict([step]) if step else {})
    return dict(list(kept.items())[-MOST_MARKS:])
