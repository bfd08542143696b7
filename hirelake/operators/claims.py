"""Reserving ranges of batch numbers so that concurrent loads never share one.

A load that needs ``n`` batch numbers computes the next free number ``s`` (one
more than the larger of the fact's highest batch and the highest claimed
number) and claims ``s`` by creating a marker file named after it with an
exclusive create. Two loads that computed the same ``s`` collide on the file
name, and the loser recomputes; a claim is therefore always made against the
latest visible claim, and granted ranges never overlap.

The markers are files in a shared folder (``BatchClaims``) or empty tables in
the warehouse's own catalog (``CatalogClaims``); only a few bytes per load pass
through the Spark driver.
"""

from __future__ import annotations

import json
import logging
import os
import threading
import time
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.errors import AnalysisException

log = logging.getLogger(__name__)


def local_path(uri: str) -> str:
    """A ``file:`` URI or plain path as a path the driver can open."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else uri
    raise ValueError(f"batch claims need a mounted folder, got {uri}")


class _Claims:
    """What both kinds of markers share."""

    def claim(self, count: int, floor: int | Callable[[], int], load_id: str, attempts: int = 100) -> int:
        """Claim ``count`` consecutive numbers above ``floor``; returns the number before the first.

        ``floor`` is the fact's highest batch number, or a function that reads it.
        It is read after the claims, and again once the claim is made: a load that
        finished in between has released its claim, but its rows are visible. A
        load that holds a claim already gets the same numbers again, and one with
        nothing to number claims nothing.
        """
        read = floor if callable(floor) else lambda: floor
        for _ in range(attempts):
            records = self._records()
            own = [r for r in records if r["load"] == load_id and r["last"] - r["first"] + 1 == count]
            if own:
                return own[0]["first"] - 1
            start = max([r["last"] for r in records], default=0)
            start = max(start, read())
            if count <= 0:
                return start
            if self._create(start + 1, start + count, load_id):
                others = [r["last"] for r in self._records() if r["load"] != load_id and r["first"] <= start + 1]
                if max([read(), *others]) <= start:
                    return start
                self._drop(start + 1)
            time.sleep(0.05)
        raise RuntimeError("could not reserve batch numbers")

    def highest_claimed(self) -> int:
        """The highest batch number any claim covers (0 when there is none)."""
        return max([r["last"] for r in self._records()], default=0)

    def release(self, load_id: str) -> None:
        """Drop the claims of a load whose rows are visible or that has failed."""
        for record in self._records():
            if record["load"] == load_id:
                self._drop(record["first"])


def _about(error: AnalysisException, condition: str) -> bool:
    return condition in (error.getCondition() or "")


def _create_marker(spark, name: str, more: str = "") -> bool:
    """Create an empty table; False if it exists already. Other errors are raised."""
    try:
        spark.sql(f"CREATE TABLE {name} (holder STRING) USING parquet{more}")
        return True
    except AnalysisException as error:
        if _about(error, "ALREADY_EXISTS"):
            return False
        raise


class BatchClaims(_Claims):
    """Exclusive claims on batch-number ranges, kept as files in ``folder``."""

    def __init__(self, folder: str):
        self.folder = local_path(folder)
        os.makedirs(self.folder, exist_ok=True)

    def _records(self) -> list[dict]:
        records = []
        for entry in os.listdir(self.folder):
            if entry.endswith(".claim"):
                try:
                    with open(os.path.join(self.folder, entry)) as f:
                        records.append(json.load(f))
                except FileNotFoundError:
                    pass  # released meanwhile
        return records

    def _create(self, first: int, last: int, load_id: str) -> bool:
        record = json.dumps({"load": load_id, "first": first, "last": last})
        tmp = os.path.join(self.folder, f".{uuid.uuid4().hex}.tmp")
        with open(tmp, "w") as f:
            f.write(record)
        try:
            # link() fails when the name exists: an atomic create-if-absent
            # that publishes the marker with its content already written.
            os.link(tmp, os.path.join(self.folder, f"{first:020d}.claim"))
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(tmp)

    def _drop(self, first: int) -> None:
        os.unlink(os.path.join(self.folder, f"{first:020d}.claim"))


class FileLocks:
    """Named locks as files of a shared folder; a file's modification time is its last sign of life."""

    def __init__(self, folder: str):
        self.folder = local_path(folder)
        os.makedirs(self.folder, exist_ok=True)

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.lock")

    def create(self, name: str, holder: str) -> bool:
        draft = os.path.join(self.folder, f".{uuid.uuid4().hex}.tmp")
        with open(draft, "w") as f:
            f.write(holder)
        try:
            os.link(draft, self._path(name))
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(draft)

    def state(self, name: str) -> tuple[str, float] | None:
        try:
            with open(self._path(name)) as f:
                return f.read(), os.fstat(f.fileno()).st_mtime
        except FileNotFoundError:
            return None

    def held(self, name: str) -> bool:
        return os.path.exists(self._path(name))

    def renew(self, name: str) -> None:
        os.utime(self._path(name))

    def drop(self, name: str) -> None:
        os.unlink(self._path(name))


class CatalogLocks:
    """The same locks as empty marker tables in a warehouse namespace."""

    def __init__(self, warehouse):
        self.warehouse = warehouse

    def _table(self, name: str) -> str:
        return self.warehouse.name(f"_lock_{name}")

    def create(self, name: str, holder: str) -> bool:
        more = f" TBLPROPERTIES ('holder' = '{holder}', 'renewed' = '{time.time()}')"
        return _create_marker(self.warehouse.spark, self._table(name), more)

    def state(self, name: str) -> tuple[str, float] | None:
        try:
            kept = dict(self.warehouse.spark.sql(f"SHOW TBLPROPERTIES {self._table(name)}").collect())
        except AnalysisException as error:
            if not _about(error, "NOT_FOUND"):
                raise
            return None
        return kept["holder"], float(kept["renewed"])

    def held(self, name: str) -> bool:
        return self.warehouse.exists(f"_lock_{name}")

    def renew(self, name: str) -> None:
        self.warehouse.spark.sql(f"ALTER TABLE {self._table(name)} SET TBLPROPERTIES ('renewed' = '{time.time()}')")

    def drop(self, name: str) -> None:
        self.warehouse.spark.sql(f"DROP TABLE IF EXISTS {self._table(name)}")


def _end_expired(locks: FileLocks | CatalogLocks, name: str, holder: str, expiry_seconds: float) -> bool:
    """Drop the lock of a holder that shows no life; whether this call did so.

    A second lock lets only one load do it.
    """
    ending = f"{name}_ended_{holder}"
    if not locks.create(ending, holder):
        return False
    try:
        now = locks.state(name)
        expired = now is not None and now[0] == holder and time.time() - now[1] > expiry_seconds
        if expired:
            locks.drop(name)
        return expired
    finally:
        locks.drop(ending)


class LockLost(RuntimeError):
    """The lock has expired or belongs to someone else by now."""


@contextmanager
def exclusive(
    locks: FileLocks | CatalogLocks, name: str, wait_seconds: float = 3600.0, expiry_seconds: float = 600.0
):
    """Hold an exclusive lock named ``name`` for the duration of a block.

    File-based tables share one temporary output folder per table, so two
    appends to the same table must not commit at the same time; loads hold
    this lock only around their append, while their numbering runs in parallel.

    The holder renews its lock all the time, and tries again if that fails. If it died,
    others take over after ``expiry_seconds``, which must be well above the difference
    between clocks. The block gets a function that raises ``LockLost`` if this may have
    happened; call it right before the step that the lock protects.
    """
    holder = uuid.uuid4().hex
    deadline = time.monotonic() + wait_seconds
    while not locks.create(name, holder):
        other = locks.state(name)
        if other and time.time() - other[1] > expiry_seconds and _end_expired(locks, name, other[0], expiry_seconds):
            continue
        if time.monotonic() > deadline:
            raise TimeoutError(f"lock {name} is held")
        time.sleep(0.1)
    done = threading.Event()

    def renew() -> None:
        while not done.wait(expiry_seconds / 10):
            try:
                locks.renew(name)
            except Exception as error:
                log.warning("lock %s was not renewed: %s", name, error)

    def confirm() -> None:
        now = locks.state(name)
        if now is None or now[0] != holder or time.time() - now[1] > expiry_seconds:
            raise LockLost(f"lock {name} is no longer held")

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield confirm
    finally:
        done.set()
        renewal.join()
        now = locks.state(name)
        if now and now[0] == holder:
            locks.drop(name)


class CatalogClaims(_Claims):
    """The same claims kept as empty marker tables in a warehouse namespace.

    Creating a table whose name exists fails in every catalog, so the marker
    table named after the first claimed number makes the claim exclusive, and
    its properties hold the claimed range. This needs no shared file system,
    only the catalog the warehouse already uses (a Hive metastore or Spark's
    session catalog).
    """

    def __init__(self, warehouse, table: str):
        self.warehouse = warehouse
        self.prefix = f"_batch_claim_{table}_".lower()

    def _records(self) -> list[dict]:
        spark, wh = self.warehouse.spark, self.warehouse
        records = []
        for name in wh.names():
            if name.lower().startswith(self.prefix):
                try:
                    kept = dict(spark.sql(f"SHOW TBLPROPERTIES {wh.name(name)}").collect())
                except AnalysisException as error:
                    if not _about(error, "NOT_FOUND"):
                        raise
                    continue  # released meanwhile
                records.append({"load": kept["load"], "first": int(kept["first"]), "last": int(kept["last"])})
        return records

    def _create(self, first: int, last: int, load_id: str) -> bool:
        return _create_marker(
            self.warehouse.spark,
            self.warehouse.name(f"{self.prefix}{first:020d}"),
            f" TBLPROPERTIES ('first' = '{first}', 'last' = '{last}', 'load' = '{load_id}')",
        )

    def _drop(self, first: int) -> None:
        self.warehouse.spark.sql(f"DROP TABLE IF EXISTS {self.warehouse.name(f'{self.prefix}{first:020d}')}")
