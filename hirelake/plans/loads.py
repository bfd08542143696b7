"""Loading source hires into the warehouse and publishing the reports.

The fact table is append-only: each load cleans the source hires, numbers
them in fixed-size batches after the batches already present, and appends
them in one step (all rows or none). Dimensions are upserted by key; changes
that several loads make at the same time are all kept. Reports are rebuilt from
the whole fact and published by replacing their tables.

The rows of a load are staged in the checkpoint folder, so validation, counting
and numbering see the same rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.schema import to_warehouse_types
from hirelake.operators import cleaning
from hirelake.operators.batching import ChunkPlan, max_batch_id
from hirelake.operators.claims import BatchClaims, CatalogClaims
from hirelake.operators.upsert import upsert_rows
from hirelake.plans import reports
from hirelake.session import checkpoint_dir
from hirelake.sources import landed_files
from hirelake.sources.versions import TableChanged, Version
from hirelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FACT = "wh_hires"
DEPARTMENTS = "wh_departments"
JOBS = "wh_jobs"
REPORT_BY_QUARTER = "SECTION2A"
REPORT_ABOVE_MEAN = "SECTION2B"
CHUNK_SIZE = 500

# Stored counts of parts with fewer hires than this are summed up once there are more of them than
# ``MOST_SMALL_COUNTS``. A sum stands for at most about ``MOST_SUMMED`` parts, as it names each.
SMALL_COUNT_HIRES = 1_000_000
MOST_SMALL_COUNTS = 16
MOST_SUMMED = 500


@dataclass(frozen=True)
class TableNames:
    """Names of the warehouse tables the loads and reports use.

    Databases that fold unquoted names to upper case can pass upper-case names.
    """

    fact: str = FACT
    departments: str = DEPARTMENTS
    jobs: str = JOBS
    by_quarter: str = REPORT_BY_QUARTER
    above_mean: str = REPORT_ABOVE_MEAN


DEFAULT_TABLES = TableNames()

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("department_id", T.DoubleType()),
        T.StructField("job_id", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def snapshot(df: DataFrame) -> DataFrame:
    """A consistent copy of ``df`` in the checkpoint folder, read by every later pass."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def prepare_hires(source_hires: DataFrame) -> tuple[DataFrame, int]:
    """Clean the source hires and take a snapshot of the result; fail on key text that is no number.

    Returns the cleaned rows and their number. Later passes read them as they are,
    so each row is parsed once.
    """
    snap = snapshot(cleaning.clean_for_load_flagged(source_hires))
    rows, bad = snap.agg(F.count("*"), F.count_if("_bad_key")).first()
    if bad:
        # Only the source still has the texts, so this error names their columns.
        cleaning.assert_keys_are_numbers(source_hires)
        raise ValueError(f"{bad} source rows have key text that is not a number")
    return snap.drop("_bad_key"), rows


def _claims_folder(warehouse: Warehouse, table: str) -> str:
    return f"{warehouse.control_dir().rstrip('/')}/_batch_claims/{table}"


def _uses_folder(warehouse: Warehouse) -> bool:
    return warehouse.catalog is not None or warehouse.has_control_dir()


def _claims(warehouse: Warehouse, table: str):
    """Batch-number claims: files in the control folder when one is set (or the
    warehouse is not in the session catalog), else marker tables in its catalog."""
    if _uses_folder(warehouse):
        return BatchClaims(_claims_folder(warehouse, table))
    return CatalogClaims(warehouse, table)


def append_fact(warehouse: Warehouse, rows: DataFrame, table: str = FACT, step: tuple[str, int] | None = None) -> None:
    """Append ``rows`` to the fact in one step, which a restart can repeat if it is named."""
    warehouse.restore(table)
    warehouse.create_empty(table, _empty_fact(warehouse))
    warehouse.append(rows, table, step)


def _empty_fact(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.createDataFrame([], FACT_SCHEMA)


def reserve_batches(warehouse: Warehouse, table: str, rows: int, chunk_size: int, load_id: str) -> int:
    """Reserve the batch numbers a load of ``rows`` rows needs; returns the number before them.

    The claim holds until ``_claims(...).release(load_id)``, once the rows are
    visible or the load has failed.
    """
    needed = -(-rows // chunk_size)
    return _claims(warehouse, table).claim(needed, lambda: max_batch_id(warehouse, table), load_id)


def _append_numbered(warehouse: Warehouse, table: str, count: int, chunk_size: int, numbered) -> tuple[int, int]:
    """Append ``numbered(start)`` under reserved numbers; returns the first and last of them."""
    load_id = uuid.uuid4().hex
    try:
        start = reserve_batches(warehouse, table, count, chunk_size, load_id)
        append_fact(warehouse, numbered(start), table)
    finally:
        _claims(warehouse, table).release(load_id)
    return start + 1, start - (-count // chunk_size)


def stage_hires(source_hires: DataFrame, chunk_size: int) -> ChunkPlan:
    """Clean the source hires and stage them for numbering.

    Fails with ``ValueError`` before anything is written when key text is no
    number. The staged rows are the load's snapshot of the source. Take a
    ``snapshot`` first if the source is a live database table.
    """
    plan = ChunkPlan(cleaning.clean_for_load_flagged(source_hires), chunk_size, flag="_bad_key")
    if plan.flagged:
        raise ValueError(f"{plan.flagged} source rows have key text that is not a number")
    return plan


def chunked_load(
    warehouse: Warehouse,
    source_hires: DataFrame,
    chunk_size: int = CHUNK_SIZE,
    table: str = FACT,
) -> DataFrame:
    """Append the cleaned source hires to the fact in numbered batches; return them.

    Batches continue after ``max_batch_id`` of the fact (1 for an empty table,
    0 for a missing one), with the range reserved so that a concurrent load
    never uses the same numbers. A missing fact table is created, even when
    the source is empty. Returns the appended rows as read back from the fact.
    """
    plan = stage_hires(source_hires, chunk_size)
    first, last = _append_numbered(
        warehouse, table, plan.rows, chunk_size, lambda start: plan.numbered(start, "batch_id")
    )
    return warehouse.read(table).where(F.col("batch_id").between(first, last))


def append_with_batch_id(warehouse: Warehouse, source_hires: DataFrame, table: str = FACT) -> DataFrame:
    """Append all cleaned source hires as one batch, numbered one above the fact's highest."""
    cleaned, _ = prepare_hires(source_hires)
    number, _ = _append_numbered(
        warehouse, table, 1, 1, lambda start: cleaned.withColumn("batch_id", F.lit(start + 1).cast("long"))
    )
    return warehouse.read(table).where(F.col("batch_id") == number)


def highest_integer_id(fact: DataFrame) -> int | None:
    """The largest fact id read as an integer (NULL and non-integer ids ignored)."""
    return fact.agg(F.max(F.col("id").try_cast("long")).alias("h")).first().h


def incremental_ingest(
    warehouse: Warehouse, source_hires: DataFrame, chunk_size: int = CHUNK_SIZE, table: str = FACT
) -> DataFrame:
    """Load only source hires whose integer id exceeds the fact's highest integer id."""
    h = highest_integer_id(warehouse.read(table)) if warehouse.exists(table) else None
    new = source_hires.where(F.col("id").try_cast("long").isNotNull())
    if h is not None:
        new = new.where(F.col("id").try_cast("long") > F.lit(h))
    return chunked_load(warehouse, new, chunk_size, table)


def groups_out_of_line(source: DataFrame, fact: DataFrame) -> DataFrame:
    """The ids of ``source`` whose rows ``fact`` does not hold equally often.

    Ids are compared as exact text, and NULL is one id. Both tables are counted in
    one grouping by whole rows, so an id with many rows is never one task's work.
    """
    columns = [f.name for f in FACT_SCHEMA if f.name != "batch_id"]
    sides = source.select(*columns, F.lit(1).alias("_new"), F.lit(0).alias("_old")).unionByName(
        fact.select(*columns, F.lit(0).alias("_new"), F.lit(1).alias("_old"))
    )
    rows = sides.groupBy(*columns).agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    groups = rows.groupBy("id").agg(F.sum("_new").alias("_new"), F.bool_or(F.col("_new") != F.col("_old")).alias("_differs"))
    return groups.where((F.col("_new") > 0) & F.col("_differs")).select(F.col("id").alias("_id"))


def sync_fact(
    warehouse: Warehouse, source_hires: DataFrame, chunk_size: int = CHUNK_SIZE, table: str = FACT
) -> DataFrame:
    """Bring the fact in line with the source; return the whole fact.

    Hires that are new in the source, corrected there or loaded too often are
    replaced by the cleaned source rows, in new batches after the fact's highest.
    All other rows keep their batch, and ids that only the fact has stay. Readers
    find all changes in one step, and only files that hold replaced rows are written
    again. A second run over the same source writes nothing.
    """
    warehouse.restore(table)
    if not warehouse.exists(table):
        chunked_load(warehouse, source_hires, chunk_size, table)
        return warehouse.read(table)
    cleaned, _ = prepare_hires(source_hires)
    with warehouse.lock(f"update_{table}"):
        while not _synced(warehouse, cleaned, chunk_size, table):
            log.info("%s has changed; comparing it again", table)
    return warehouse.read(table)


def _synced(warehouse: Warehouse, cleaned: DataFrame, chunk_size: int, table: str) -> bool:
    """Bring the fact in line once; False if another writer changed it meanwhile."""
    load_id = uuid.uuid4().hex
    base = warehouse.version(table)
    fact = warehouse.read_version(base) if base else warehouse.read(table)
    stale = snapshot(groups_out_of_line(cleaned, fact))
    if stale.isEmpty():
        return True
    same_id = F.col("id").eqNullSafe(F.col("_id"))
    plan = ChunkPlan(snapshot(cleaned.join(stale, same_id, "left_semi")), chunk_size)
    try:
        start = reserve_batches(warehouse, table, plan.rows, chunk_size, load_id)
        warehouse.exchange(table, base, stale, same_id, plan.numbered(start, "batch_id"))
        return True
    except TableChanged:
        return False
    finally:
        _claims(warehouse, table).release(load_id)


def upsert_dimension(warehouse: Warehouse, source: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Upsert ``source`` into dimension ``table`` by ``key`` and return the new table.

    A failing upsert (a repeated source key matching a target row) leaves the
    target unchanged. Upserts that run at the same time all take effect. A missing
    target is created from the source.
    """
    _upsert(warehouse, source, table, key)
    return warehouse.read(table)


def _upsert(
    warehouse: Warehouse, source: DataFrame, table: str, key: str = "id", step: tuple[str, int] | None = None
) -> tuple[Version, Version] | None:
    warehouse.restore(table)
    warehouse.create_empty(table, source)
    return warehouse.update(table, lambda target: upsert_rows(target, source, key), step)


def ingest_source(
    warehouse: Warehouse,
    source_hires: DataFrame,
    source_departments: DataFrame,
    source_jobs: DataFrame,
    chunk_size: int = CHUNK_SIZE,
    tables: TableNames = DEFAULT_TABLES,
) -> DataFrame:
    """Append the source hires to the fact in numbered batches and upsert both dimensions.

    Returns the appended fact rows.
    """
    appended = chunked_load(warehouse, source_hires, chunk_size, tables.fact)
    upsert_dimension(warehouse, source_jobs, tables.jobs)
    upsert_dimension(warehouse, source_departments, tables.departments)
    return appended


def warehouse_tables(
    warehouse: Warehouse, tables: TableNames = DEFAULT_TABLES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fact and both dimensions, as the reports take them."""
    return warehouse.read(tables.fact), warehouse.read(tables.departments), warehouse.read(tables.jobs)


def publish_reports(
    warehouse: Warehouse,
    year: int = reports.DEFAULT_YEAR,
    fail_on_unparsed: bool = False,
    tables: TableNames = DEFAULT_TABLES,
) -> DataFrame:
    """Rebuild both reports for ``year`` from the warehouse and replace their tables.

    Joined rows whose date text does not parse are counted and logged and left
    out of the reports; with ``fail_on_unparsed`` they stop the run before any
    report is replaced. Returns the quarterly report as read back.
    """
    # One publication at a time: the last one to start reads what all others had loaded.
    with warehouse.lock("publish_reports"):
        deps, jbs = warehouse.read(tables.departments), warehouse.read(tables.jobs)
        counts = stored_counts(warehouse, tables.fact)
        unparsed = reports.unparsed_of_keys(counts, deps, jbs).first().UNPARSED
        if unparsed:
            if fail_on_unparsed:
                raise ValueError(f"{unparsed} joined hire rows have a date that does not parse")
            log.warning("%d joined hire rows have a date that does not parse", unparsed)
        pairs = snapshot(reports.name_pairs_of_keys(counts, deps, jbs, year))
        warehouse.replace(reports.quarterly_report(pairs), tables.by_quarter)
        warehouse.replace(reports.above_mean(reports.totals_from_counts(pairs, deps)), tables.above_mean)
    return warehouse.read(tables.by_quarter)


def stored_counts(warehouse: Warehouse, table: str = FACT) -> DataFrame:
    """``reports.key_counts`` of the whole fact, of which only new parts are read.

    The counts of each part are kept in a table beside the fact, and counted again
    when some of its rows were replaced. Those of many small parts are summed up, so
    a fact that grows by small appends does not have all their counts read each time.
    Callers hold a lock, so no part is counted twice. A database has no parts, so its
    fact is counted as a whole.
    """
    now = warehouse.version(table)
    if now is None:
        return snapshot(reports.key_counts(warehouse.read(table)))
    kept, slices = f"_counts_{table}", now.slices()
    # Hires by what was counted: the name of a slice, or the names of those summed up.
    hires = {}
    if warehouse.exists(kept):
        shown = set(slices.values())
        stored = warehouse.read(kept).groupBy("_slice").agg(F.sum("HIRES")).collect()
        hires = _summed_up(warehouse, kept, {name: n or 0 for name, n in stored if shown.issuperset(name.split(","))})
    counted = {name for names in hires for name in names.split(",")}
    new = {part: name for part, name in slices.items() if name not in counted}
    if new or not counted:
        # A part without countable rows gets a row of its own, so that it is not read again.
        names = warehouse.spark.createDataFrame(list(new.items()), "_part string, _slice string")
        rows = warehouse.version_rows(now).where(F.col("_part").isin(list(new)))
        counts = names.join(reports.key_counts(rows, "_part"), "_part", "left").drop("_part")
        warehouse.append(counts, kept)
    return warehouse.read(kept).where(F.col("_slice").isin([*hires, *new.values()]) & F.col("HIRES").isNotNull())


def _summed_up(warehouse: Warehouse, kept: str, hires: dict[str, int]) -> dict[str, int]:
    """Sum up the counts of small parts if there are many; return ``hires`` by what is stored then."""
    small = [name for name, n in hires.items() if n < SMALL_COUNT_HIRES and name.count(",") < MOST_SUMMED]
    if len(small) <= MOST_SMALL_COUNTS:
        return hires
    together = ",".join(small)

    def change(counts: DataFrame) -> DataFrame:
        name = F.when(F.col("_slice").isin(small), F.lit(together)).otherwise(F.col("_slice")).alias("_slice")
        groups = [name, "_dep_key", "_job_key", "YEAR", "QUARTER"]
        sums = [F.sum(c).alias(c) for c in ("HIRES", "UNPARSED")]
        return counts.where(F.col("_slice").isin(list(hires))).groupBy(*groups).agg(*sums)

    warehouse.update(kept, change)
    return {name: n for name, n in hires.items() if name not in small} | {together: sum(hires[name] for name in small)}


def full_run(
    warehouse: Warehouse,
    source_hires: DataFrame,
    source_departments: DataFrame,
    source_jobs: DataFrame,
    year: int = reports.DEFAULT_YEAR,
    chunk_size: int = CHUNK_SIZE,
    tables: TableNames = DEFAULT_TABLES,
) -> DataFrame:
    """Ingest the sources, then publish both reports over the whole fact.

    Returns the published above-mean report as read back.
    """
    ingest_source(warehouse, source_hires, source_departments, source_jobs, chunk_size, tables)
    publish_reports(warehouse, year, tables=tables)
    return warehouse.read(tables.above_mean)


def seed_source(warehouse: Warehouse, files: DataFrame, table: str, multiline: bool = False) -> DataFrame:
    """Load landed CSV lines into an all-text source table, empty cells as ''.

    The table (file_name, line_no, then the five header columns) is created
    when missing; all parsed rows are appended in one step. With ``multiline``,
    quoted fields may hold line breaks. Returns the table.
    """
    rows = landed_files.csv_rows(landed_files.whole_records(files) if multiline else files, empty_as_null=False)
    warehouse.append(rows, table)
    return warehouse.read(table)


def quarantine_files(warehouse: Warehouse, files: DataFrame, table: str) -> DataFrame:
    """Add the lines of landed files that cannot be loaded to a quarantine table; return it."""
    warehouse.append(landed_files.quarantined_lines(files), table)
    return warehouse.read(table)


def append_files(warehouse: Warehouse, lines: DataFrame, table: str = FACT, step: tuple[str, int] | None = None) -> None:
    """Append the loadable lines of landed files to the fact as one batch after all others.

    With ``step``, a repeated call adds nothing (session catalog only).
    """
    rows = landed_files.loadable_rows(lines).select(*[f.name for f in FACT_SCHEMA if f.name != "batch_id"])
    load_id = f"{step[0]}-{step[1]}" if step else uuid.uuid4().hex
    try:
        start = reserve_batches(warehouse, table, 1, 1, load_id)
        append_fact(warehouse, rows.withColumn("batch_id", F.lit(start + 1).cast("long")), table, step)
    finally:
        _claims(warehouse, table).release(load_id)


def append_auto_create(warehouse: Warehouse, df: DataFrame, table: str) -> None:
    """Append ``df`` by column name with upper-case names and warehouse types.

    The table is created with those names and types when missing; appending a
    frame with a missing or extra column fails before writing.
    """
    warehouse.append(to_warehouse_types(df), table)


def repeatable_run(
    warehouse: Warehouse,
    source_hires: DataFrame,
    source_departments: DataFrame,
    source_jobs: DataFrame,
    year: int = reports.DEFAULT_YEAR,
    chunk_size: int = CHUNK_SIZE,
    tables: TableNames = DEFAULT_TABLES,
) -> DataFrame:
    """A ``full_run`` for every day: hires that the fact holds already don't count again.

    The fact is brought in line with the source instead of being appended to. Returns
    the published quarterly report.
    """
    sync_fact(warehouse, source_hires, chunk_size, tables.fact)
    upsert_dimension(warehouse, source_jobs, tables.jobs)
    upsert_dimension(warehouse, source_departments, tables.departments)
    return publish_reports(warehouse, year, tables=tables)


# Loads that can be withdrawn ----------------------------------------------------------

LOAD_CHANGES = "_hire_load_changes"


def withdrawable_ingest(
    warehouse: Warehouse,
    source_hires: DataFrame,
    source_departments: DataFrame,
    source_jobs: DataFrame,
    load_id: str,
    chunk_size: int = CHUNK_SIZE,
    tables: TableNames = DEFAULT_TABLES,
) -> None:
    """``ingest_source``, noting what ``withdraw`` needs to undo it: batches, and versions of the dimensions.

    For warehouses in the session catalog.
    """

    def note(table: str, first: int | None, last: int | None, before: Version | None, after: Version | None) -> None:
        texts = [v and json.dumps(asdict(v)) for v in (before, after)]
        schema = "load_id string, changed string, first long, last long, before string, after string"
        warehouse.append(warehouse.spark.createDataFrame([(load_id, table, first, last, *texts)], schema), LOAD_CHANGES)

    plan = stage_hires(source_hires, chunk_size)
    batches = _append_numbered(warehouse, tables.fact, plan.rows, chunk_size, lambda start: plan.numbered(start, "batch_id"))
    note(tables.fact, *batches, None, None)
    for source, table in ((source_jobs, tables.jobs), (source_departments, tables.departments)):
        note(table, None, None, *_upsert(warehouse, source, table))


def _undone(now: DataFrame, before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``now`` without the rows that a change from ``before`` to ``after`` brought and with those that it took.

    Rows that were changed again since stay as they are.
    """
    taken = snapshot(now.intersectAll(after.exceptAll(before)))
    keys = taken.select(F.col(key).alias("_key")).distinct()
    back = before.exceptAll(after).join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return now.exceptAll(taken).unionByName(back)


def withdraw(warehouse: Warehouse, load_id: str, key: str = "id") -> None:
    """Take a ``withdrawable_ingest`` back out, whatever was loaded since.

    Its rows leave the fact, and dimension rows that nobody has changed since get their
    earlier values back or vanish. Withdrawing a load again changes nothing. It
    needs the rows of the dimensions' earlier versions, so keep these (``Warehouse.unused``)
    as long as a load may have to be withdrawn.
    """
    for change in warehouse.read(LOAD_CHANGES).where(F.col("load_id") == load_id).collect():
        if change.before is None:
            batches = warehouse.spark.createDataFrame([(change.first, change.last)], "_first long, _last long")
            inside = F.col("batch_id").between(F.col("_first"), F.col("_last"))
            with warehouse.lock(f"update_{change.changed}"):
                while True:
                    try:
                        warehouse.exchange(change.changed, warehouse.version(change.changed), batches, inside)
                        break
                    except TableChanged:
                        log.info("%s has changed; looking for the load's rows again", change.changed)
        else:
            before, after = (warehouse.read_version(Version(**json.loads(v))) for v in (change.before, change.after))
            warehouse.update(
                change.changed, lambda now, b=before, a=after: _undone(now, b, a, key), step=(f"withdrawn {load_id}", 1)
            )


# Restartable loads ------------------------------------------------------------------

LOAD_MANIFEST = "_hire_loads"


def _staged_name(load_id: str) -> str:
    return f"_hire_load_{load_id}"


class LoadStopped(RuntimeError):
    """Raised when a restartable load stops after its allowed number of units."""


def resumable_load(
    warehouse: Warehouse,
    source_hires: DataFrame,
    load_id: str,
    chunk_size: int = CHUNK_SIZE,
    batches_per_unit: int = 20_000,
    max_units: int | None = None,
    table: str = FACT,
) -> DataFrame:
    """A chunked load that can stop at any point and be restarted with the same ``load_id``.

    On its first run the load numbers the cleaned rows once, from the fact's
    highest batch at that moment, and stages them in the warehouse partitioned
    into units of ``batches_per_unit`` whole batches (the default, 10 million
    rows of 500-row batches, keeps the number of units and stage partitions
    modest at any scale); the manifest records the starting number. Readers find
    each unit in one step, which also records it as done, so a restart goes on
    with the first unit that the fact lacks. ``max_units`` limits the units appended
    by this call, after which ``LoadStopped`` is raised. For warehouses in the
    session catalog.

    Returns the rows the load added to the fact.
    """
    spark = warehouse.spark
    manifest = (
        warehouse.read(LOAD_MANIFEST).where(F.col("load_id") == load_id).collect()
        if warehouse.exists(LOAD_MANIFEST)
        else []
    )
    if manifest:
        start, batches = manifest[0].start, manifest[0].batches
    else:
        plan = stage_hires(source_hires, chunk_size)
        start = reserve_batches(warehouse, table, plan.rows, chunk_size, load_id)
        batches = plan.chunks
        staged = plan.numbered(start, "batch_id").withColumn(
            "_unit", F.floor((F.col("batch_id") - start - 1) / batches_per_unit).cast("long")
        )
        # A stop before the manifest was written may have left a stage behind.
        staged.write.partitionBy("_unit").mode("overwrite").saveAsTable(warehouse.name(_staged_name(load_id)))
        record = spark.createDataFrame(
            [(load_id, start, batches, batches_per_unit)],
            "load_id string, start long, batches long, batches_per_unit long",
        )
        warehouse.append(record, LOAD_MANIFEST)
        manifest = warehouse.read(LOAD_MANIFEST).where(F.col("load_id") == load_id).collect()
    per_unit = manifest[0].batches_per_unit
    units = -(-batches // per_unit)
    warehouse.restore(table)
    done = warehouse.steps_done(table, load_id)
    if units == 0:
        warehouse.create_empty(table, _empty_fact(warehouse))
    for unit in range(done, units):
        if max_units is not None and unit - done >= max_units:
            raise LoadStopped(f"load {load_id} stopped before unit {unit} of {units}")
        rows = warehouse.read(_staged_name(load_id)).where(F.col("_unit") == unit).drop("_unit")
        append_fact(warehouse, rows, table, (load_id, unit + 1))
    _claims(warehouse, table).release(load_id)
    warehouse.drop(_staged_name(load_id))
    return warehouse.read(table).where(F.col("batch_id").between(start + 1, start + batches))


def restartable_run(
    warehouse: Warehouse,
    source_hires: DataFrame,
    source_departments: DataFrame,
    source_jobs: DataFrame,
    run_id: str,
    year: int = reports.DEFAULT_YEAR,
    chunk_size: int = CHUNK_SIZE,
    tables: TableNames = DEFAULT_TABLES,
) -> DataFrame:
    """A ``full_run`` that can stop at any point and be restarted with the same ``run_id``.

    With the same sources, the warehouse and both reports end as after one
    uninterrupted run, however often it stopped. A new ``run_id`` appends the
    source hires again. For warehouses in the session catalog. Returns the
    published quarterly report.
    """
    resumable_load(warehouse, source_hires, run_id, chunk_size, table=tables.fact)
    # An upsert done is not repeated: source rows without an id, which match nothing, would be inserted again.
    _upsert(warehouse, source_jobs, tables.jobs, step=(run_id, 1))
    _upsert(warehouse, source_departments, tables.departments, step=(run_id, 1))
    return publish_reports(warehouse, year, tables=tables)
