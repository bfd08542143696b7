"""Landed CSV hire files, held as one row per physical line.

Input columns: ``file_name``, ``landed_at`` (one value per file), ``line_no``
(1-based) and ``line`` (raw text without the ``\\n``). Line 1 of every file is
the header ``id,name,datetime,department_id,job_id``.

Each line is parsed on its own with built-in string functions, so a file's
lines never need to meet in one task: a trailing carriage return and, on line
1, a byte-order mark are removed; a line that is then empty is blank; other
lines after the header are data lines split on commas, where a field starting
with a double quote runs to the next lone double quote and ``""`` inside it
stands for one quote. Text between that quote and the next comma is kept.
Where quoted fields may hold line breaks, ``whole_records`` joins lines first.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import hire_instant, load_date_text
from hirelake.functions.keys import is_numeric_key_text, number_from_csv_key

HEADER = ("id", "name", "datetime", "department_id", "job_id")

# One field after a comma: a quoted field (to the closing quote and any text up to
# the next comma, or to the end of the line when it is never closed) or unquoted
# text. The possessive loops run without recursion, however long the field is.
_FIELD = r',("(?:[^"]|"")*+(?:"[^,]*|\z)|[^,]*)'
# The body of a quoted field, and the text behind its closing quote.
_QUOTED = r'(?s)^"((?:[^"]|"")*+)"?(.*)\z'


def read_landed_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV files in a landing folder, or those at the given paths, as line rows (file_name, landed_at, line_no, line).

    Files are read as text split on ``\n`` only (a ``\r`` before it stays in
    the line, as in the raw file), in the usual splittable blocks, so a large
    file is read by many tasks. Exact line numbers come from each block's
    place in its file: rows keep their order within a block, every block's
    line count is aggregated into a table of one row per block, and a running
    sum over each file's blocks gives the line number where a block starts.
    ``landed_at`` is the file's modification time.
    """
    text = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocks = text.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    in_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(in_file), F.lit(0)))
    # One row per block: without the broadcast, all lines would be shuffled to meet them.
    lines = text.join(F.broadcast(blocks), ["file_name", "_block"])
    line_no = F.col("_before") + (F.col("_row") - F.col("_first_row")) + 1
    return lines.select("file_name", "landed_at", line_no.cast("long").alias("line_no"), "line")


SLICE_LINES = 100_000
MOST_RECORD_LINES = 100_000


def whole_records(files: DataFrame) -> DataFrame:
    """Join lines that belong to one CSV record: a line end within double quotes doesn't end it.

    Returns the columns of ``files``, one row per record, under the number of its first
    line. A line lies within quotes if an odd number of them precede it in its file.
    Quotes are counted by slices of a file at the same time, and a table of
    one row per slice says where the first record of each slice starts. Lines before
    that go to the slice in which their record started, so the texts are shuffled
    once. A quote that is never closed would join the rest of its
    file, so a record of over ``MOST_RECORD_LINES`` lines fails the query.
    """
    spot = ["file_name", "_slice"]
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    odd_before = lambda w: F.coalesce(F.sum("_odd").over(earlier(w)), F.lit(0)) % 2
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    lines = files.withColumns({"_slice": F.floor(F.col("line_no") / SLICE_LINES), "_odd": F.coalesce(quotes, F.lit(0)) % 2})

    # Where the first and the last record of a slice start, if the slice itself starts outside or inside quotes.
    counted = lines.select(*spot, "line_no", "_odd").withColumn("_before", odd_before(Window.partitionBy(*spot).orderBy("line_no")))
    starts = [F.when(F.col("_before") == inside, F.col("line_no")) for inside in (0, 1)]
    ends = [f(start).alias(f"_{f.__name__}{inside}") for inside, start in enumerate(starts) for f in (F.min, F.max)]
    slices = counted.groupBy(*spot).agg(F.sum("_odd").alias("_odd"), *ends)
    in_file = Window.partitionBy("file_name").orderBy("_slice")
    slices = slices.withColumn("_inside", odd_before(in_file))
    start = lambda end: F.when(F.col("_inside") == 0, F.col(f"_{end}0")).otherwise(F.col(f"_{end}1"))
    slices = slices.select(*spot, start("min").alias("_start"), F.max(start("max")).over(earlier(in_file)).alias("_open"))

    own = F.col("line_no") >= F.col("_start")
    home = F.when(own, F.col("_slice")).otherwise(F.floor(F.col("_open") / SLICE_LINES))
    lines = lines.join(F.broadcast(slices), spot).withColumn("_home", home)
    in_home = Window.partitionBy("file_name", "_home").orderBy("line_no")
    lines = lines.withColumn("_before", odd_before(in_home))
    lines = lines.withColumn("_first", F.max(F.when(F.col("_before") == 0, F.col("line_no"))).over(in_home))
    records = lines.groupBy("file_name", "_home", "landed_at", F.col("_first").alias("line_no"))
    texts = F.array_sort(F.collect_list(F.struct(lines.line_no.alias("n"), "line")))
    too_long = F.raise_error(F.concat(F.lit("a quote is not closed: "), "file_name", F.lit(", line "), F.col("line_no").cast("string")))
    return records.agg(F.count(F.lit(1)).alias("_n"), texts.alias("_texts")).select(
        "file_name",
        "landed_at",
        "line_no",
        F.when(F.col("_n") > MOST_RECORD_LINES, too_long)
        .when(F.col("_n") == 1, F.get("_texts.line", F.lit(0)))
        .otherwise(F.array_join(F.col("_texts.line"), "\n"))
        .alias("line"),
    )


def line_text(line: Column, line_no: Column) -> Column:
    """The line without a trailing carriage return and, on line 1, a byte-order mark."""
    text = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def split_fields(text: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings ('' for empty)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, _QUOTED, 2),
            ),
        ).otherwise(f),
    )


def classify_lines(files: DataFrame) -> DataFrame:
    """Every line with its ``kind`` ('header', 'blank' or 'data'), text and fields.

    Data lines also get ``reason``: NULL when the line loads, else
    'field_count' (not five fields), 'department_key' or 'job_key' (a key that
    is neither empty nor numeric), the first failing check winning. Lines that were
    classified before are returned as they are.
    """
    if "reason" in files.columns:
        return files
    text = line_text(F.col("line"), F.col("line_no"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(text == F.lit(""), F.lit("blank"))
        .otherwise(F.lit("data"))
    )
    lines = files.select(
        "file_name", "landed_at", "line_no", "line", text.alias("text"), kind.alias("kind")
    )
    fields = F.when(F.col("kind") == "data", split_fields(F.col("text")))
    lines = lines.withColumn("fields", fields)
    dep, job = F.get(F.col("fields"), 3), F.get(F.col("fields"), 4)
    reason = (
        F.when(F.col("kind") != "data", F.lit(None).cast("string"))
        .when(F.size("fields") != len(HEADER), F.lit("field_count"))
        .when(~is_numeric_key_text(dep), F.lit("department_key"))
        .when(~is_numeric_key_text(job), F.lit("job_key"))
    )
    return lines.withColumn("reason", reason)


def _field(i: int, empty_as_null: bool = True) -> Column:
    f = F.get(F.col("fields"), i)
    return F.when(f == F.lit(""), F.lit(None).cast("string")).otherwise(f) if empty_as_null else f


def csv_rows(files: DataFrame, empty_as_null: bool = True) -> DataFrame:
    """One row per data line with exactly five fields, all values as text.

    An empty field is NULL, or ``''`` when ``empty_as_null`` is False.
    """
    lines = classify_lines(files).where(
        (F.col("kind") == "data") & (F.size("fields") == len(HEADER))
    )
    return lines.select(
        "file_name",
        "line_no",
        *[_field(i, empty_as_null).alias(name) for i, name in enumerate(HEADER)],
    )


def quarantined_lines(files: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, with the reason and the line without its CR."""
    return (
        classify_lines(files)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", F.regexp_replace("line", "\r\\z", "").alias("line"))
    )


def loadable_rows(files: DataFrame) -> DataFrame:
    """Data lines that load, with values cleaned as the fact stores them.

    ``id`` and ``name`` are text (empty is NULL); an empty ``datetime`` becomes
    the 1910 sentinel; keys are numbers, an empty key 0 (``' 12 '`` is 12,
    ``'1e3'`` is 1000). ``landed_at`` is kept for ordering and lateness.
    """
    return classify_lines(files).where(_loads()).select(*_loaded_values())


@cache
def _loads() -> Column:
    return (F.col("kind") == "data") & F.col("reason").isNull()


@cache
def _loaded_values() -> list[Column]:
    """The columns of ``loadable_rows``, built once, as streams need them in every micro-batch."""
    return [
        F.col("file_name"),
        F.col("landed_at"),
        F.col("line_no"),
        _field(0).alias("id"),
        _field(1).alias("name"),
        load_date_text(_field(2)).alias("datetime"),
        number_from_csv_key(_field(3)).alias("department_id"),
        number_from_csv_key(_field(4)).alias("job_id"),
    ]


def file_inventory(files: DataFrame) -> DataFrame:
    """Per landed file: arrival, line counts by kind and the hire-time range of loadable lines."""
    lines = classify_lines(files)
    loadable = (F.col("kind") == "data") & F.col("reason").isNull()
    hired = F.when(loadable, hire_instant(_field(2)))
    return lines.groupBy("file_name").agg(
        F.max("landed_at").alias("LANDED_AT"),
        F.count(F.lit(1)).alias("LINES"),
        F.count_if(F.col("kind") == "blank").alias("BLANK"),
        F.count_if(loadable).alias("LOADABLE"),
        F.count_if(F.col("reason").isNotNull()).alias("QUARANTINED"),
        F.min(hired).alias("FIRST_HIRED_AT"),
        F.max(hired).alias("LAST_HIRED_AT"),
    )


def late_rows(files: DataFrame) -> DataFrame:
    """Loadable lines whose file landed after the calendar quarter of their hire time ended.

    ``DAYS_LATE`` counts whole days from the first instant of the next quarter
    to the landing time.
    """
    rows = loadable_rows(files).withColumn("HIRED_AT", hire_instant(F.col("datetime")))
    quarter_end = F.date_trunc("quarter", F.col("HIRED_AT")) + F.expr("INTERVAL 3 MONTHS")
    rows = rows.withColumn("_qend", quarter_end)
    late = rows.where(F.col("HIRED_AT").isNotNull() & (F.col("landed_at") >= F.col("_qend")))
    days = F.floor(
        (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("_qend"))) / F.lit(86_400_000_000)
    )
    return late.select(
        "file_name",
        "line_no",
        "id",
        "HIRED_AT",
        F.col("landed_at").alias("LANDED_AT"),
        days.cast("long").alias("DAYS_LATE"),
    )


def late_hires_by_quarter(files: DataFrame) -> DataFrame:
    """Per hire year and quarter: loadable hires that landed after the quarter ended.

    ``LATE_ROWS`` counts them, ``LATE_FILES`` counts their files and
    ``MAX_DAYS_LATE`` is the largest ``DAYS_LATE`` among them: how much a
    published quarter changed after it was first reported.
    """
    late = late_rows(files)
    return late.groupBy(
        F.year("HIRED_AT").alias("YEAR"), F.quarter("HIRED_AT").alias("QUARTER")
    ).agg(
        F.count(F.lit(1)).alias("LATE_ROWS"),
        F.count_distinct("file_name").alias("LATE_FILES"),
        F.max("DAYS_LATE").alias("MAX_DAYS_LATE"),
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Files whose content repeats that of a file which landed earlier under another name.

    A file's content is fingerprinted from its (line_no, line) pairs with two
    independent 64-bit hashes combined by XOR, plus its line count and total
    length, so equal sequences of lines get equal fingerprints and the lines
    of a file never have to be gathered in order. Files are then grouped by
    fingerprint; each group yields its earliest file.
    """
    h1 = F.xxhash64(F.lit("a"), F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.lit("b"), F.col("line"), F.col("line_no"))
    per_file = files.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("LINES"),
        F.sum(F.length("line").cast("long")).alias("_len"),
        F.bit_xor(h1).alias("_h1"),
        F.bit_xor(h2).alias("_h2"),
    )
    fingerprint = ["LINES", "_len", "_h1", "_h2"]
    first = per_file.groupBy(*fingerprint).agg(
        F.min(F.struct("landed_at", "file_name")).alias("_first")
    )
    joined = per_file.join(first, fingerprint)
    return joined.where(F.col("_first.landed_at") < F.col("landed_at")).select(
        "file_name",
        F.col("_first.file_name").alias("FIRST_FILE"),
        F.col("_first.landed_at").alias("FIRST_LANDED_AT"),
        "LINES",
    )
