"""Removal of passages that occur more than once in a corpus, byte by byte.

A string of ``length`` bytes is looked up by its anchor, the run of ``ANCHOR``
bytes in it with the smallest hash. Equal strings have equal anchors, so each
anchor makes a small problem of its own:

* The strings around one occurrence of an anchor form a segment. Segments that
  occur twice are repeated throughout, which shows in counts of their hashes.
* Different segments with one anchor are compared by a run-length index
  (``run_index``), which holds one copy of each.
* Where very many segments share an anchor, as around a common line, their
  strings are counted one by one instead, so that no task gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.run_index import RunIndex
from hirelake.llm.shingles import prefix_sums, span_hashes
from hirelake.llm.storage import for_python, stored

ANCHOR = 64
_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)


def segments(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, end, anchor hash and segment hash of the segments of one text.

    Long texts are taken in blocks that overlap by less than ``length`` bytes.
    """
    for at in range(0, len(data) - length + 1, _BLOCK):
        part = data[at : at + _BLOCK + length - 1]
        sums = prefix_sums(part)
        places = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(sums, places, places + ANCHOR)
        least, width, reach = (hashes & ~_PLACE) | places.astype(np.uint64), 1, length - ANCHOR + 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if reach > width:
            least = np.minimum(least[: width - reach], least[reach - width :])
        anchor = (least & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        ends = np.concatenate([starts[1:], [len(anchor)]]) + length - 1
        yield starts + at, ends + at, hashes[anchor[starts]], span_hashes(sums, starts, ends)


def _list_segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for piece in segments(np.frombuffer(text, np.uint8), length):
                    rows.append(np.full(len(piece[0]), i))
                    found.append(piece)
            if found:
                rows = pa.array(np.concatenate(rows))
                start, end, anchor, segment = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("k1").take(rows), batch.column("k2").take(rows), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64))],
                    ["k1", "k2", "start", "end", "anchor", "segment"],
                )

    return run


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in batches:
        out = {"anchor": [], "k1": [], "k2": [], "start": [], "content": []}
        for k1, k2, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "text", "wanted")), strict=True):
            for w in wanted:
                for name, value in zip(out, (w["anchor"], k1, k2, w["start"], text[w["start"] : w["end"]]), strict=True):
                    out[name].append(value)
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], list(out))


def _index_segments(length: int, index_bytes: int):
    """Index the segments of whole anchors, about ``index_bytes`` at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, parts, held, last = [], [], 0, None

        def found() -> pa.RecordBatch:
            part, start, end = RunIndex(parts).repeats(length) if parts else (np.zeros(0, np.int64),) * 3
            k1, k2, at = (np.array([o[i] for o in owners], np.int64)[part] for i in range(3))
            return pa.RecordBatch.from_arrays(
                [pa.array(k1), pa.array(k2.astype(np.int32)), pa.array((at + start).astype(np.int32)), pa.array((at + end).astype(np.int32))],
                ["k1", "k2", "start", "end"],
            )

        for batch in batches:
            for anchor, *owner, content in zip(*(batch.column(c).to_pylist() for c in ("anchor", "k1", "k2", "start", "content")), strict=True):
                if anchor != last and held >= index_bytes:
                    yield found()
                    owners, parts, held = [], [], 0
                last = anchor
                owners.append(owner)
                parts.append(content)
                held += len(content)
        if parts:
            yield found()

    return run


def _hash_strings(length: int):
    """The hash of every string of ``length`` bytes in each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hashes = [], [], []
            for i, (at, content) in enumerate(zip(batch.column("start").to_pylist(), batch.column("content").to_pylist(), strict=True)):
                places = np.arange(len(content) - length + 1)
                hashes.append(span_hashes(prefix_sums(np.frombuffer(content, np.uint8)), places, places + length))
                starts.append(places + at)
                rows.append(np.full(len(places), i))
            if rows:
                rows, start = pa.array(np.concatenate(rows)), np.concatenate(starts).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("k1").take(rows), batch.column("k2").take(rows), pa.array(start), pa.array(start + np.int32(length)), pa.array(np.concatenate(hashes).view(np.int64))],
                    ["k1", "k2", "start", "end", "hash"],
                )

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans_out, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            runs: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(end, runs[-1][1])
                else:
                    runs.append([start, end])
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans_out.append([{"start": a, "end": b} for a, b in runs])
            sizes.append(len(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(spans_out, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "removed", "kept"],
        )


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    most_segments: int = 4096,
    index_bytes: int = 1 << 20,
) -> DataFrame:
    """One row per document without the bytes that occur elsewhere in long strings.

    Returns the id, ``n_bytes``, ``removed`` (spans of byte offsets) and ``kept``
    (the other bytes, which may begin or end within a character). A byte goes if
    a string of ``length`` bytes over it also starts at any other place of the
    corpus, in the same document or another. Matches do not cross documents. A
    null text is empty, and a table without rows gives none. Repeated rows are
    copies of each other, and so lose all of their long texts. Other columns are
    ignored. ``most_segments`` sets when the strings of an anchor are counted
    instead of indexed, which changes no result.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    source = for_python(docs).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    # Two hashes that are never null name a text in all steps.
    texts = source.select(F.xxhash64("id", "text").alias("k1"), F.hash("id", "text").alias("k2"), "id", "text")
    listed = stored(
        texts.where(F.length("text") >= length).select("k1", "k2", "text").mapInArrow(
            _list_segments(length), "k1 long, k2 int, start int, end int, anchor long, segment long"
        ),
        "segments",
    )
    place = F.xxhash64("k1", "k2", "start")
    kinds = stored(listed.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(place).alias("first")), "segment-kinds")
    variants = kinds.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("copies").alias("n")).where("n > 1").drop("n")
    listed = stored(listed.join(kinds.join(variants, "anchor"), ["anchor", "segment"]), "shared-segments", instead_of=listed)

    # Equal rows have one name, so a set names each of their segments once.
    wanted = listed.where((F.col("variants") > 1) & (place == F.col("first"))).groupBy("k1", "k2").agg(
        F.collect_set(F.struct("anchor", "start", "end", "variants")).alias("wanted")
    )
    few, many = F.filter("wanted", lambda w: w["variants"] <= most_segments), F.filter("wanted", lambda w: w["variants"] > most_segments)
    cut = texts.select("k1", "k2", "text").join(wanted, ["k1", "k2"])
    schema = "anchor long, k1 long, k2 int, start int, content binary"
    span = "k1 long, k2 int, start int, end int"
    owner = ["anchor", "k1", "k2", "start"]
    indexed = (
        cut.withColumn("wanted", few).mapInArrow(_cut_segments, schema).groupBy(*owner).agg(F.first("content").alias("content"))
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index_segments(length, index_bytes), span)
    )
    strings = cut.withColumn("wanted", many).where(F.size("wanted") > 0).mapInArrow(_cut_segments, schema)
    strings = strings.groupBy(*owner).agg(F.first("content").alias("content")).mapInArrow(_hash_strings(length), span + ", hash long")
    again = strings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    counted = strings.join(again, "hash", "left_semi").drop("hash")

    spans = listed.where("copies > 1").select("k1", "k2", "start", "end").unionByName(indexed).unionByName(counted)
    spans = stored(spans.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans", instead_of=listed)
    result = texts.join(spans, ["k1", "k2"], "left").select("id", "text", "spans").mapInArrow(
        _remove, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    )
    return result.withColumnRenamed("id", id_col)
