"""Finding and removing benchmark items in training documents."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.membership import probable_members
from hirelake.llm.shingles import shingle_set
from hirelake.llm.storage import for_python, stored
from hirelake.llm.word_automaton import WordAutomaton

# A-Z count as a-z; digits, letters and all characters beyond ASCII make words.
_FOLDED = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")


def item_words(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text; none for null."""
    return (text or b"").translate(_FOLDED).split()


def _scan(automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = automaton.value
        for batch in batches:
            counts, spans_out, items_out = [], [], []
            for text, spans, items in zip(*(batch.column(c).to_pylist() for c in ("text", "word_spans", "items")), strict=True):
                words = item_words(text)
                new_spans, found = index.find(words)
                counts.append(len(words))
                spans_out.append([*(spans or ()), *({"start": a, "end": b} for a, b in new_spans)])
                items_out.append(sorted({*(items or ()), *found}))
            span = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(spans_out, span), pa.array(items_out, pa.list_(pa.string()))],
                ["id", "text", "n_words", "word_spans", "items"],
            )

    return run


def _merge(batches: Iterator[pa.RecordBatch], with_text: bool = False) -> Iterator[pa.RecordBatch]:
    """Join the spans of all passes and give them as byte offsets, with the rest of the text if wanted."""
    for batch in batches:
        hits, places = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("word_spans").to_pylist(), strict=True):
            runs: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            hits.append(sum(b - a for a, b in runs))
            words = [m.span() for m in _WORD.finditer(text.translate(_FOLDED))] if runs else []
            places.append([{"start": words[a][0], "end": words[b - 1][1]} for a, b in runs])
        span = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        found = [batch.column("id"), batch.column("n_words"), pa.array(hits, pa.int64()), batch.column("items"), pa.array(places, span)]
        names = ["id", "n_words", "n_hit", "items", "spans"]
        if with_text:
            texts = batch.column("text").to_pylist()
            found.append(pa.array([without_spans(t, s).decode(errors="replace") for t, s in zip(texts, places, strict=True)], pa.string()))
            names.append("cleaned")
        yield pa.RecordBatch.from_arrays(found, names)


def _windows(window: int, of_items: bool):
    """The distinct windows of each text as hashes; of a shorter item, one row without a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                folded = (text or b"").translate(_FOLDED)
                hashes = pa.array(shingle_set(folded, window).view(np.int64))
                if of_items:
                    if 0 < len(folded.split()) < window:
                        hashes = pa.nulls(1, pa.int64())
                    keys = pa.repeat(batch.column("key")[i], len(hashes))
                    yield pa.RecordBatch.from_arrays([keys, hashes], ["key", "id"])
                else:
                    yield pa.RecordBatch.from_arrays([hashes], ["id"])

    return run


def _size(items: DataFrame) -> int:
    return items.agg(F.sum(F.length("words"))).first()[0] or 0


def _occurring(items: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """``items`` without those of which no window stands in any of ``texts``.

    Items shorter than a window all stay.
    """
    items = items.withColumn("key", F.xxhash64("name", "words"))
    windows = items.select("key", F.col("words").alias("text")).mapInArrow(_windows(window, True), "key long, id long")
    windows = stored(windows, "benchmark-windows")
    known = windows.where("id IS NOT NULL").select("id")
    seen = probable_members(texts.mapInArrow(_windows(window, False), "id long"), known).distinct()
    found = windows.join(seen, "id", "left_semi").unionByName(windows.where("id IS NULL")).select("key").distinct()
    return stored(items.join(found, "key", "left_semi").drop("key"), "benchmark-items")


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    least_share: float = 0.05,
    index_bytes: int = 1 << 20,
    with_text: bool = False,
) -> DataFrame:
    """One row per document with the benchmark items found in it.

    Returns the id, ``n_words``, ``n_hit`` (words inside an occurrence of
    ``window`` consecutive item words, or of a whole shorter item), ``items``
    (sorted ids as text), ``spans`` (byte offsets of the runs of such words) and
    ``contaminated``: whether there are hits and they make up ``least_share`` of
    the words. ``with_text`` adds ``cleaned``, the text without these runs, '' for a
    null one. Null texts have no words; items without words match nothing.
    Repeated documents and items do no harm, other columns are ignored, and an
    empty table of documents gives no rows.

    The automaton of the items is broadcast. Of a benchmark of more than ``index_bytes``
    of text, one pass over the documents first finds the items that occur at all. If
    these are still larger, they are divided among several automata, one pass each.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).cast("binary").alias("words")
    ).distinct()
    texts = for_python(docs).select(F.col(text_col).cast("binary").alias("text"))
    if _size(items) > index_bytes:
        items = _occurring(items, texts, window)
    passes = max(1, math.ceil(_size(items) / index_bytes))
    context = docs.sparkSession.sparkContext
    state = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    state = state.selectExpr("*", "cast(null AS array<struct<start:int,end:int>>) AS word_spans", "cast(null AS array<string>) AS items")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, text binary, n_words long, word_spans array<struct<start:int,end:int>>, items array<string>"
    for i in range(passes):
        share = items.where(F.pmod(F.xxhash64("name", "words"), F.lit(passes)) == i)
        automaton = context.broadcast(WordAutomaton(((r["name"], item_words(r["words"])) for r in share.toLocalIterator()), window))
        state = state.select("id", "text", "word_spans", "items")
        if i + 1 < passes:
            state = stored(state.mapInArrow(_scan(automaton), schema), "benchmark-pass")
    schema = f"id {id_type}, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
    scan = _scan(automaton)
    found = state.mapInArrow(lambda batches: _merge(scan(batches), with_text), schema + (", cleaned string" if with_text else ""))
    share = F.col("n_hit") >= F.col("n_words") * F.lit(least_share).cast("decimal(9,6)")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & share).withColumnRenamed("id", id_col)


def without_spans(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the given byte spans, which are in order and do not overlap."""
    edges = [0, *(s[k] for s in spans for k in ("start", "end")), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
