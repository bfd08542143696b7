"""Toxicity scores and toxic spans of whole documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.span_tagger import FOLDED, SpanTagger, fit
from hirelake.llm.storage import for_python, stored

_WORD = re.compile(rb"[^ .]+")


def held_out(doc_id: Column) -> Column:
    """Whether a document serves for testing only: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_class: int = 2000,
    class_bytes: int = 5 << 20,
    text_bytes: int = 1 << 20,
) -> SpanTagger:
    """Fit a tagger to a sample of the documents that ``labels`` names.

    The sample has at most ``per_class`` documents of each label, 1 and 0, in the
    order of a hash of the id, and of these as many as fit into ``class_bytes``. It is
    chosen by ids and sizes, so texts are never shuffled, and only the sample reaches
    the driver. Rows without a text or label are left out, and so are texts of more
    than ``text_bytes``, so that a few long ones cannot fill the sample. If there are
    labels of both kinds but no text for one of them, training fails.
    """
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("place"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).withColumn("size", F.length("text"))
    texts = texts.where(F.col("size") <= text_bytes)
    sizes = stored(texts.select("id", "size").join(named, "id"), "labelled-sizes")
    chosen: list[bytes] = []
    toxic: list[bool] = []
    for label in (1, 0):
        rows = sizes.where(F.col("label") == label).orderBy("place", "id", "size").limit(per_class).select("id", "size").collect()
        most = int(np.searchsorted(np.cumsum([r["size"] for r in rows]), class_bytes, side="right"))
        if most:
            first = docs.sparkSession.createDataFrame(list(dict.fromkeys(rows[:most])), sizes.select("id", "size").schema)
            found = texts.join(F.broadcast(first), ["id", "size"]).select("text").limit(most).collect()
            chosen += sorted(bytes(r["text"]) for r in found)
            toxic += [bool(label)] * len(found)
    if len(set(toxic)) < 2 and named.where("label IN (0, 1)").select("label").distinct().count() == 2 and not docs.isEmpty():
        raise ValueError(f"labels of both kinds, but not a text of up to {text_bytes} bytes for each in a sample of {class_bytes} bytes")
    return fit(chosen, toxic)


def score(docs: DataFrame, tagger: SpanTagger, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """One row per document: its id, ``score``, ``predicted`` and ``spans``.

    The score is the highest probability of a word to be toxic, and 0 for a text
    without words or a null one. ``predicted`` is 1 from ``threshold`` on.
    ``spans`` has the offending runs of words as byte offsets. Repeated rows
    stay, other columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tagger.weights, tagger.bias, tagger.moves, tagger.scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanTagger(*shared.value)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            scores, spans = [], []
            for text, toxicity in zip(texts, own.marginals(texts), strict=True):
                scores.append(float(toxicity.max(initial=0.0)))
                spans.append(_spans(text, toxicity >= threshold) if scores[-1] >= threshold else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))],
                ["id", "score", "spans"],
            )

    texts = for_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    scored = texts.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double, spans array<struct<start:int,end:int>>")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")


def _spans(text: bytes, toxic: np.ndarray) -> list[dict]:
    """Runs of toxic words as byte offsets."""
    spans, last = [], -2
    for i, word in enumerate(_WORD.finditer(text.translate(FOLDED))):
        if toxic[i]:
            if last == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = i
    return spans
