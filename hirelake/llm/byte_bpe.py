r"""Byte-level BPE encoding and decoding of whole texts, however long.

A long text is cut into chunks that overlap. Each chunk is split into pre-tokens
and encoded on its own, beginning wherever its cut fell. A split only looks ahead,
so two chunks agree on everything after the first pre-token that begins at one
place in both; there the text's ids are stitched together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import for_python

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Codec:
    """Encodes and decodes by the ranks of a ``.tiktoken`` file, given as bytes."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.pattern = regex.compile(PATTERN)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())

    def encode_chunk(self, text: str, origin: int) -> dict:
        """Ids of a chunk, with the place and first id of each of its pre-tokens."""
        starts, firsts, ids = [], [], []
        for piece in self.pattern.finditer(text):
            starts.append(origin + piece.start())
            firsts.append(len(ids))
            ids.extend(self.encoding.encode_ordinary(piece.group()))
        return {"origin": origin, "starts": np.array(starts, np.int64), "firsts": np.array(firsts, np.int64), "ids": np.array(ids, "<u4")}

    def stitch(self, chunks: list[dict]) -> np.ndarray:
        """The ids of the whole text from its chunks in order."""
        done, current, begin, at, joined = [], chunks[0], 0, 1, 1
        while at < len(chunks):
            following = chunks[at]
            common = np.intersect1d(current["starts"], following["starts"], assume_unique=True)
            if not len(common):
                # One pre-token fills the overlap: join the texts and split them anew. Each
                # time twice as many are joined, so a very long pre-token takes linear time.
                more = chunks[at : at + joined]
                place = np.searchsorted(current["firsts"], begin)
                origins = [int(current["starts"][place]), *(c["origin"] for c in more)]
                texts = [self.decode(ids).decode() for ids in (current["ids"][begin:], *(c["ids"] for c in more))]
                ends = [b - a for a, b in zip(origins, origins[1:])] + [None]
                text = "".join(t[:end] for t, end in zip(texts, ends, strict=True))
                current, begin, at, joined = self.encode_chunk(text, origins[0]), 0, at + len(more), 2 * joined
                continue
            end = current["firsts"][np.searchsorted(current["starts"], common[0])]
            done.append(current["ids"][begin:end])
            current, begin, at, joined = following, following["firsts"][np.searchsorted(following["starts"], common[0])], at + 1, 1
        return np.concatenate([*done, current["ids"][begin:]])


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def _text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def _encode_short(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            ids = [codec.encode(_text(t)).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["id", "token_ids"])

    return run


def _cut(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(map(_text, batch.column("text").to_pylist())):
                for at in range(0, len(text), chunk):
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(row, 1) for c in ("id", "digest", "copies")), pa.array([at]), pa.array([text[at : at + chunk + overlap]])],
                        ["id", "digest", "copies", "origin", "text"],
                    )

    return run


def _encode_chunks(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            done = [codec.encode_chunk(t, o) for t, o in zip(batch.column("text").to_pylist(), batch.column("origin").to_pylist(), strict=True)]
            arrays = [pa.array([d[c].tobytes() for d in done], pa.binary()) for c in ("starts", "firsts", "ids")]
            names = ["id", "digest", "copies", "origin"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *arrays], [*names, "starts", "firsts", "ids"])

    return run


def _stitch(ranks):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        kinds = {"starts": np.int64, "firsts": np.int64, "ids": "<u4"}
        chunks = [
            {"origin": r.origin} | {c: np.frombuffer(getattr(r, c), kind) for c, kind in kinds.items()}
            for r in rows.sort_values("origin").itertuples()
        ]
        whole = _codec(ranks.value).stitch(chunks).tobytes()
        return pd.DataFrame({"id": rows["id"].iloc[:1], "copies": rows["copies"].iloc[0], "token_ids": [whole]})

    return run


def encode(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = 1 << 16, overlap: int = 1 << 10
) -> DataFrame:
    """One row per document: its id and ``token_ids``, as little-endian unsigned 32-bit integers.

    ``ranks_file`` is read on the driver and broadcast. A null or empty text has no
    ids, an empty table gives no rows, and repeated rows stay. Bytes that are no
    UTF-8 become replacement characters. Other columns are ignored. Texts of over
    ``chunk`` characters are spread over tasks in chunks; their length changes no id.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = for_python(docs).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    is_long = F.length(F.col("text").cast("string")) > chunk
    short = texts.where(~is_long).mapInArrow(_encode_short(ranks), f"id {id_type}, token_ids binary")
    long = texts.where(is_long).groupBy("id", "text").agg(F.count("*").alias("copies")).withColumn("digest", F.xxhash64("text"))
    cut = long.mapInArrow(_cut(chunk, overlap), f"id {id_type}, digest long, copies long, origin long, text string")
    encoded = cut.repartition("id", "digest", "origin").mapInArrow(
        _encode_chunks(ranks), f"id {id_type}, digest long, copies long, origin long, starts binary, firsts binary, ids binary"
    )
    whole = encoded.groupBy("id", "digest").applyInPandas(_stitch(ranks), f"id {id_type}, copies long, token_ids binary")
    whole = whole.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("id", "token_ids")
    return short.unionByName(whole).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``token_ids`` one after the other."""
    with open(ranks_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            texts = [codec.decode(np.frombuffer(ids, "<u4")) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
