"""Token ids in files of fixed-width bit packing.

A file holds blocks of ``BLOCK`` ids. Each id takes as many bits as the largest id
of the vocabulary needs, most significant bit first, and each block starts on a
byte. So the place of any id follows from its number, and numpy unpacks a block at
once. Behind the blocks stand an Arrow table with the id and end of each document,
a JSON object (``bits``, ``tokens``, ``index``: where the table begins) and the
length of that object in four bytes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.storage import for_python, open_store, publish_file

BLOCK = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, the last byte filled up with zeros."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    return np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count).astype("<u4")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide).view(">u4").astype("<u4")


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(4, size - 4), "little")
        about = json.loads(self.file.read_at(length, size - 4 - length))
        self.bits, self.tokens = about["bits"], about["tokens"]
        index = self.file.read_at(size - 4 - length - about["index"], about["index"])
        table = pa.ipc.open_stream(index).read_all()
        self.docs, self.ends = table["id"].combine_chunks(), table["end"].to_numpy()

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file, of which only the blocks that hold them are read."""
        parts, width = [], BLOCK * self.bits // 8
        for block in range(start // BLOCK, -(-end // BLOCK)):
            count = min(BLOCK, self.tokens - block * BLOCK)
            ids = unpack(self.file.read_at(-(-count * self.bits // 8), block * width), self.bits, count)
            parts.append(ids[max(0, start - block * BLOCK) : end - block * BLOCK])
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, each distinct word once.

    Words between spaces or line feeds are encoded apart if the tokenizer drops
    white space, so that no token depends on two of them; else whole texts are.
    Words of Latin letters, with or without punctuation behind them, go straight to
    the tokenizer's model if that gives the same ids for a sample.
    """

    MOST_WORDS = 600_000
    PUNCTUATION = b".,!?;:"

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.known: dict[bytes, bytes] = {}
        sample = ["One's", "two,", "ÀÉ", "3.4", "end"]
        self.by_word = self._ids(["  ".join(sample) + " \n "]) == [b"".join(self._ids(sample))]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(97, 0x130) if chr(c).isalpha()]
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        words = ["end", "Straße", "ÀÉ", "ñandú", *letters]
        self.direct = self._ids([w + ".," for w in words]) == [self._letters(w) + self._ids([".,"])[0] for w in words]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes:
        plain = word.lower() if word.isascii() else word.lower().translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(plain)]).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Add the ids of new words to ``known``."""
        known, rest = self.known, []
        for word in words:
            stem = word.rstrip(self.PUNCTUATION)
            letters = stem.decode("utf-8", "replace")
            if not (self.direct and letters.isalpha() and (letters.isascii() or max(letters) < "\u0130")):
                rest.append(word)
                continue
            ids = known.get(stem)
            if ids is None:
                ids = known[stem] = self._letters(letters)
            if len(stem) < len(word):
                end = word[len(stem) :]
                if end not in known:
                    known[end] = self._ids([end.decode()])[0]
                known[word] = ids + known[end]
        known.update(zip(rest, self._ids([w.decode("utf-8", "replace") for w in rest]), strict=True))

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._ids([text.decode("utf-8", "replace")])[0]
        words = text.replace(b"\n", b" ").split(b" ")
        if len(self.known) > self.MOST_WORDS:
            self.known.clear()
        self._learn(set(words).difference(self.known))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """Write the ids of all texts in ascending order of documents; return each file and its number of ids.

    ``end_id`` closes each document. A null text is empty, and repeated ids stand
    in the order of their texts. Documents without an id come first. Other columns
    are ignored. Without rows, at most one file without ids appears.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = _encoder(definition.value), f"tokens-{TaskContext.get().partitionId():06d}.bin"
        index: list[pa.RecordBatch] = []
        tokens = 0

        def write(out) -> None:
            nonlocal tokens
            waiting = np.zeros(0, "<u4")
            for batch in batches:
                parts, ends = [waiting], []
                for text in batch.column("text").to_pylist():
                    ids = np.frombuffer(encoder.encode(text or b""), "<u4")
                    parts += [ids, np.array([end_id], "<u4")]
                    tokens += len(ids) + 1
                    ends.append(tokens)
                waiting = np.concatenate(parts)
                index.append(pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ends, pa.int64())], ["id", "end"]))
                while len(waiting) >= BLOCK:
                    out.write(pack(waiting[:BLOCK], encoder.bits))
                    waiting = waiting[BLOCK:]
            out.write(pack(waiting, encoder.bits))
            at = (tokens // BLOCK) * BLOCK * encoder.bits // 8 + -(-len(waiting) * encoder.bits // 8)
            sink = pa.BufferOutputStream()
            if index:
                with pa.ipc.new_stream(sink, index[0].schema) as stream:
                    for part in index:
                        stream.write_batch(part)
            out.write(sink.getvalue())
            about = json.dumps({"bits": encoder.bits, "tokens": tokens, "index": at}).encode()
            out.write(about + len(about).to_bytes(4, "little"))

        uri = publish_file(folder, name, write)
        if index:
            yield pa.RecordBatch.from_pydict({"file": [uri], "tokens": [tokens]})

    texts = for_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    return sorted(map(tuple, ordered.mapInArrow(run, "file string, tokens long").collect()))


def read_tokens(spark: SparkSession, files: list[tuple[str, int]], id_type: str = "long") -> DataFrame:
    """One row per document: ``id``, ``start`` (ids in all documents before it), ``n_tokens`` and ``token_ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist(), strict=True):
                file, first = TokenFile(uri), 0
                while first < len(file.ends):
                    begin = int(file.ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(file.ends, begin + 16 * BLOCK, side="right")))
                    ends = file.ends[first:last]
                    ids, starts = file.read(begin, int(ends[-1])), np.concatenate([[begin], ends[:-1]])
                    texts = [ids[a - begin : b - begin].tobytes() for a, b in zip(starts, ends, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [file.docs[first:last], pa.array(starts + base), pa.array(ends - starts), pa.array(texts, pa.binary())],
                        ["id", "start", "n_tokens", "token_ids"],
                    )
                    first = last

    bases = accumulate((n for _, n in files), initial=0)
    rows = [(uri, base) for (uri, _), base in zip(files, bases, strict=False)]
    listed = spark.createDataFrame(rows, "file string, base long").repartition(max(1, len(rows)))
    return listed.mapInArrow(run, f"id {id_type}, start long, n_tokens long, token_ids binary")
