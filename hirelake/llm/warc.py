"""Web captures as WARC files: writing them, and joining their records again.

Each capture makes a request, a response or revisit, and a metadata record. The
first and last name the middle one in ``WARC-Concurrent-To``. A revisit keeps the
HTTP head of a page whose payload another capture already holds.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.storage import for_python, open_store, publish_file

_ID = "<urn:capture:{}>"
_DATE = "1970-01-01T00:00:00Z"


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def capture_records(name: str, key: str, url: str | None, payload: bytes, date: str, first: str | None) -> Iterator[bytes]:
    """The compressed records of one capture; ``first`` is the key of the capture it revisits."""
    target = None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    own = _ID.format(name)
    common = {"WARC-Date": date, "WARC-Target-URI": target}
    http = {"Content-Type": "application/http; msgtype=response"}
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    yield _record(
        {"WARC-Type": "request", "WARC-Record-ID": _ID.format(name + ":request"), "WARC-Concurrent-To": own} | common
        | {"Content-Type": "application/http; msgtype=request"},
        f"GET {target or '/'} HTTP/1.1\r\n\r\n".encode(),
    )
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if first is None:
        yield _record({"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Payload-Digest": digest} | common | http, head + payload)
    else:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(
            {"WARC-Type": "revisit", "WARC-Record-ID": own, "WARC-Refers-To": _ID.format(quote(first, safe="")), "WARC-Profile": profile, "WARC-Payload-Digest": digest}
            | common | http,
            head,
        )
    yield _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _ID.format(name + ":metadata"), "WARC-Concurrent-To": own} | common
        | {"Content-Type": "application/warc-fields"},
        f"capture: {quote(key, safe='')}\r\n".encode(),
    )


def write_captures(pages: DataFrame, folder: str, key_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 1000, date: str = _DATE) -> list[str]:
    """Write a capture per row of ``pages`` to compressed archives; return their paths.

    Of rows with an equal payload of ``least_bytes`` or more, the one with the
    largest key holds it and the others revisit that. Rows that repeat this key
    with this payload hold it too, under the same record id. A null payload is empty, and a null address
    leaves its field out. Other columns are ignored; without rows, no archive
    appears. A task writes one file.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = for_python(pages).select(F.col(key_col).alias("key"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= least_bytes, F.sha2("payload", 256)))
    # Only repeated payloads are joined, so a capture of its own is never shuffled for long.
    firsts = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Rows without a digest match nothing; names of their own keep them from meeting in one task.
    rows = rows.withColumn("digest", F.coalesce("digest", F.concat(F.lit("own "), F.xxhash64("key", "url").cast("string"))))
    planned = rows.join(firsts, "digest", "left").select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"),
        "url",
        "payload",
        F.when(F.col("first") != F.col("key"), F.col("first").cast("string")).alias("first"),
        F.coalesce(F.col("first") == F.col("key"), F.lit(False)).alias("revisited"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0

        def write(out) -> None:
            nonlocal n
            for batch in batches:
                for key, url, payload, first, revisited in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    # Revisits know the key of their response, so that alone is its name; others are numbered, as keys can repeat.
                    name = quote(key, safe="") + ("" if revisited else f":{part}-{n}")
                    for record in capture_records(name, key, url, payload, date, first):
                        out.write(record)
                    n += 1

        uri = publish_file(folder, f"captures-{part:06d}.warc.gz", write)
        if n:
            yield pa.RecordBatch.from_pydict({"file": [uri]})

    return sorted(r["file"] for r in planned.mapInArrow(run, "file string").collect())


def _members(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The content of each member of a compressed file, one after the other."""
    unpacker, parts, data = zlib.decompressobj(31), [], stream.read(size)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(size)
    if parts:
        raise EOFError("an archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(record: bytes) -> dict:
    """The named fields and block of one record, with the payload of HTTP responses."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    out = {k: fields.get(f"warc-{k.replace('_', '-')}") for k in ("type", "record_id", "concurrent_to", "refers_to", "target_uri", "date")}
    out |= {"block": block, "payload": None, "payload_bytes": None, "payload_digest": None}
    if out["type"] in ("response", "revisit"):
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        if out["type"] == "response":
            if hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"the payload of {out['record_id']} does not match its digest")
            out["payload"] = payload
        out |= {"block": http, "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest.hex()}
    return out


_KINDS = {"payload_bytes": pa.int64(), "block": pa.binary(), "payload": pa.binary()}
_COLUMNS = ("type", "record_id", "concurrent_to", "refers_to", "target_uri", "date", "block", "payload", "payload_bytes", "payload_digest")


def read_records(spark: SparkSession, files: list[str], with_payload: bool = True) -> DataFrame:
    """One row per record of the archives, a task per archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                store, path = open_store(uri)
                with store.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for member in _members(stream):
                        rows.append(parse_record(member))
                        held += len(member)
                        if not with_payload:
                            rows[-1]["payload"] = None
                        if held > 8 << 20:
                            yield packed(rows)
                            rows, held = [], 0
                    yield packed(rows)

    def packed(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], _KINDS.get(c, pa.string())) for c in _COLUMNS})

    types = {"payload_bytes": "long", "block": "binary", "payload": "binary"}
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(max(1, len(files)))
    return listed.mapInArrow(run, ", ".join(f"{c} {types.get(c, 'string')}" for c in _COLUMNS))


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture``, ``response``, ``request`` and ``metadata``.

    Requests and metadata are joined to the response or revisit that they are
    concurrent to. A part that is missing is null; of several parts of one kind,
    that with the smallest record id counts. ``capture`` and ``refers_to`` are keys.
    """
    answers = records.where(F.col("type").isin("response", "revisit"))
    answers = answers.select(F.col("record_id").alias("capture_record"), F.struct(*[c for c in _COLUMNS if c not in ("concurrent_to", "refers_to")]).alias("response"), "refers_to")
    others = records.where(F.col("type").isin("request", "metadata"))
    part = F.struct("record_id", F.col("block").cast("string").alias("text"))
    joined = others.groupBy(F.col("concurrent_to").alias("capture_record")).agg(
        F.min(F.when(F.col("type") == "request", part)).alias("request"), F.min(F.when(F.col("type") == "metadata", part)).alias("metadata")
    )
    key = lambda text: F.url_decode(text)
    return answers.join(joined, "capture_record", "left").select(
        key(F.regexp_extract("metadata.text", "capture: (.*)\r\n", 1)).alias("capture"),
        "response", "request", "metadata",
        key(F.regexp_extract("refers_to", "^<urn:capture:(.*)>$", 1)).alias("refers_to"),
    )
