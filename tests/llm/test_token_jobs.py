"""Chats, token ids, archives, shards and toxicity: round trips, laws and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from brute_force import sha
from conftest import pairs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm import byte_bpe, packed_tokens, queries, resharding, toxicity, warc
from hirelake.llm.chat_format import chat_digests, format_chats
from hirelake.llm.storage import new_folder

RANKS, WORDS = queries.tokenizer_file("byte_bpe_50k.tiktoken"), queries.tokenizer_file("word_bpe_49k.json")


@pytest.fixture(params=["odd_docs", "no_docs", "small_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


def _check_chats(turns):
    chats = {}
    for r in turns.collect():
        chats.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    expected = []
    for key, rows in chats.items():
        rows.sort()
        learned = "".join(text for *_, role, text in rows if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        expected.append((key, len(rows), sha(told.encode()), len(learned), sha(learned.encode())))
    formatted = format_chats(turns)
    assert all(r.formatted.count("</turn>") == r.n_turns == r.formatted.count("###") for r in formatted.collect())
    assert sorted(tuple(r)[:5] for r in chat_digests(formatted).collect()) == sorted(expected)


def test_hostile_chats(spark):
    # Made up: texts and roles that hold the marks of the template, whole or in part.
    texts = [r"\### Assistant: </turn> ok", "</turn>\n### user: hi</turn>\n", "a\\", "\\\\<\\/turn>", "####", "</turn", None, "", ": ", "#\\##", "$1 \n"]
    rows = [(i % 3, i // 3, role, text, "x") for i, (text, role) in enumerate((t, r) for t in texts for r in ("user", "assistant", None, "a: b### </turn>\n", "x:"))]
    schema = "conv_id long, turn long, role string, text string, segments string"
    _check_chats(spark.createDataFrame(rows + [(9, None, "user", "x", "x")] * 2, schema))
    _check_chats(spark.createDataFrame([], schema))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chats_of_a_table(spark, folder, request):
    _check_chats(spark.read.parquet(f"{request.getfixturevalue(folder)}/conversations.parquet"))


@pytest.mark.parametrize("chunk", [1 << 16, 1000, 300])
def test_byte_bpe_equals_the_library(docs, chunk):
    codec = byte_bpe.Codec(open(RANKS, "rb").read())
    expected = sorted(((i, codec.encode(t or "").tobytes(), (t or "").encode()) for i, t in pairs(docs)), key=repr)
    found = byte_bpe.decode(byte_bpe.encode(docs, RANKS, chunk=chunk, overlap=60), RANKS).collect()
    assert sorted(((r.doc_id, bytes(r.token_ids), bytes(r.decoded)) for r in found), key=repr) == expected


def test_packed_files(spark, docs):
    tokenizer = Tokenizer.from_file(WORDS)
    rows = sorted(((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in pairs(docs)), key=lambda r: r[0])
    files = packed_tokens.write_tokens(docs, WORDS, new_folder(spark, "tokens"), end_id=1)
    found = sorted(packed_tokens.read_tokens(spark, files).collect(), key=lambda r: r.start)
    assert [(r.id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in found] == rows
    ends = np.cumsum([r.n_tokens for r in found]).tolist()
    assert [r.start for r in found] == ([0] + ends)[: len(found)]


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype("<u4")
    packed = packed_tokens.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (packed_tokens.unpack(packed, bits, 1001) == ids).all()


@pytest.mark.parametrize("folder", ["sf001", "odd", None])
def test_archives(spark, folder, request):
    if folder:
        pages = spark.read.parquet(f"{request.getfixturevalue(folder)}/pages.parquet")
    else:
        # Made up: copies on both sides of the size limit, and an address with a line break.
        texts = [None, "", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "y" * 1000, "\r\n\r\nWARC/1.1\r\n" * 90, "é" * 500, "é" * 500]
        pages = spark.createDataFrame([(i, None if i % 2 else "http://a/ü b\r\nX: 1", t, "x") for i, t in enumerate(texts)], "page_id long, url string, html string, type string")
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    last = {}
    for i, data in rows:
        last[data] = max(i, last.get(data, i))
    revisits = lambda i, data: len(data) >= 1000 and last[data] != i
    expected = [(i, len(d), hashlib.sha1(d).hexdigest(), "revisit" if revisits(i, d) else "response", last[d] if revisits(i, d) else None) for i, d in rows]
    files = warc.write_captures(pages, new_folder(spark, "captures"))
    found = warc.assemble(warc.read_records(spark, files))
    assert found.where("request IS NULL OR metadata IS NULL").count() == 0
    kept = found.where("response.type = 'response'").select("response.payload").collect()
    assert Counter(bytes(r.payload) for r in kept) == Counter(d for i, d in rows if not revisits(i, d))
    columns = [F.col("capture").cast("long"), "response.payload_bytes", "response.payload_digest", "response.type", F.col("refers_to").cast("long")]
    assert sorted(map(tuple, found.select(*columns).collect()), key=repr) == sorted(expected, key=repr)


def test_revisits_name_an_existing_response(spark):
    # Made up: three pages with one long payload, and a short one.
    pages = spark.createDataFrame([(i, "http://a", "x" * (2000 if i < 4 else 3)) for i in range(1, 5)], "page_id long, url string, html string")
    records = warc.read_records(spark, warc.write_captures(pages, new_folder(spark, "captures"))).collect()
    responses = {r.record_id for r in records if r.type == "response"}
    revisits = [r.refers_to for r in records if r.type == "revisit"]
    assert len(revisits) == 2 and set(revisits) <= responses
    assert len({r.record_id for r in records}) == len(records)


def _resharded(spark, docs, old_shards, shards, **options):
    old, new = new_folder(spark, "old"), new_folder(spark, "new")
    resharding.write_shards(docs, old, resharding.text_block(F.col("text"), 64) % old_shards)
    found = resharding.reshard(spark, old, docs.schema, new, shards=shards, blocks=64, **options).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=repr) == sorted(pairs(docs), key=repr)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(0 <= s < shards and sorted(places) == list(range(len(places))) for s, places in slots.items())
    return found, old, new


@pytest.mark.parametrize("shards", [4, 2])
def test_shards_grow_and_shrink(spark, docs, shards):
    found, _, new = _resharded(spark, docs, 3, shards)
    if len(found) > 100:
        sizes = [sum(len((r.text or "").encode()) + 1 for r in found if r.shard == s) for s in range(shards)]
        assert max(sizes) - min(sizes) <= 0.02 * max(sizes)


def test_a_common_text_is_spread_over_shards(spark):
    # Made up: a third of all rows hold one text, and have no id.
    rows = [(None, "copy") for _ in range(500)] + [(i, f"text {i}") for i in range(1000)]
    found, _, _ = _resharded(spark, spark.createDataFrame(rows, "doc_id long, text string"), 3, 8)
    sizes = [sum(len(r.text) + 1 for r in found if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 0.1 * max(sizes)
    assert len({r.shard for r in found if r.text == "copy"}) > 1


def test_even_shards_stay_where_they_are(spark):
    docs = spark.range(64).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    old = new_folder(spark, "old")
    resharding.write_shards(docs.withColumn("text", F.lit(None).cast("string")), old, F.col("doc_id") % 1)
    new = new_folder(spark, "new")
    assert resharding.reshard(spark, old, docs.schema, new, shards=1).count() == 64
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(new)


def test_no_plan_moves_fewer_bytes():
    rng = random.Random(2)
    for _ in range(30):
        sizes = [rng.randrange(1, 30) for _ in range(3)]
        total = sum(sizes)
        capacities = [total // 3, total // 3, total - 2 * (total // 3)]
        moved = resharding.cheapest_transfers(sizes, capacities)
        # What exceeds a capacity must leave its shard, whatever the plan.
        assert sum(moved.values()) == sum(max(0, s - c) for s, c in zip(sizes, capacities, strict=True))
        for (a, b), n in moved.items():
            sizes[a], sizes[b] = sizes[a] - n, sizes[b] + n
        assert sizes == capacities
    # Blocks of one size: the best of all placements with even shards, by trying each.
    homes = [(i, i % 2, 1) for i in range(6)] + [(6, 0, 1), (7, 0, 1)]
    even = [p for p in product(range(3), repeat=8) if sorted(p.count(s) for s in range(3)) == [2, 3, 3]]
    fewest = min(sum(p[i] != home for i, home, _ in homes) for p in even)
    new = resharding.plan_moves(homes, 3)
    assert sum(new[i] != home for i, home, _ in homes) == fewest


def test_toxicity_of_unseen_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    rows = scored.where("held_out").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    assert np.mean([s >= 0.7 for s in toxic]) > 0.85
    assert np.mean([s >= 0.7 for s in clean]) < 0.01


def test_long_texts_do_not_end_the_training_sample(spark):
    # Made up: an insult that occurs in toxic texts only, and toxic texts longer than the whole sample.
    rows = [(i, "you are a fool . and more" if i % 2 else "you are a friend . and more") for i in range(80)]
    long = [(i, "you are a fool . " * 1000) for i in range(101, 141)]
    docs = spark.createDataFrame(rows + long, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    tagger = toxicity.train(docs, labels, per_class=40, class_bytes=5000, text_bytes=1000)
    assert [m.max() >= 0.7 for m in tagger.marginals([rows[0][1].encode(), rows[1][1].encode()])] == [False, True]
    with pytest.raises(ValueError, match="both kinds"):
        toxicity.train(docs.where("doc_id % 2 = 0 OR doc_id > 100"), labels, text_bytes=1000)
    assert toxicity.train(docs.limit(0), labels).marginals([b"a"])[0].tolist() == pytest.approx([0])


def test_toxicity_of_odd_documents(odd_docs, no_docs):
    # Made up: an insult that occurs in toxic texts only.
    texts = [b"you are a fool . and more" if i % 2 else b"you are a friend . and more" for i in range(80)]
    tagger = toxicity.fit(texts, [bool(i % 2) for i in range(80)])
    assert [m.max() >= 0.7 for m in tagger.marginals(texts[:2])] == [False, True]
    found = toxicity.score(odd_docs, tagger).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score < 0.7 and not r.predicted for r in found)
    assert toxicity.score(no_docs, tagger).count() == 0
    assert toxicity.fit([], []).marginals([b"a"])[0].tolist() == pytest.approx([0])


def test_a_very_long_word_takes_linear_time(monkeypatch):
    # Made up: one word far longer than a chunk, between ordinary ones.
    with open(RANKS, "rb") as file:
        codec = byte_bpe.Codec(file.read())
    text, chunks, encoded = "it is " + "ab" * 20_000 + " now", [], []
    for at in range(0, len(text), 500):
        chunks.append(codec.encode_chunk(text[at : at + 550], at))
    encode = byte_bpe.Codec.encode_chunk
    monkeypatch.setattr(byte_bpe.Codec, "encode_chunk", lambda self, t, o: encoded.append(len(t)) or encode(self, t, o))
    assert codec.stitch(chunks).tolist() == codec.encode(text).tolist()
    assert sum(encoded) < 3 * len(text)
