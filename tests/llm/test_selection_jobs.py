"""Drawing by likeness, auditing filters and mixing sources against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations
from math import floor, log
from zlib import crc32

import pytest
from conftest import pairs
from pyspark.sql import functions as F

from hirelake.llm import filter_audit, importance_resampling, source_mix


@pytest.fixture(params=["odd_docs", "no_docs", "small_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


def _features(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _drawn(rows, items):
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(_features(text)[1])
    for text in items:
        t.update(_features(text)[1])
    n_s, n_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: floor(1000 * log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in s}
    out = []
    for i, text in rows:
        words, features = _features(text)
        weight = sum(gain[f] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        out.append([i, len(features), weight, score, None, len(words) >= 20])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


def test_drawing_like_a_benchmark(docs, spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = importance_resampling.draw_like(docs, items).collect()
    assert sorted(map(tuple, found), key=repr) == _drawn(pairs(docs), [r.text for r in items.collect()])


def test_long_texts_are_cut_between_words(monkeypatch):
    text = " ".join(f"w{i * 31 % 97}" for i in range(500)).encode()
    whole = sorted(b for _, found in importance_resampling.feature_buckets(text, 10_000) for b in found)
    monkeypatch.setattr(importance_resampling, "PIECE_BYTES", 7)
    assert sorted(b for _, found in importance_resampling.feature_buckets(text, 10_000) for b in found) == whole


def test_radix_ranks_follow_the_sorted_order(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "DIGIT_BITS", 3)
    rows = [(i, i * 7919 % 50, 2**40 - i * 104729 % 1000) for i in range(800)]
    df = spark.createDataFrame(rows, "i long, a long, b long").repartition(5)
    ranked = importance_resampling.radix_ranked(df, [F.col("a"), F.col("b")]).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 801))
    assert [(r.a, r.b) for r in ranked] == sorted((a, b) for _, a, b in rows)


def _audited(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * (first[text] < i)
        parts[part or ""].append((i, fails))
    out = []
    for part, docs in parts.items():
        found, shapley = [], Counter()
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = [any(f in order[: step - 1] for f in fails) for _, fails in docs]
                gone = [i for (i, fails), b in zip(docs, before, strict=True) if name in fails and not b]
                kept = len(docs) - sum(before) - len(gone)
                redundant = sum(b and name in fails for (_, fails), b in zip(docs, before, strict=True))
                alone = sum(fails == name for _, fails in docs)
                shapley[name] += len(gone)
                found.append((part, "".join(order), step, kept, len(gone), redundant, alone, sum(i in good for i in gone), sum(i in toxic for i in gone), name))
        out += [(*row[:-1], shapley[row[-1]]) for row in found]
    return sorted(out)


def test_every_order_of_filters(docs, spark, sf001):
    # Made up: labels of the odd texts; one lang is null.
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 7 > 0, F.col("lang"))).withColumn("doc_id", F.col("doc_id").cast("long"))
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    found = filter_audit.audit_orders(filter_audit.count_failures(docs, labels)).collect()
    assert sorted(map(tuple, found)) == _audited(rows, [tuple(r) for r in labels.collect()])


def _targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, excess = dict.fromkeys(names, 0.0), list(names), float(sum(sizes.values()))
    while excess > 1e-6:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += excess * weight[s] / total
        excess = sum(max(0, target[s] - 3 * sizes[s]) for s in open_)
        over = [s for s in open_ if target[s] >= 3 * sizes[s]]
        target.update({s: 3.0 * sizes[s] for s in over})
        open_ = [s for s in open_ if s not in over]
    return target


def test_mix_meets_its_targets(docs, spark):
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 9 > 0, F.concat(F.lit("ü"), (F.col("doc_id") % 9 % 5).cast("string"))))
    texts = {(r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))): r.source for r in docs.collect()}
    found = source_mix.mix_sources(docs).collect()
    assert sorted((r.doc_id, r["size"]) for r in found) == sorted((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect())
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in found:
        source = texts[r.doc_id, r["size"]]
        sizes[source] += r["size"]
        taken[source] += r.taken
        largest[source] = max(largest[source], r["size"])
        assert r.taken == 0 or (r.taken % r["size"] == 0 and r.taken <= 3 * r["size"])
    targets = _targets(sizes)
    for r in found:
        source = texts[r.doc_id, r["size"]]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        # Two made-up rows are equal, so the choice may be twice as coarse.
        assert abs(taken[source] - targets[source]) <= largest[source] + 1
    assert sorted(map(tuple, source_mix.mix_sources(docs.repartition(7)).collect()), key=repr) == sorted(map(tuple, found), key=repr)
