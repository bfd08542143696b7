"""Copies, near copies, repeated passages and benchmark items against plain versions."""

from __future__ import annotations

import random
import re

import brute_force
import pytest
from brute_force import sha
from conftest import pairs
from pyspark.sql import functions as F

from hirelake.llm import decontamination, exact_dedup, near_dedup, repeated_passages
from hirelake.llm.components import connected_components
from hirelake.llm.run_index import RunIndex
from hirelake.llm.word_automaton import WordAutomaton


@pytest.fixture(params=["odd_docs", "no_docs", "small_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def copied_docs(spark):
    """Made up: a text, its edits one to five words apart, and texts that share one passage."""
    rng = random.Random(7)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = []
    for _ in range(120):
        edited = list(base)
        for _ in range(rng.randrange(6)):
            edited[rng.randrange(150)] = f"e{rng.randrange(10**6)}"
        texts.append(" ".join(edited))
    passage = " ".join(base[:50])
    texts += [" ".join(f"v{rng.randrange(10**6)}" for _ in range(30)) + " " + passage[rng.randrange(40) :] for _ in range(60)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_exact_copies(docs):
    groups = {}
    for i, text in pairs(docs):
        key = sha(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode())
        groups.setdefault(key, []).append(i)
    expected = sorted((i, min(ids), len(ids), i == min(ids), key) for key, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.find_copies(docs).collect())) == expected
    assert sorted(map(tuple, exact_dedup.find_copies(docs, support=0.5).collect())) == expected


def _check_near(docs, **options):
    found = near_dedup.find_near_copies(docs, **options).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == brute_force.near(pairs(docs), options.get("percent", 85))


def test_near_copies(docs):
    _check_near(docs)


@pytest.mark.parametrize("options", [{}, {"percent": 80}, {"block_rows": 10}, {"block_bytes": 5000}])
def test_near_copies_of_one_text(copied_docs, options):
    _check_near(copied_docs, **options)


def test_near_copies_without_an_id(copied_docs):
    _check_near(copied_docs.unionByName(copied_docs.where("doc_id % 3 = 0").selectExpr("cast(null AS long) AS doc_id", "text")))


def _check_repeats(docs, **options):
    left = repeated_passages.remove_repeats(docs, **options)
    removed = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    rows = left.select("doc_id", "n_bytes", removed, F.size("removed"), F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, rows), key=repr) == brute_force.repeated(pairs(docs))


def test_repeated_passages(docs):
    _check_repeats(docs)


@pytest.mark.parametrize("options", [{}, {"most_segments": 3}, {"index_bytes": 1000}])
def test_repeated_passages_of_edited_copies(copied_docs, options):
    _check_repeats(copied_docs, **options)


def test_repeated_passages_of_equal_rows(copied_docs):
    # Made up: many equal rows, without ids, of which other texts are variants.
    rows = copied_docs.where("doc_id < 3").selectExpr("cast(null AS long) AS doc_id", "text", "explode(sequence(1, 300)) AS copy")
    _check_repeats(copied_docs.unionByName(rows.drop("copy")))


def test_run_index_finds_every_repeat():
    rng = random.Random(3)
    parts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    marked = {(i, k) for i, a, b in zip(*RunIndex(parts).repeats(9), strict=True) for k in range(a, b)}
    places = {}
    for i, p in enumerate(parts):
        for k in range(len(p) - 8):
            places.setdefault(p[k : k + 9], []).append((i, k))
    assert marked == {(i, k + n) for v in places.values() if len(v) > 1 for i, k in v for n in range(9)}


def test_benchmark_items(docs, spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select(F.col("item_id").cast("string").alias("item_id"), "text")
    # Made up: items without words, repeated, short, and one that is part of another.
    extra = [("x", None), ("y", "--"), ("z", "One"), ("z", "One"), ("s", "wort0 wort856 wort703"), ("l", " ".join(f"wort{i * 7919 % 1009}" for i in range(90, 130)))]
    items = items.unionByName(spark.createDataFrame(extra, "item_id string, text string"))
    expected = brute_force.benchmark(pairs(docs), [tuple(r) for r in items.collect()])
    for size in (1 << 20, 4000):
        found = decontamination.find_benchmark_text(docs, items, index_bytes=size)
        rows = found.select("doc_id", "n_words", "n_hit", "items").collect()
        assert sorted(map(tuple, rows), key=repr) == expected
        assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in found.collect())


def test_only_occurring_items_are_indexed(spark, monkeypatch):
    """A large benchmark of which little occurs takes one automaton (all texts are made up)."""
    text = lambda i: " ".join(f"item{i}word{j}" for j in range(20))
    items = spark.createDataFrame([(str(i), text(i)) for i in range(300)], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"Before {text(7).upper()} after"), (2, "nothing here"), (3, None)], "doc_id long, text string")
    indexed = []

    def automaton(named, window):
        indexed.append(list(named))
        return WordAutomaton(indexed[-1], window)

    monkeypatch.setattr(decontamination, "WordAutomaton", automaton)
    found = decontamination.find_benchmark_text(docs, items, index_bytes=2000).select("doc_id", "n_hit", "items")
    assert sorted(map(tuple, found.collect())) == [(1, 20, ["7"]), (2, 0, []), (3, 0, [])]
    assert [[name for name, _ in names] for names in indexed] == [["7"]]


def test_benchmark_spans_cut_the_item():
    words = [b"a", b"b", b"c"]
    assert WordAutomaton([("i", words)], 13).find([b"x", *words, b"a", b"b"]) == ([(1, 4)], {"i"})
    assert decontamination.without_spans(b"x a b c y", [{"start": 2, "end": 7}]) == b"x  y"


def test_automaton_with_repetitive_items():
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(1, 12)))) for i in range(30)]
    docs = [(i, " ".join(rng.choice("abc") for _ in range(40))) for i in range(50)]
    automaton = WordAutomaton([(str(i), t.encode().split()) for i, t in items], 4)
    found = []
    for i, text in docs:
        spans, names = automaton.find(text.encode().split())
        found.append((i, 40, sum(b - a for a, b in spans), sorted(names)))
    assert sorted(found, key=repr) == brute_force.benchmark(docs, items, 4)


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 480)] + [(5, 5)]
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a != b:
            root[max(top(a), top(b))] = min(top(a), top(b))
    found = connected_components(spark.createDataFrame(edges, "u long, v long"))
    assert sorted(map(tuple, found.collect())) == sorted((x, top(x)) for x in root)
