"""Small tables for the corpus jobs."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

DOC = "doc_id long, text string, lang string, token_ids string, id string"


def odd_texts() -> list[tuple[int, str | None]]:
    """Made up: nulls, blanks, control characters, very long runs and texts, and copies."""
    words = [f"wort{i * 7919 % 1009}" for i in range(6000)]
    passage = " ".join(words[100:180])
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "a b c d"), (6, "x" * 5000), (7, " " * 4000 + "end"), (8, " ".join(words)),
        (9, " ".join(words[:3000]) + "\n" + " ".join(words[3001:])), (10, "Début — ñandú é́ Ǆ 日本語 \x00 \x1c ½ <|endoftext|> it's"),
        (11, passage), (12, "before it " + passage + " after it"), (13, passage.replace(" ", "  ").upper()), (14, "it's \n\n  we'll 123 \r\n x"),
        (15, "ab" * 3000), (16, "ab" * 3000), (17, "ONE"), (18, "one "), (19, passage[3:] + " tail"), (4, "one"), (20, "é" * 300), (21, "é" * 300),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """``odd_texts`` with columns whose names the jobs also use inside."""
    return spark.createDataFrame([(i, t, "xx", "clash", "clash") for i, t in odd_texts()], DOC)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


@pytest.fixture(scope="session")
def small_docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def pairs(df) -> list[tuple[int, str | None]]:
    return [tuple(r) for r in df.select("doc_id", "text").collect()]
