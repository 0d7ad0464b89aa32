"""Ranked search against a plain Python version on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tierline.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, top=10):
    held = [(d, Counter(terms(t))) for d, t in docs]
    total = sum(1 for _, c in held if c)
    length = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        found = []
        for doc, count in held:
            if doc is None:
                continue
            m = 25 + (75 * sum(count.values()) * total) // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m))
                for t in terms(text)
                if t in count
            )
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def run(spark, docs, items, top=10, parts=3):
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(parts)
    found = ranked_search.search(documents, spark.createDataFrame(items, "item_id long, text string"), top)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("top", [10, 3])
def test_matches_plain_version(spark, monkeypatch, top):
    monkeypatch.setattr(ranked_search, "RANGE", 8)
    rng = random.Random(top)
    words = ["the", "The", "of", "été", "x9", "a_b"] + [f"w{i}" for i in range(60)]
    weights = [40, 10, 20, 5, 3, 3] + [60 / (i + 1) for i in range(60)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(400)]
    docs = list(enumerate(texts)) + [(1000 + i, texts[i]) for i in range(30)] + [(None, texts[0]), (2000, None), (2001, "--")]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(12)] + [(50, None), (51, "?"), (52, "unknownword")]
    assert run(spark, docs, items, top) == expected(docs, items, top)


def test_blocks_of_search_texts(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TEXTS", 2)
    docs = [(i, f"red blue {'green ' * i}") for i in range(5)] + [(9, "none of these")] * 4
    items = [(1, "green"), (2, "red green green"), (3, "these"), (4, "blue"), (4, "blue")]
    assert run(spark, docs, items) == expected(docs, items)


def test_empty_tables(spark):
    assert run(spark, [], [(1, "word")]) == []
    assert run(spark, [(1, "word")], []) == []
