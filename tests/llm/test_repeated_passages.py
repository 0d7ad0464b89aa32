"""Removal of repeated passages against a plain Python version on small tables."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tierline.llm import repeated_passages
from tierline.llm.repeated_passages import common_prefixes, drop_repeated_passages, suffix_order


def expected(rows, length=50):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1) if doc is not None else ():
            part = data[i : i + length]
            first[part] = min(first.get(part, doc), doc)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1) if doc is not None else ():
            if first[data[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, kept, len(data), sum(gone), spans))
    return sorted(out, key=repr)


def run(spark, rows, length=50):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return sorted(((r[0], bytes(r[1]), *r[2:]) for r in drop_repeated_passages(df, length).collect()), key=repr)


def sample(rng, documents):
    shared = ["".join(rng.choices("abcdé .", k=n)) for n in (30, 45, 49, 50, 51, 80, 200, 700)]
    return [
        (doc, "".join(rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choices("xyz ab", k=rng.randrange(60))) for _ in range(rng.randrange(8))))
        for doc in documents
    ]


@pytest.mark.parametrize("hot", [10_000, 12])
def test_matches_plain_version(spark, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_DOCUMENTS", hot)
    monkeypatch.setattr(repeated_passages, "BLOCK", 3000)
    monkeypatch.setattr(repeated_passages, "SORTED_ROWS", 20)
    rng = random.Random(hot)
    rows = sample(rng, range(150))
    rows += [(200 + i, rows[i][1]) for i in range(40)]  # exact copies
    rows += [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1]), (300, None), (301, ""), (302, "a" * 5000), (303, "a" * 49), (304, "a" * 70)]
    assert run(spark, rows) == expected(rows)


def test_other_length(spark):
    rows = sample(random.Random(3), range(40))
    assert run(spark, rows, 32) == expected(rows, 32)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_prefixes_of_neighbours():
    rng = random.Random(5)
    data = "".join(rng.choice(["ab", "abc", "b", "abcabcabcabcabcabcabcabcabcabc"]) for _ in range(200)).encode()
    raw = np.frombuffer(data, np.uint8)
    for length in (2, 9, 20, 33):
        order = suffix_order(raw, length)
        parts = [data[i : i + length] for i in order]
        assert parts == sorted(parts)
        whole = [a != b or len(a) < length for a, b in zip(parts[1:], parts)]
        assert common_prefixes(raw, order, length).tolist() == [True, *whole]


def test_fragments_take_little_memory():
    """However many texts a task has at once, only a small part of them is spread out into numbers."""
    rng = random.Random(1)
    texts = pa.array(["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(3000)])
    next(repeated_passages._fragments(texts, 50)).digests(50)  # tables of powers stay for all later texts
    tracemalloc.start()
    for found in repeated_passages._fragments(texts, 50):
        found.digests(50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20
