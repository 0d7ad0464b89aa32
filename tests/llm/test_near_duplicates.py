"""Groups against comparing every pair of full shingle sets."""

from __future__ import annotations

import random

import pytest

from tierline.llm.near_duplicates import Sketch, connected, group_documents


def plain_set(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def plain_groups(rows, size, percent):
    sets = {k: plain_set(t, size) for k, t in rows}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def edited_copies(rng, copies, words):
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randrange(0, words // 8)):
            text[rng.randrange(words)] = f"e{rng.randrange(10**6)}"
        yield " ".join(text).replace("w", "W", rng.randrange(3))


@pytest.mark.parametrize("size, percent, block", [(3, 85, 2000), (5, 80, 15)])
def test_matches_all_pairs(spark, size, percent, block):
    rng = random.Random(size)
    texts = [None, "", "\n \t", "a b", "A\nb", "a b c", "word", "x " * 30_000]
    for copies in (60, 2, 3, 5, 1, 1, 8, 40):
        texts += edited_copies(rng, copies, rng.randrange(40, 300))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as mark", "2 as bucket")
    got = group_documents(docs, Sketch(size, percent), block_members=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_nulls_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, "A b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in group_documents(docs).collect())
    assert got == [(0, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]
    assert group_documents(docs.limit(0)).collect() == []


def test_components_of_chains(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    rng.shuffle(links)
    got = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long").where("a != b")).collect()))
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}
