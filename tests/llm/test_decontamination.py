"""Item search against plain edit distances, on passages edited for the test."""

from __future__ import annotations

import random

from tierline.llm.decontamination import best_match, find_items, normalise, short_items


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            above, row[j] = row[j], min(above + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_distance_matches_plain_version():
    rng = random.Random(3)
    for _ in range(300):
        item = "".join(rng.choice("abé") for _ in range(rng.randrange(1, 80)))
        text = "".join(rng.choice("abé") for _ in range(rng.randrange(0, 90)))
        assert best_match(item, text)[0] == plain_distance(item, text)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "q"]) + text[at + 1 :]
    return text


def test_finds_every_passage_within_budget(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(rng.randrange(6, 50))) for i in range(12)] + [(90, None), (91, " "), (None, prose(9))]
    docs = [(0, None), (1, ""), (2, prose(20_000)), (None, items[0][1])]
    for n in range(3, 80):
        key, item = items[rng.randrange(12)]
        passage = edited(rng, item, rng.randrange(0, 6)).replace(" ", "\n  ", 2).upper()
        docs.append((n, prose(rng.randrange(30)) + " " + passage + " " + prose(rng.randrange(30))))
    expected = {}
    for doc, text in docs:
        for key, item in items[:12]:
            if len(text or "") < 5000:
                distance = plain_distance(normalise(item), normalise(text))
                if distance <= len(normalise(item)) // 20:
                    expected[doc, key] = distance
    found = find_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        block_chars=900,
    ).collect()
    assert {(r.doc_id, r.item_id): r.distance for r in found} == expected
    assert len(expected) > 30


def test_short_items(spark):
    items = [(1, "twenty letters here."), (2, "a"), (3, None), (4, "nineteen characters")]
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = [(1, "so twenty lexters here. it is"), (2, "a nineteen characters"), (3, "twenty lexxers here.")]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id, r.distance) for r in found] == [(1, 1, 1)]
    assert sorted(r.item_id for r in short_items(items).collect()) == [2, 3, 4]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, none).collect() == []
    assert find_items(docs.limit(0), none).collect() == []
