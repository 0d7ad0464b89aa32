"""Toxicity scores on documents the model never saw; their insults are made up for the test."""

from __future__ import annotations

import random

import pytest

from tierline.llm.toxicity import FINDINGS, ClauseReader, score, train

INSULTS = ["blorgface", "snarkwit", "grumbo"]


@pytest.mark.parametrize(
    "text, finding",
    [
        ("you are a grumbo.", "aimed insult"),
        ("what a grumbo", "insult"),
        ("You are not a GRUMBO!", "negated"),
        ("she wrote that he is a grumbo", "reported"),
        ("I will kill you", "threat"),
        ("you, i kill", "aimed threat"),
        ("she wrote this. what a grumbo", "insult"),
        ("agrumbo grumbos", None),
    ],
)
def test_clauses(text, finding):
    found = ClauseReader({"grumbo$": 1.0}).findings(text)
    assert [n for n, x in zip(FINDINGS, found) if x] == ([finding] if finding else [])


def rows_of(rng, n):
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(rng.randrange(1, 4)):
                bad = rng.choice(INSULTS)
                text.insert(rng.randrange(len(text)), bad + rng.choice(["", "en", "ist"]))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_documents(spark):
    rows = rows_of(random.Random(12), 900)
    ddl = "doc_id long, text string, toxic int"
    model = train(spark.createDataFrame(rows[:600] + [(None, None, 1), (1, "x", None)], ddl))
    odd = [(5000, None, 0), (5001, "", 0), (None, "lorem " * 50_000, 0)]
    docs = spark.createDataFrame(rows[600:] + odd, ddl + "").withColumnRenamed("toxic", "score")
    got = score(docs, model).collect()
    truth = {i: t for i, _, t in rows[600:]}
    assert len(got) == 303 and all(0 <= r.score <= 1 for r in got)
    wrong = [r for r in got if (r.score >= 0.3) != bool(truth.get(r.doc_id, 0))]
    assert len(wrong) <= 3


def test_without_labels(spark):
    ddl = "doc_id long, text string, toxic int"
    model = train(spark.createDataFrame([], ddl))
    got = score(spark.createDataFrame([(1, "hello", 0)], ddl), model).first()
    assert got.score < 0.3
