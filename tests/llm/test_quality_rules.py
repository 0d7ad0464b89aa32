"""Text statistics against a plain Python version; rules against labels they never saw."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tierline.llm.quality_rules import COUNTS, DecisionList, learn, measure


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(zip(words, words[1:], words[2:]))
    repeated = {
        j
        for i in range(len(words) - 2)
        if grams[tuple(words[i : i + 3])] > 1
        for j in (i, i + 1, i + 2)
    }
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_plain_version(spark):
    rng = random.Random(1)
    pool = ["a", "b", "É", "c#", "<d>", "日本", " ", "e"]
    texts = [None, "", " \n\t ", "one", "one two", "a a a", "a b c a b c", "x" * 60_000]
    texts += [
        "".join(rng.choice(pool[: rng.randrange(2, 9)]) + rng.choice(" \n\t\v  ") for _ in range(rng.randrange(80)))
        for _ in range(150)
    ]
    texts.append(" ".join(rng.choice("abcdefgh") * 2 for _ in range(5000)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in measure(df).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_rules_separate_held_out_rows(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(900):
        bad = rng.random() < 0.3
        n = rng.randrange(50, 900)
        noisy = bad and rng.random() < 0.5
        rows.append(
            (
                n,
                int(n * (9.5 if bad and not noisy else rng.uniform(4, 6))),
                int(n * 0.5) if noisy else rng.randrange(2),
                0,
                0,
                0 if bad else 1,
            )
        )
    ddl = ", ".join(f"{c} long" for c in COUNTS) + ", quality int"
    rules = learn(spark.createDataFrame(rows[:600], ddl))
    assert 1 <= len(rules.rules) <= 4
    wrong = (
        spark.createDataFrame(rows[600:], ddl)
        .where(rules.rejects() != (F.col("quality") == 0))
        .count()
    )
    assert wrong <= 6


def test_nothing_to_learn_from(spark):
    ddl = ", ".join(f"{c} long" for c in COUNTS) + ", quality int"
    for rows in ([], [(60, 300, 0, 0, 0, 1)] * 5, [(60, 300, 0, 0, 0, None)]):
        assert learn(spark.createDataFrame(rows, ddl)) == DecisionList()


def test_statistics_replace_clashing_columns(spark):
    df = spark.createDataFrame([("a b", 9, "t")], "text string, n_words int, tokens string")
    row = measure(df).first()
    assert (row.n_words, row.tokens) == (2, "t")
