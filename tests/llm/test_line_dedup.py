"""Line dedup against a plain Python version on small tables."""

from __future__ import annotations

import random
from collections import defaultdict

from tierline.llm.line_dedup import drop_repeated_lines

WS = " \t\n\v\f\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WS))


def expected(rows, min_docs=5, min_chars=40):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [
            x
            for x in lines
            if len(k := key_of(x)) < min_chars or len(holders[k]) < min_docs or doc == max(holders[k])
        ]
        out[doc] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return out


def run(spark, rows, extra=""):
    df = spark.createDataFrame(rows, "doc_id long, text string" + extra)
    return drop_repeated_lines(df)


def test_matches_plain_version(spark):
    rng = random.Random(4)
    shared = ["É" * 20 + f" Shared LINE number {i} " + "x" * 20 for i in range(6)]
    shared += ["short line", "", "y" * 39, "y" * 40]
    rows = []
    for doc in range(60):
        lines = [rng.choice(shared) for _ in range(rng.randrange(8))] + [f"own {doc} " + "z" * 50]
        lines = [rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.3 and x.isascii() else x) for x in lines]
        rng.shuffle(lines)
        rows.append((doc, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "w" * 50_000 + "\n" + shared[0] * 1)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in run(spark, rows).collect()}
    assert got == expected(rows)


def test_clashing_columns_nulls_and_repeated_rows(spark):
    line = "the same long line of text in every document here"
    rows = [(i, line, "q", 7) for i in (1, 1, 2, 3, 4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, a string, n_lines int")
    got = sorted(
        (r.doc_id or -1, r.text, r.a, r.n_lines) for r in drop_repeated_lines(df).collect()
    )
    assert got == [(-1, "", "q", 1), (1, "", "q", 1), (1, "", "q", 1), (2, "", "q", 1), (3, "", "q", 1), (4, line, "q", 1)]


def test_repeated_rows_are_one_document(spark):
    line = "the same long line of text in every document here"
    rows = [(1, line)] * 4 + [(2, line)]
    assert [r.text for r in run(spark, rows).collect()] == [line] * 5


def test_empty_table(spark):
    assert run(spark, []).collect() == []
