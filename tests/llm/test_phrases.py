"""Phrase mining against a plain Python version on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tierline.llm import phrases
from tierline.llm.phrases import Rule, collocations


def fold(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, rule: Rule):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", fold(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, rule.max_words + 1):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i : i + n])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= rule.min_count and len(p) > 1}
        kept = []
        for p, a in frequent.items():
            cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            inside = any(
                len(q) > len(p) and 100 * b >= rule.absorbed * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in frequent.items()
            )
            if not inside:
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(kept)[: rule.top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def sample(seed: int, size: int):
    rng = random.Random(seed)
    words = ["New", "york", "YORK", "été", "a", "b", "c", "x-y", " ", "of", "the"]
    rows = []
    for _ in range(size):
        text = "".join(
            rng.choice(["new york city", "as well as", rng.choice(words)]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","])
            for _ in range(rng.randrange(40))
        )
        rows.append((text, rng.choice(["en", "fr", None, ""])))
    return rows + [(None, "en"), ("", None), (" \t.", "de"), ("one", "de")]


@pytest.mark.parametrize("rule", [Rule(5, 4, 80, 2000), Rule(3, 3, 60, 7), Rule(2, 2, 80, 50), Rule(4, 5, 90, 100)])
def test_matches_plain_version(spark, rule):
    rows = sample(rule.min_count, 120)
    df = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert sorted(tuple(r) for r in collocations(df, rule).collect()) == expected(rows, rule)


def test_equal_fingerprints_are_told_apart(spark, monkeypatch):
    """With fingerprints of three bits nearly all phrases collide, and counts stay exact."""
    import numpy as np

    rows = sample(9, 60)
    words = phrases._Words(*next(phrases._blocks(*map(_array, zip(*[(t, lang or "und") for t, lang in rows])))))
    everything = type("All", (), {"has": lambda self, x: np.ones(len(x), bool)})()
    whole = words.phrases
    monkeypatch.setattr(words, "phrases", lambda n: (whole(n)[0] & np.uint64(7), whole(n)[1]))
    got = Counter()
    for lang, size, text, count in phrases._texts(words, everything, 3):
        for key in zip(lang.to_pylist(), size.to_pylist(), text.to_pylist(), count.to_pylist()):
            got[key[:3]] += key[3]
    truth = Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", fold(text or "")):
            found = re.findall("[^ \t]+", piece)
            truth[lang or "und", 0, None] += len(found)
            for n in (1, 2, 3):
                for i in range(len(found) - n + 1):
                    truth[lang or "und", n, " ".join(found[i : i + n])] += 1
    assert +got == +truth


def _array(values):
    import pyarrow as pa

    return pa.array(values, pa.string())


def test_long_texts_are_divided_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 20)
    texts = ["alpha beta gamma. delta epsilon zeta eta theta iota kappa, lambda mu nu", "x" * 50, "a b.\n" * 9]
    blocks = list(phrases._blocks(_array(texts), _array(["en"] * 3)))
    assert len(blocks) > 3
    pieces = [p.strip() for data, _, _ in blocks for p in re.split(b"[.,\n]", data) if p.strip()]
    assert pieces == [p.strip() for t in texts for p in re.split(b"[.,\n]", t.encode()) if p.strip()]


def test_empty_table_and_other_columns(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations(empty).collect() == []
    rows = [("red wine", "en", 1, 2)] * 3
    df = spark.createDataFrame(rows, "text string, lang string, n int, phrase int")
    assert [tuple(r) for r in collocations(df, Rule(min_count=3)).collect()] == [("en", 1, "red wine", 3, 3, 3, 6, 1_000_000)]
