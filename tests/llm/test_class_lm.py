"""Class model: exact word counts, a proper distribution, and better held-out scores than single words."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tierline.llm.class_lm import exchange, score, tokens, train

DDL = "doc_id long, text string"


def language(rng, letters, n=400):
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 6))) for _ in range(n)]


def sample(n, seed):
    rng = random.Random(seed)
    made = random.Random(0)
    pools = [language(made, "abcde"), language(made, "vwxyz")]
    return [
        (i, " ".join(rng.choice(pools[i % 2][: rng.randrange(1, 400)]) for _ in range(rng.randrange(2, 60))).title())
        for i in range(n)
    ]


def test_scores_of_unseen_texts(spark):
    learn, unseen = sample(500, 1), sample(100, 2)
    unseen += [(900, None), (901, ""), (902, "never seen É words"), (None, "ab " * 40_000)]
    model = train(spark.createDataFrame(learn, DDL), known=60, clustered=40, endings=10, classes=8)
    counts = Counter(w for _, t in learn for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.total, model.distinct) == (total, distinct)
    got = {r.doc_id: r for r in score(spark.createDataFrame(unseen, DDL), model).collect()}
    assert len(got) == len(unseen)
    for key, text in unseen:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (got[key].n_tokens, got[key].n_known) == (len(words), sum(w in counts for w in words))
        assert got[key].base_score == pytest.approx(base)
    plain = [k for k, _ in unseen[:100]]
    assert sum(got[k].score for k in plain) > sum(got[k].base_score for k in plain)


def test_probabilities_of_a_next_word_sum_to_one(spark):
    learn = sample(60, 3)
    model = train(spark.createDataFrame(learn, DDL), known=30, clustered=15, endings=4, classes=5)
    words = {w.decode() for _, t in learn for w in tokens(t)} - {""}
    first = {w: i for i, w in enumerate(sorted(words))}
    # One unseen word for each ending, and one for all other endings.
    unseen = ["\x01\x01" + e.decode() for e in model.vocabulary.endings] + ["\x01\x01\x01"]
    texts = [(i, w) for i, w in enumerate([*first, *unseen])]
    scores = score(spark.createDataFrame(texts, DDL), model).collect()
    owner = {bytes(r.word).decode(): r["class"] for r in model.counts.collect()}
    total = 10 ** model.follows[0, 0]  # an empty text
    for r, (_, w) in zip(sorted(scores, key=lambda r: r.doc_id), texts):
        group = owner[w] if w in owner else model.owner[model.vocabulary.lookup().numbers(w)[0]]
        total += 10 ** (r.score - model.follows[group, 0])
    assert total == pytest.approx(1.0, abs=1e-6)


@pytest.mark.parametrize("known", [8, 500])
def test_infrequent_words_get_classes_by_their_neighbours(spark, known):
    rng = random.Random(5)
    frames = [("the", "is"), ("to", "it")]
    # Made-up words of two kinds, which share their last letters; one of each kind is frequent.
    learn = [
        (i, " ".join(f"{a} {'nv'[kind]}{rng.choice((0, rng.randrange(60)))}xx {b}" for kind in rng.choices((0, 1), k=8) for a, b in [frames[kind]]))
        for i in range(80)
    ]
    model = train(spark.createDataFrame(learn, DDL), known=known, clustered=6, endings=5, classes=7)
    kinds = [{r["class"] for r in model.counts.collect() if r.word[:1] == k and r.word[-2:] == b"xx"} for k in (b"n", b"v")]
    assert kinds[0].isdisjoint(kinds[1])
    texts = ["the n1xx is", "to v1xx it", "the v1xx is", "to n1xx it"]
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(list(enumerate(texts)), DDL), model).collect()}
    assert got[0] + got[1] > got[2] + got[3] + 1


def test_exchange_finds_separate_groups():
    rng = np.random.default_rng(0)
    bigrams = np.zeros((21, 21))
    bigrams[1:11, 11:] = rng.integers(50, 90, (10, 10))
    bigrams[11:, 1:11] = rng.integers(50, 90, (10, 10))
    owner = exchange(bigrams, 3)
    assert len(set(owner[1:11])) == len(set(owner[11:])) == 1 and owner[1] != owner[11]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DDL)
    row = score(spark.createDataFrame([(1, "a b")], DDL), train(none)).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score <= 0
    assert score(none, train(none)).collect() == []
