"""Sampled segmentations against listing all of them, with the tokenizer that TOKENIZER_DIR names."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from tierline.llm.jobs import sampled_segmentations, subword_model
from tierline.llm.subword_sampling import Pieces, decode_texts, sample_segmentations, sample_texts


@pytest.fixture(scope="module")
def model():
    return subword_model()


def every_way(pieces, text):
    """(ids, log probability) of all segmentations."""
    names = {name.decode(): i for i, name in pieces.names.items() if i not in pieces.bytes.values()}
    weights = dict(zip(pieces.id.tolist(), pieces.weight.tolist()))

    def ways(at):
        if at == len(text):
            return [((), 0.0)]
        fits = [((names[n],), weights[names[n]], at + len(n)) for e in range(at, len(text)) if (n := text[at : e + 1]) in names]
        if text[at] not in names:
            spelled = tuple(pieces.bytes[b] for b in text[at].encode())
            fits.append((spelled, pieces.rare ** len(spelled), at + 1))
        return [(ids + rest, math.log(weight) + log) for ids, weight, end in fits for rest, log in ways(end)]

    return ways(0)


@pytest.mark.parametrize("sharpness", [0.3, 1.0])
def test_frequencies_match_probabilities(model, sharpness):
    pieces = Pieces(model, sharpness)
    ways = every_way(pieces, " the cat, 日")
    total = math.log(math.fsum(math.exp(x) for _, x in ways))
    chance = {ids: math.exp(x - total) for ids, x in ways}
    first, second, n = Counter(), Counter(), 6000
    weight = 0.0
    for a, b in sample_segmentations(pieces, ["the cat, 日"] * n, 2, list(range(n))):
        a.ids, b.ids = tuple(a.ids.tolist()), tuple(b.ids.tolist())
        assert a.ids != b.ids and a.log_prob == pytest.approx(math.log(chance[a.ids]))
        first[a.ids] += 1
        second[b.ids] += 1
        weight += sum(math.exp(s.log_prob) / s.inclusion for s in (a, b))
    follow = {
        ids: p * sum(q / (1 - q) for other, q in chance.items() if other != ids) for ids, p in chance.items()
    }
    for ids, p in chance.items():
        for counts, q in ((first, p), (second, follow[ids])):
            assert abs(counts[ids] - n * q) < 5 * math.sqrt(n * q * (1 - q)) + 2
    # Weighted by inclusion, the samples estimate the total probability without bias.
    assert weight / n == pytest.approx(1, abs=0.1)


def test_few_segmentations_are_all_found(model):
    pieces = Pieces(model)
    for text in ("a", "at", "ab c", "1", "cat"):
        ways = every_way(pieces, " " + text)
        best = max(x for _, x in ways)
        likely = {ids for ids, x in ways if x > best - 12}
        for k in (1, 2, 1000):
            found = [tuple(s.ids.tolist()) for s in sample_segmentations(pieces, [text], k, [5])[0]]
            assert len(found) == len(set(found)) <= k and set(found) <= {ids for ids, _ in ways}
            assert len(found) >= min(k, len(likely)) and (k < 1000 or likely <= set(found))


@pytest.mark.parametrize("text", ["Re.", "A.", "The."])
def test_second_samples_of_short_texts_at_production_sharpness(model, text):
    pieces = Pieces(model, 2.0)
    chance = {ids for ids, _ in every_way(pieces, " " + text)}
    for seed in range(20):
        found = {tuple(s.ids.tolist()) for s in sample_segmentations(pieces, [text], 2, [seed])[0]}
        assert len(found) == 2 and found <= chance


def test_round_trip_of_whole_texts(spark, model):
    rng = random.Random(2)
    parts = ["the ", "  ", "\n", "é", "日本", "▁", "😀", "x" * 200, " worthless", ", ", "0x1F", "\t", "²"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "a" * 30_000, "word " * 10_000]
    rows = [*enumerate(texts), (None, "no key"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as ids")
    got = decode_texts(sample_texts(docs, model, 3), model).collect()
    truth = dict(rows)
    assert all(r.text == (truth[r.doc_id] or "") for r in got)
    assert {r.doc_id for r in got} == truth.keys()
    assert len({(r.doc_id, tuple(r.ids)) for r in got}) == len({(r.doc_id, r.sample) for r in got})
    again = sample_texts(docs.repartition(3), model, 3).collect()
    assert sorted(map(repr, again)) == sorted(repr(r) for r in sample_texts(docs, model, 3).collect())
    assert sample_texts(docs.limit(0), model).collect() == []


def test_job_decodes_what_it_encodes(spark, tmp_path):
    texts = {1: "The cat sat.", 2: "é 日本\n x", 3: ""}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sampled_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    assert all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)
