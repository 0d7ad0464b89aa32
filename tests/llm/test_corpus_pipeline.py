"""Corpus stages judge each row by its own text, also where ids are missing or shared."""

from __future__ import annotations

import random

import corpus_pipeline

DDL = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], DDL)


def test_leaked_rows_without_an_id_or_with_a_shared_one(spark, tmp_path):
    item = prose(1, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked, clean = [f"{prose(s)} {item}" for s in (2, 3)], [prose(s) for s in (4, 5)]
    docs = documents(spark, [(None, leaked[0]), (None, clean[0]), (7, leaked[1]), (7, clean[1])])
    left = corpus_pipeline.drop_leaked_documents(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in left) == sorted(clean)


def test_near_duplicates_without_an_id_or_with_a_shared_one(spark):
    first, second, other = prose(1), prose(2), prose(3)
    docs = documents(spark, [(1, first), (1, first), (7, f"{first} more"), (7, other), (7, other), (2, second), (None, f"{second} more")])
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, first), (2, second), (7, other)]
