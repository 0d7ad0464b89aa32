"""Rank documents for search texts by the words they share, rarer words counting more.

The search texts are few, the documents many: every task gets the search terms and
ranks its own documents, batch by batch, so only the best of each batch are shuffled.
Within a batch, the lists of rare terms are short and are summed first, into one list
of accumulators.  That list then takes part like any other in a pass over the documents
in order, together with the long lists of common terms.  All lists have upper bounds for each
range of documents, and ranges that can't reach the best results so far are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.common import durable, map_batches

BLOCK_TEXTS = 5_000  # search texts that are handled at once
RANGE = 256  # documents with a common upper bound
SHORT = 16  # a short list holds at most one in so many documents of a batch

_INSIDE = np.zeros(256, bool)
_INSIDE[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_INSIDE[128:] = True


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, and the text that each belongs to.

    A term is a run of ASCII letters, digits and characters outside ASCII; A-Z counts as a-z.
    """
    rows = [(t.as_py() or "").encode().lower() for t in texts]
    raw = np.frombuffer(b" ".join(rows) + b" ", np.uint8)
    inside = _INSIDE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    body = pa.py_buffer(raw[inside].tobytes())
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), body])
    ends = np.cumsum([len(r) + 1 for r in rows])
    return terms, np.searchsorted(ends, starts, side="right")


@dataclass
class Postings:
    """Which search terms the documents of a batch hold, and how often."""

    sizes: np.ndarray  # terms of each document, with repeats
    term: np.ndarray  # sorted; doc and times go with it
    doc: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, wanted: pa.Array) -> Postings:
        terms, doc = terms_of(texts)
        coded = terms.dictionary_encode()
        number = pc.index_in(coded.dictionary, wanted).fill_null(-1).to_numpy()[coded.indices.to_numpy()]
        held = number >= 0
        pairs, times = np.unique(number[held].astype(np.int64) * len(texts) + doc[held], return_counts=True)
        sizes = np.bincount(doc, minlength=len(texts))
        return cls(sizes, pairs // max(1, len(texts)), pairs % max(1, len(texts)), times)


@dataclass(frozen=True)
class Search:
    """Search texts with the figures of the whole collection.

    ``items`` has, for each text, the numbers of its terms and how often it repeats them.
    """

    items: list[tuple[int, np.ndarray, np.ndarray]]
    weights: np.ndarray
    documents: int
    length: int
    top: int

    def best(self, found: Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, document and score of the best documents of a batch for each search text."""
        size = len(found.sizes)
        m = 25 + 75 * found.sizes * self.documents // max(1, self.length)
        value = self.weights[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 8 * m[found.doc]))
        bounds = np.searchsorted(found.term, np.arange(len(self.weights) + 1))
        counts = np.diff(bounds)
        ranges = -(-size // RANGE)
        common = np.flatnonzero(counts * SHORT > size)
        row = np.full(len(counts), -1)
        row[common] = np.arange(len(common))
        long = np.zeros((len(common), ranges * RANGE), np.int64)
        for i, t in enumerate(common):
            long[i, found.doc[bounds[t] : bounds[t + 1]]] = value[bounds[t] : bounds[t + 1]]
        highest = long.reshape(len(common), ranges, RANGE).max(axis=2, initial=0)
        out = []
        for item, terms, repeats in self.items:
            is_long = row[terms] >= 0
            lists, factor = row[terms[is_long]], repeats[is_long]
            sums = np.zeros(ranges * RANGE, np.int64)
            for t, times in zip(terms[~is_long], repeats[~is_long]):
                part = slice(bounds[t], bounds[t + 1])
                sums[found.doc[part]] += value[part] * times
            sums = sums.reshape(ranges, RANGE)
            docs, scores = self._merge(sums, long, lists, factor, sums.max(axis=1, initial=0) + factor @ highest[lists])
            out.append((np.full(len(docs), item), docs, scores))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3

    def _merge(
        self, sums: np.ndarray, long: np.ndarray, lists: np.ndarray, factor: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Go through the documents in order and skip ranges whose bound is too low for the best results."""
        docs, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        # Sums alone are a lower bound for what the best documents reach.
        if sums.size > self.top:
            least = max(1, int(np.partition(sums.ravel(), -self.top)[-self.top]))
        for r in np.flatnonzero(bounds >= least):
            if bounds[r] < least:
                continue
            start = r * RANGE
            exact = sums[r] + factor @ long[lists, start : start + RANGE]
            good = np.flatnonzero(exact >= least)
            docs, scores = np.concatenate([docs, good + start]), np.concatenate([scores, exact[good]])
            if len(docs) > self.top:
                order = np.lexsort((docs, -scores))[: self.top]
                docs, scores = docs[order], scores[order]
                least = max(least, int(scores[-1]))
        return docs, scores


def _blocks(spark, items: DataFrame):
    """Search texts by block, each with its number, so that the driver holds one block at a time."""
    total = items.count()
    blocks = max(1, -(-total // BLOCK_TEXTS))
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.col("number"), F.lit(blocks)) == block)
        yield part.select("number", "text").toArrow()


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each search text.

    ``docs`` has doc_id (a number) and text, ``items`` has item_id and text.  A document's score adds up,
    for each term of the search text, repeats included, the term's weight times a share that
    grows with its occurrences in the document and falls with the document's length.  The
    weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for a term in df of N documents.

    Returns item_id, rank, doc_id and score, best first, equal scores by doc_id.  Documents that
    share no term, or only terms too common to have a weight, aren't listed.  Missing texts have no terms.  Documents without an id
    count in all figures but aren't listed.  Repeated documents are listed each time; repeated
    items count once, and different texts under one item_id are ranked apart.  Other columns are ignored, and
    an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = durable(
        items.select("item_id", "text").where(F.col("text").isNotNull()).distinct().withColumn("number", F.monotonically_increasing_id())
    )
    found = None
    for block in _blocks(spark, wanted):
        part = _search_block(rows, block, top)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(wanted.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def _search_block(rows: DataFrame, block: pa.Table, top: int) -> DataFrame:
    """The best documents of each batch for one block of search texts."""
    terms, item = terms_of(block["text"].combine_chunks())
    coded = terms.dictionary_encode()
    vocabulary, codes = coded.dictionary, coded.indices.to_numpy()

    def count(batch: pa.RecordBatch) -> dict:
        found = Postings.of(batch["text"], vocabulary)
        held, times = np.unique(found.term, return_counts=True)
        # Number -1 is for documents with terms, -2 for terms.
        return {"term": np.append(held, [-1, -2]), "times": np.append(times, [np.count_nonzero(found.sizes), found.sizes.sum()])}

    figures = map_batches(rows.select("text"), "term long, times long", count).groupBy("term").agg(F.sum("times").alias("times"))
    known = {r.term: r.times for r in figures.collect()}  # a row for each term of the block
    documents = known.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * known.get(t, 0) + 1))) for t in range(len(vocabulary))]
    numbers = block["number"].to_pylist()
    bounds = np.searchsorted(item, np.arange(len(numbers) + 1))
    texts = [(n, *np.unique(codes[bounds[i] : bounds[i + 1]], return_counts=True)) for i, n in enumerate(numbers)]
    job = Search(texts, np.array(weights, np.int64), documents, known.get(-2, 0), top)

    def rank(batch: pa.RecordBatch) -> dict:
        named = batch.filter(pc.is_valid(batch["doc_id"]))
        # In order of their ids, so that of equal scores the first ones stay.
        named = named.take(pc.sort_indices(named["doc_id"]))
        number, doc, score = job.best(Postings.of(named["text"], vocabulary))
        return {"number": number, "doc_id": named["doc_id"].take(pa.array(doc)), "score": score}

    return map_batches(rows, "number long, doc_id long, score long", rank)
