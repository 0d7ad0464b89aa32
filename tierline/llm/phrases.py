"""Phrases whose words occur together more often than apart, such as names and set expressions.

Words are hashed, and prefix polynomials over them give the fingerprint of every phrase.
Spark adds up the fingerprints of words first, then those of pairs of frequent words, then
those of longer phrases made of frequent pairs: a phrase is never more frequent than its parts.
Another pass looks up the text of each occurrence of a frequent fingerprint by its place and
counts the texts, so that phrases with equal fingerprints stay apart and only frequent ones
are ever written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.common import durable, map_batches
from tierline.llm.fingerprints import Filter, Prefixes, count_fingerprints, mix

BREAKS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
BLOCK = 8 << 20  # bytes of text that are worked on at once
UNKNOWN = "und"

_KIND = np.zeros(256, np.uint8)
_KIND[list(SPACES)] = 1
_KIND[list(BREAKS)] = 2


def _blocks(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[bytes, np.ndarray, list[str]]]:
    """Texts joined by line breaks into blocks, with the end of each text and its language.

    A text larger than a block is divided where no phrase can run on.
    """
    held, names, size = [], [], 0
    for text, lang in zip(texts, langs):
        data = (text.as_py() or "").encode().lower()
        while data:
            at = len(data)
            if at > BLOCK:
                cuts = [data.rfind(bytes([c]), 0, BLOCK) for c in BREAKS]
                at = max(cuts) + 1 or min((p for c in BREAKS if (p := data.find(bytes([c]), BLOCK)) >= 0), default=at - 1) + 1
            part, data = data[:at], data[at:]
            held.append(part)
            names.append(lang.as_py())
            size += len(part) + 1
            if size >= BLOCK:
                yield b"\n".join(held), np.cumsum([len(x) + 1 for x in held]), names
                held, names, size = [], [], 0
    if held:
        yield b"\n".join(held), np.cumsum([len(x) + 1 for x in held]), names


class _Words:
    """The words of a block: exact numbers, piece and language of each, and phrase fingerprints."""

    def __init__(self, data: bytes, ends: np.ndarray, langs: list[str]):
        raw = np.frombuffer(data, np.uint8)
        kind = _KIND[raw]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(sizes, out=offsets[1:])
        body = pa.py_buffer(raw[kind == 0].tobytes())
        coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), body]).dictionary_encode()
        self.vocabulary = coded.dictionary
        self.codes = coded.indices.to_numpy()
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
        rows = pa.array(langs, pa.string()).dictionary_encode()
        self.langs = rows.dictionary
        self.lang = rows.indices.to_numpy()[np.searchsorted(ends, starts, side="right")]
        self.salt = _hash_bytes(self.langs)[self.lang]
        self.sums = Prefixes(_hash_bytes(self.vocabulary)[self.codes])

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint of the phrase of so many words that starts at each word, and whether it is in one piece."""
        found = self.sums.windows(length)
        whole = self.piece[: len(found)] == self.piece[length - 1 :]
        return mix(found + self.salt[: len(found)] + np.uint64(length)), whole


def _hash_bytes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    if not len(values):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    body = values.buffers()[2]
    raw = np.frombuffer(body, np.uint8)[: offsets[-1]] if body else np.zeros(0, np.uint8)
    return mix(Prefixes(raw + np.uint64(1)).parts(offsets[:-1], offsets[1:]) + np.uint64(1))


def _frequent(docs: DataFrame, min_count: int, pick: Callable[[_Words], list[np.ndarray]]) -> DataFrame:
    """Fingerprints that ``pick`` finds at least ``min_count`` times in all blocks together."""

    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in _blocks(batch["text"], batch["lang"]):
            yield from pick(_Words(*block))

    return durable(count_fingerprints(docs, find, min_count).select("fingerprint"))


def _chains(linked: np.ndarray, length: int) -> np.ndarray:
    """Where so many words start that each two neighbours are linked."""
    count = max(0, len(linked) - length + 2)
    return np.logical_and.reduce([linked[i : i + count] for i in range(length - 1)])


def count_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4) -> DataFrame:
    """How often each frequent phrase of one to ``max_words`` words occurs in each language.

    Returns lang, words (their number), phrase and count, all counts exact.  The row with
    0 words and no phrase counts all words of the language.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    found = [_frequent(rows, min_count, lambda words: [words.phrases(1)[0]])]
    if max_words > 1:
        known = Filter(found[0])

        def pairs(words: _Words) -> list[np.ndarray]:
            single = known.has(words.phrases(1)[0])
            pair, whole = words.phrases(2)
            return [pair[whole & single[: len(pair)] & single[1:]]]

        found.append(_frequent(rows, min_count, pairs))
    if max_words > 2:
        linked = Filter(found[1])

        def longer(words: _Words) -> list[np.ndarray]:
            pair, whole = words.phrases(2)
            chain = whole & linked.has(pair)
            return [words.phrases(n)[0][_chains(chain, n)] for n in range(3, max_words + 1)]

        found.append(_frequent(rows, min_count, longer))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    wanted = Filter(everything)

    def texts(batch: pa.RecordBatch) -> dict | None:
        parts = [part for block in _blocks(batch["text"], batch["lang"]) for part in _texts(_Words(*block), wanted, max_words)]
        names = ["lang", "words", "phrase", "count"]
        return {k: pa.concat_arrays([p[i] for p in parts]) for i, k in enumerate(names)} if parts else None

    total = map_batches(rows, "lang string, words int, phrase string, count long", texts)
    total = total.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return durable(total.where((F.col("count") >= min_count) | (F.col("words") == 0)))


def _texts(words: _Words, wanted: Filter, max_words: int) -> Iterator[tuple[pa.Array, ...]]:
    """Language, length, text and count of a block's phrases with a wanted fingerprint."""
    names = words.langs
    sizes = np.bincount(words.lang, minlength=len(names))
    yield names, pa.array(np.zeros(len(names), np.int32)), pa.nulls(len(names), pa.string()), pa.array(sizes, pa.int64())
    for length in range(1, max_words + 1):
        found, whole = words.phrases(length)
        at = np.flatnonzero(whole & wanted.has(found))
        if not len(at):
            continue
        at = at[np.argsort(found[at], kind="stable")]
        # Equal neighbours have the same words, not just the same fingerprint.
        differs = words.lang[at][1:] != words.lang[at][:-1]
        for i in range(length):
            codes = words.codes[at + i]
            differs |= codes[1:] != codes[:-1]
        first = np.concatenate([[0], np.flatnonzero(differs) + 1])
        counts = np.diff(np.append(first, len(at)))
        place = at[first]
        parts = [words.vocabulary.take(pa.array(words.codes[place + i])) for i in range(length)]
        text = pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0]
        lang = names.take(pa.array(words.lang[place]))
        yield lang, pa.array(np.full(len(place), length, np.int32)), text.cast(pa.string()), pa.array(counts, pa.int64())


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


@dataclass(frozen=True)
class Rule:
    """How phrases are chosen; the shares are in percent."""

    min_count: int = 30
    max_words: int = 4
    absorbed: int = 80
    top: int = 2000


def collocations(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """The phrases of each language whose words belong together most.

    ``docs`` has text and lang.  Text is split into pieces at punctuation and line breaks, and
    those into words at spaces and tabs; A-Z counts as a-z.  A phrase of at least two words is
    cut in two where its parts are most frequent by themselves, and scores two million times
    its count over the sum of theirs, rounded down.  It is left out if a longer phrase holds it
    in at least ``absorbed`` percent of its occurrences.

    Returns lang, rank, phrase, a (its count), l and r (those of the parts), n (all words of
    the language) and score for the ``top`` phrases of each language.  Missing texts are empty, a
    missing language counts as "und", repeated rows count each time, and other columns are ignored.
    An empty table has no phrases.
    """
    counts = count_phrases(docs, rule.min_count, rule.max_words)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    known = counts.where("words > 0").select("lang", "phrase", "count")
    candidates = counts.where("words > 1").select("lang", "words", "phrase", F.col("count").alias("a"))
    split = F.split("phrase", " ", -1)
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = candidates.select("*", cut.alias("k")).select(
        "lang", "phrase", "a", "k", _part(split, 1, F.col("k")).alias("left"), _part(split, F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    sides = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = [(start, size) for size in range(2, rule.max_words) for start in range(1, rule.max_words - size + 2)]
    parts = F.array(*[F.when(F.col("words") > max(size, start + size - 2), _part(split, start, size)) for start, size in inner] or [F.lit(None).cast("string")])
    longer = (
        candidates.select("lang", "a", F.explode(parts).alias("phrase"))
        .where(F.col("phrase").isNotNull())
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("within"))
    )
    alone = F.col("within").isNull() | (F.col("within") * 100 < F.col("a") * rule.absorbed)
    kept = scored.join(longer, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rule.top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
