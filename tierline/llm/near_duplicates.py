"""Group documents whose word shingles overlap strongly.

Documents with equal shingle sets count once.  MinHash signatures are cut
into bands; sets that share a band are candidates.  Inside such a bucket, pairs are
compared a batch of hashes at a time and given up as soon as the similarity
sought has become too unlikely (sequential Bayesian test); what survives is
verified on the full sets.  Each bucket only reports links that join sets not joined before,
and the links' connected components are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import durable, map_batches

HASHES, BATCH = 125, 25
MISS = 1e-6  # accepted chance of losing a pair, in the bands and in each test
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Sketch:
    """Shingles of ``words`` words, linked from ``percent`` per cent similarity."""

    words: int = 5
    percent: int = 80
    rows: int = field(init=False)  # hashes per band

    def __post_init__(self):
        share = self.percent / 100
        fits = [r for r in range(1, 26) if (1 - share**r) ** (HASHES // r) <= MISS]
        object.__setattr__(self, "rows", max(fits, default=1))

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle as a whole."""
        words = (text or "").encode().lower().split()
        if 0 < len(words) < self.words:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)], np.uint64)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        n = max(0, len(words) - self.words + 1)
        mixed = np.zeros(n, np.uint64)
        for k in range(self.words if n else 0):
            mixed = (mixed ^ hashes[k : k + n]) * MIX
            mixed ^= mixed >> np.uint64(31)
        return np.unique(mixed)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        factors, offsets = _functions()
        low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(values), 4096):
            part = values[None, at : at + 4096] * factors[:, None] + offsets[:, None]
            np.minimum(low, part.min(axis=1), out=low)
        return low

    def bands(self, signature: np.ndarray) -> np.ndarray:
        n = HASHES // self.rows
        keys = np.arange(1, n + 1, dtype=np.uint64) * MIX
        for column in signature[: n * self.rows].reshape(n, self.rows).T:
            keys = (keys ^ column) * MIX
            keys ^= keys >> np.uint64(29)
        return keys.view(np.int64)

    def fewest_matches(self) -> list[int]:
        """After each batch, the fewest equal hashes at which a pair stays a candidate.

        With m of n hashes equal and a uniform prior, the similarity reaches t
        with the probability that n + 1 trials of chance t succeed at most m times.
        """
        share, floors = self.percent / 100, []
        for n in range(BATCH, HASHES + 1, BATCH):
            total, m = 0.0, -1
            while total < MISS:
                m += 1
                total += math.comb(n + 1, m) * share**m * (1 - share) ** (n + 1 - m)
            floors.append(m)
        return floors


def _functions() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20).integers(0, 2**32, (2, HASHES), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


class Linker:
    """Finds enough links inside a bucket to join all sets that links connect."""

    def __init__(self, sketch: Sketch):
        self.sketch = sketch
        self.floors = sketch.fewest_matches()

    def links(self, ids: list[int], side: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """``side``: the block of each member; if there are two, only pairs across them are compared."""
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        held = np.zeros(max(c.max() for c in codes) + 1, bool)
        group = np.arange(len(ids))
        across = side.min() != side.max()
        for i in range(len(ids) - 1):
            rest = np.arange(i + 1, len(ids))
            small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
            open_ = (group[rest] != group[i]) & (100 * small >= self.sketch.percent * large)
            if across:
                open_ &= side[rest] != side[i]
            rest = self._likely(signatures, i, rest[open_])
            if not len(rest):
                continue
            held[codes[i]] = True
            common = np.add.reduceat(
                held[np.concatenate([codes[j] for j in rest])].astype(np.int64),
                np.concatenate(([0], np.cumsum(sizes[rest])[:-1])),
            )
            held[codes[i]] = False
            union = sizes[rest] + sizes[i] - common
            for j in rest[100 * common >= self.sketch.percent * union]:
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    if ids[i] != ids[j]:
                        yield ids[i], ids[j]

    def _likely(self, signatures: np.ndarray, i: int, rest: np.ndarray) -> np.ndarray:
        equal = np.zeros(len(rest), np.int64)
        for batch, floor in enumerate(self.floors):
            if not len(rest):
                break
            cut = slice(batch * BATCH, (batch + 1) * BATCH)
            equal += (signatures[rest, cut] == signatures[i, cut]).sum(axis=1)
            stay = equal >= floor
            rest, equal = rest[stay], equal[stay]
        return rest


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is named by its smallest node.

    Alternates two steps that hang each node's neighbours under the smallest of
    them, first the larger ones, then the smaller, until nothing changes.
    """
    edges = durable(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("root").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("low"))
        larger = (
            both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        joined = larger.join(lowest, "node")
        smaller = joined.select("node", F.col("low").alias("root")).unionByName(
            joined.where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        edges = durable(smaller.distinct())


def group_documents(
    docs: DataFrame,
    sketch: Sketch = Sketch(),
    key: str = "doc_id",
    text: str = "text",
    block_members: int = 2000,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """(key, n_shingles, component_id, kept) for each row of the documents.

    Two documents are linked if their shingle sets overlap by the sketch's percentage
    of their union; a component is all that links connect, named by its
    smallest key, and that document is the one kept.  Texts without words (or NULL)
    have no shingles and are linked with nothing.  Rows that repeat a key are one document.
    A row with a NULL key is linked with nothing, has no component and is kept.

    Large buckets are compared in blocks of at most ``block_members`` sets or
    ``block_shingles`` shingles, one pair of blocks per task.
    """
    sketched = durable(_sketched(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")), sketch))
    classes = durable(
        sketched.where("n > 0 and doc is not null")
        .groupBy("mark")
        .agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    )
    in_bucket = classes.select("doc", "n", F.explode("bands").alias("bucket"))
    # A bucket with the same members as another adds nothing; members are compared by two hashes.
    buckets = durable(
        in_bucket.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("n").alias("size"),
            F.bit_xor(F.xxhash64(F.lit(1), "doc")).alias("x"),
            F.bit_xor(F.xxhash64(F.lit(2), "doc")).alias("y"),
        )
        .where("members > 1")
        .groupBy("members", "size", "x", "y")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.ceil(F.greatest(F.col("members") / block_members, F.col("size") / block_shingles)).cast("int").alias("blocks"),
        )
    )
    members = durable(in_bucket.join(buckets, "bucket").select("doc", "bucket", "blocks"))
    needed = members.select("doc").distinct()
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).join(needed, "doc", "left_semi")
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    dealt = (
        members.withColumn("side", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    group = ["bucket", "low", "high"]
    links = (
        dealt.join(_full_sets(texts, sketch), "doc")
        .repartition(*group)
        .sortWithinPartitions(*group)
        .select(*group, "side", "doc", "signature", "shingles")
        .mapInArrow(_link_buckets(sketch), "a long, b long")
    )
    found = connected(links)
    joined = durable(
        classes.select("mark", "doc", "copies")
        .join(found, F.col("doc") == F.col("node"), "left")
        .where("copies > 1 or node is not null")
        .select("mark", F.coalesce("component", "doc").alias("component"))
    )
    component = F.when(F.col("doc").isNotNull(), F.least(F.coalesce("component", "doc"), "doc"))
    return (
        sketched.select("doc", "n", "mark")
        .join(joined, "mark", "left")
        .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )


def _sketched(docs: DataFrame, sketch: Sketch) -> DataFrame:
    def work(batch: pa.RecordBatch) -> dict:
        sets = [sketch.shingles(t) for t in batch[1].to_pylist()]
        return {
            "doc": batch[0],
            "n": [len(s) for s in sets],
            "mark": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "bands": [sketch.bands(sketch.signature(s)) if len(s) else None for s in sets],
        }

    return map_batches(docs, "doc long, n long, mark binary, bands array<long>", work)


def _full_sets(docs: DataFrame, sketch: Sketch) -> DataFrame:
    def work(batch: pa.RecordBatch) -> dict:
        sets = [sketch.shingles(t) for t in batch[1].to_pylist()]
        return {
            "doc": batch[0],
            "signature": [sketch.signature(s).tobytes() for s in sets],
            "shingles": [s.tobytes() for s in sets],
        }

    return map_batches(docs, "doc long, signature binary, shingles binary", work)


def _link_buckets(sketch: Sketch):
    """Reads members sorted by bucket and yields the links found in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker = Linker(sketch)
        current, rows, out = None, [], []

        def close() -> None:
            rows[:] = [r for r in rows if r[3]]
            if len(rows) > 1:
                side, ids, signatures, sets = zip(*rows)
                out.extend(
                    linker.links(
                        ids,
                        np.array(side),
                        np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, HASHES),
                        [np.frombuffer(s, np.uint64) for s in sets],
                    )
                )
            rows.clear()

        def ready() -> pa.RecordBatch:
            a, b = zip(*out)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for bucket, low, high, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, low, high) != current:
                    close()
                    current = (bucket, low, high)
                rows.append(row)
            if len(out) > 10_000:
                yield ready()
        close()
        if out:
            yield ready()

    return run
