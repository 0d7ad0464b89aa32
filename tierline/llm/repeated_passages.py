"""Remove long passages that an earlier document already has, byte for byte.

Every stretch of ``length`` bytes has a key that depends on its content alone: the smallest
hash among the short strings inside it.  Neighbouring stretches mostly share their key,
so a text falls into a few overlapping fragments, and equal stretches always meet under the same
key.  Keys of a single document are dropped.  The fragments of the others are
dealt out by key, and each task sorts the suffixes of its fragments.

Suffixes with a common prefix are neighbours there.  Neighbours that agree in their first
``length`` bytes share a repeated stretch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import map_batches
from tierline.llm.fingerprints import COUNTED, Filter, Prefixes, count_fingerprints, mix
from tierline.session import ensure_checkpoint_dir

GRAM = 16  # bytes of the short strings
BLOCK = 1 << 19  # bytes of text that are worked on at once; arrays over them take many times as much
SORTED_ROWS = 5_000  # fragments whose suffixes are sorted together, few enough for a processor's cache
# A key is hot if more documents have it than this, and more than their sum over all keys divided
# by HOT_KEYS.  There are then never more hot keys than HOT_KEYS.
HOT_DOCUMENTS = 10_000
HOT_KEYS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _eights(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    found = raw.astype(np.uint64)
    for step in (1, 2, 4):
        found = (found[:-step] << np.uint64(8 * step)) | found[step:]
    return found


def _keys(raw: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of the short strings in the ``length`` bytes from each place on."""
    eights = _eights(raw)
    least = mix(eights[:-8] * _ODD + eights[8:])
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


@dataclass
class _Fragments:
    """Fragments of a block of texts.  ``row`` and ``start`` say where each stands in its batch and text."""

    raw: np.ndarray
    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    begin: np.ndarray  # in ``raw``
    size: np.ndarray  # stretches that start in it

    def pick(self, chosen: np.ndarray) -> _Fragments:
        return _Fragments(self.raw, *(getattr(self, x)[chosen] for x in ("key", "row", "start", "begin", "size")))

    def divided(self, hot: np.ndarray, length: int) -> _Fragments:
        """With fragments of hot keys cut into single stretches, each with a key of its own content."""
        if not len(hot):
            return self
        counted = self.key & np.uint64(COUNTED)
        is_hot = hot[np.minimum(np.searchsorted(hot, counted), len(hot) - 1)] == counted
        cold, split = self.pick(~is_hot), self.pick(is_hot)
        of = np.repeat(np.arange(len(split.key)), split.size)
        step = np.arange(len(of)) - np.repeat(np.cumsum(split.size) - split.size, split.size)
        begin = split.begin[of] + step
        key = mix(Prefixes(self.raw + np.uint64(1)).parts(begin, begin + length))
        parts = [(cold.key, key), (cold.row, split.row[of]), (cold.start, split.start[of] + step), (cold.begin, begin), (cold.size, np.ones(len(of), np.int64))]
        return _Fragments(self.raw, *(np.concatenate(p) for p in parts))

    def digests(self, length: int) -> np.ndarray:
        """A hash of each fragment's bytes, to go with its key."""
        whole = Prefixes(mix(self.raw + np.uint64(257)))
        return mix(whole.parts(self.begin, self.begin + self.size + length - 1) + self.size.astype(np.uint64))


def _fragments(texts: pa.Array, length: int) -> Iterator[_Fragments]:
    """The fragments of a batch of texts.  Long texts are worked on in overlapping slices."""
    parts, rows, starts, size = [], [], [], 0
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        for start in range(0, len(data) - length + 1, BLOCK):
            parts.append(data[start : start + BLOCK + length - 1])
            rows.append(row)
            starts.append(start)
            size += len(parts[-1])
            if size >= BLOCK:
                yield _cut(parts, rows, starts, length)
                parts, rows, starts, size = [], [], [], 0
    if parts:
        yield _cut(parts, rows, starts, length)


def _cut(parts: list[bytes], rows: list[int], starts: list[int], length: int) -> _Fragments:
    raw = np.frombuffer(b"".join(parts), np.uint8)
    keys = _keys(raw, length)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    # A fragment begins where the key changes and where a slice begins; it ends before the next one, or where the slice has no more stretches.
    first = np.zeros(len(keys) + 1, bool)
    first[1:-1] = keys[1:] != keys[:-1]
    first[ends - sizes] = True
    last = ends - length + 1
    first[last] = True
    begin = np.flatnonzero(first)
    size = np.diff(np.append(begin, len(keys)))
    of = np.searchsorted(ends, begin, side="right")
    inside = (begin < np.append(last, 0)[of]) & (size > 0)
    begin, size, of = begin[inside], size[inside], of[inside]
    return _Fragments(raw, keys[begin], np.array(rows)[of], np.array(starts)[of] + begin - (ends - sizes)[of], begin, size)


def suffix_order(raw: np.ndarray, depth: int) -> np.ndarray:
    """The places of a text, sorted by at least ``depth`` bytes that follow each."""
    eights = _eights(np.concatenate([raw, np.zeros(7, np.uint8)]))
    order = np.argsort(eights)
    changes = np.concatenate([[True], eights[order][1:] != eights[order][:-1]])
    rank = np.empty(len(raw) + 1, np.int64)
    rank[order] = np.flatnonzero(changes)[np.cumsum(changes) - 1]
    rank[-1] = -1
    known = 8
    width = (len(raw) + 1).bit_length()
    while known < depth:
        alone = changes & np.append(changes[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        places = order[tied]
        # As many ranks in one number as fit, as a group stays in its part of the order.
        both, steps = rank[places], min(63 // width, -(-depth // known))
        for step in range(1, steps):
            both = (both << width) + rank[np.minimum(places + step * known, len(raw))] + 1
        by = np.argsort(both)
        places, both = places[by], both[by]
        new = np.concatenate([[True], both[1:] != both[:-1]])
        order[tied], changes[tied] = places, new
        rank[places] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        known *= steps
    return order


def common_prefixes(raw: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where, in the order of suffixes, one shares fewer than ``length`` bytes with the one before it."""
    eights = _eights(np.concatenate([raw, np.zeros(7, np.uint8)]))
    parted = order > len(raw) - length
    parted[1:] |= parted[:-1]
    parted[:1] = True
    together = np.flatnonzero(~parted)
    lower, upper = order[together - 1], order[together]
    # Eight bytes at a time; the last eight may overlap those before, and a short length has fewer.
    for step in [*range(0, length - 7, 8), max(0, length - 8)]:
        apart = eights[lower + step] ^ eights[upper + step]
        apart = apart >> np.uint64(8 * max(0, 8 - length)) != 0
        parted[together[apart]] = True
        together, lower, upper = together[~apart], lower[~apart], upper[~apart]
    return parted


def _first_holders(raw: np.ndarray, begin: np.ndarray, size: np.ndarray, low: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every stretch in the fragments of a text: its fragment, and the smallest document that holds it."""
    order = suffix_order(raw, length)
    parted = common_prefixes(raw, order, length)
    fragment = np.repeat(np.arange(len(begin)), size)
    at = np.arange(len(fragment)) - np.repeat(np.cumsum(size) - size, size) + begin[fragment]
    holder = np.full(len(raw), np.iinfo(np.int64).max)
    holder[at] = low[fragment]
    least = np.minimum.reduceat(holder[order], np.flatnonzero(parted))
    group = np.empty(len(raw), np.int64)
    group[order] = np.cumsum(parted) - 1
    return fragment, least[group[at]]


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each different fragment of a table once, with the smallest and largest document that has it."""
    key, digest, low, high = (table[x].to_numpy() for x in ("key", "digest", "low", "high"))
    by = np.argsort(digest)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(key[by]) != 0) | (np.diff(digest[by]) != 0)]))
    low, high = np.minimum.reduceat(low[by], first), np.maximum.reduceat(high[by], first)
    return key[by[first]], digest[by[first]], low, high, table["fragment"].combine_chunks().take(pa.array(by[first]))


def _repeats(table: pa.Table, length: int) -> dict:
    """Runs of stretches in the fragments of a few keys that a smaller document than their largest one holds."""
    key, digest, low, high, texts = _merged(table)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
    fragment, holder = _first_holders(raw, offsets[:-1], np.diff(offsets) - length + 1, low, length)
    start = np.flatnonzero(np.concatenate([[True], (np.diff(fragment) != 0) | (np.diff(holder) != 0)]))
    size = np.diff(np.append(start, len(fragment)))
    offset = start - np.searchsorted(fragment, fragment[start])
    useful = holder[start] < high[fragment[start]]
    start, size, offset = start[useful], size[useful], offset[useful]
    of = fragment[start]
    return {"key": key[of], "digest": digest[of], "offset": offset, "size": size, "holder": holder[start]}


def _stored(df: DataFrame) -> DataFrame:
    """A table written to the shared folder, where it takes less room than a checkpoint of its rows."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/passages-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Where documents repeat ``length`` bytes or more of a document with a smaller id.

    Returns mark (a hash of doc_id and text), start and size in bytes, spans of a document may overlap.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in _fragments(batch["text"], length):
            # A key counts once for each document.
            _, first = np.unique(mix(part.key + part.row.astype(np.uint64) * _ODD), return_index=True)
            yield part.key[first]

    shared = _stored(count_fingerprints(rows.select("text"), keys, 2).withColumnRenamed("count", "documents"))
    known = Filter(shared)
    total = shared.agg(F.sum("documents")).first()[0] or 0
    least = max(HOT_DOCUMENTS, total // HOT_KEYS)
    hot = shared.where(F.col("documents") > least).select("fingerprint").toArrow()
    hot = np.sort(hot["fingerprint"].to_numpy().view(np.uint64))

    def wanted(texts: pa.Array) -> Iterator[_Fragments]:
        for found in _fragments(texts, length):
            found = found.pick(known.has(found.key)).divided(hot, length)
            if len(found.key):
                yield found

    def fragments(batch: pa.RecordBatch) -> dict | None:
        ids = batch["doc_id"].to_numpy()
        out = [_distinct(found, ids, length) for found in wanted(batch["text"])]
        return dict(zip(out[0].column_names, _merged(pa.concat_tables(out)))) if out else None

    texts = map_batches(rows, "key long, digest long, low long, high long, fragment binary", fragments)
    dealt = texts.repartition("key").sortWithinPartitions("key")
    runs = _stored(_map_keys(dealt, "key long, digest long, offset int, size int, holder long", length))

    repeated = Filter(runs, "digest")

    def places(batch: pa.RecordBatch) -> dict | None:
        out = []
        for found in wanted(batch["text"]):
            digest = found.digests(length)
            useful = repeated.has(digest)
            out.append([x[useful] for x in (found.key, digest, found.row, found.start)])
        if not out:
            return None
        key, digest, row, start = (np.concatenate(x) for x in zip(*out))
        take = pa.array(row.astype(np.int64))
        return {"key": key.view(np.int64), "digest": digest.view(np.int64), "doc_id": batch["doc_id"].take(take), "mark": batch["mark"].take(take), "start": start}

    marked = rows.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("mark"))
    held = map_batches(marked, "key long, digest long, doc_id long, mark long, start long", places)
    return held.join(runs, ["key", "digest"]).where(F.col("doc_id") > F.col("holder")).select(
        "mark", (F.col("start") + F.col("offset")).alias("start"), (F.col("size") + length - 1).alias("size")
    )


def _distinct(found: _Fragments, ids: np.ndarray, length: int) -> pa.Table:
    """Each different fragment once, with the smallest and largest document that has it."""
    digest, doc = found.digests(length), ids[found.row]
    by = np.argsort(digest)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(found.key[by]) != 0) | (np.diff(digest[by]) != 0)]))
    one = by[first]
    size = found.size[one] + length - 1
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(found.begin[one] - offsets[:-1], size)
    text = pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found.raw[at])])
    low, high = np.minimum.reduceat(doc[by], first), np.maximum.reduceat(doc[by], first)
    columns = [found.key[one].view(np.int64), digest[one].view(np.int64), low, high, text]
    return pa.table(columns, names=["key", "digest", "low", "high", "fragment"])


def _map_keys(dealt: DataFrame, schema: str, length: int) -> DataFrame:
    """Apply ``_repeats`` to blocks of rows that hold all rows of their keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        types = {"long": pa.int64(), "int": pa.int32()}
        arrow = pa.schema([(n, types[x.split()[1]]) for n, x in zip(names, schema.split(", "))])

        def solved(table: pa.Table) -> pa.RecordBatch:
            out = _repeats(table, length)
            return pa.RecordBatch.from_arrays([pa.array(out[n]).cast(arrow.field(n).type) for n in names], schema=arrow)

        held: list[pa.RecordBatch] = []  # rows of one key, which may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if batch["key"][-1] == held[0]["key"][0]:
                continue
            table = pa.Table.from_batches(held)
            key = table["key"].to_numpy()
            steps = np.append(key[::SORTED_ROWS], key[-1])
            cuts = np.unique(np.searchsorted(key, steps))
            for start, end in zip(cuts[:-1], cuts[1:]):
                yield solved(table.slice(start, end - start))
            held = table.slice(cuts[-1]).to_batches()
        if held:
            yield solved(pa.Table.from_batches(held))

    return dealt.mapInArrow(run, schema)


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte that belongs to ``length`` bytes which a document with a smaller id also has.

    ``docs`` has doc_id (a number) and text, which counts as UTF-8.  Overlapping repeats count, and all
    are judged on the texts as given.  Returns doc_id, kept (the bytes left), n_bytes, n_removed and n_spans (stretches of
    removed bytes), a row for each row.  Missing texts are empty.  Rows without an id stay whole
    and take nothing from others; rows with the same id take nothing from each other.  Other columns are
    ignored, and an empty table gives an empty one.
    """
    spans = repeated_spans(docs, length).groupBy("mark").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    mark = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long"), "text"))
    rows = docs.select("doc_id", "text", mark.alias("mark")).join(spans, "mark", "left")
    rows = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "spans.start", "spans.size")

    def cut(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch["doc_id"], "kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        for text, start, size in zip(batch["text"], batch["start"], batch["size"]):
            data, runs = text.as_py().encode(), []
            if start.is_valid:
                raw = np.frombuffer(data, np.uint8)
                begin = start.values.to_numpy()
                change = np.bincount(begin, minlength=len(raw) + 1) - np.bincount(begin + size.values.to_numpy(), minlength=len(raw) + 1)
                gone = np.cumsum(change[:-1]) > 0
                runs = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1)
                kept = raw[~gone].tobytes()
            else:
                kept = data
            out["kept"].append(kept)
            out["n_bytes"].append(len(data))
            out["n_removed"].append(len(data) - len(kept))
            out["n_spans"].append(len(runs))
        return out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long", cut)
