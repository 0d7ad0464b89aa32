"""Find documents that contain benchmark items, allowing for small edits.

An item may differ from a passage by a budget of k single-character edits.
Cut into k + 1 pieces, at least one piece of it must then occur unchanged
(pigeonhole).  All pieces are searched at once; each hit is verified
with Myers' bit-parallel edit distance around the place it points to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import map_batches


def normalise(text: str | None) -> str:
    """Lower case with single spaces: what an edit is counted on."""
    return " ".join((text or "").lower().split())


def budget(item: str, max_error: float) -> int:
    """Edits allowed for an item, always fewer than it has characters."""
    return max(0, min(int(max_error * len(item)), len(item) - 1))


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item in ``edits + 1`` pieces of nearly equal length, with their offsets."""
    n = edits + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Lowest edit distance between the item and any part of the text, and where that part ends."""
    size = len(item)
    peq: dict[str, int] = {}
    for i, c in enumerate(item):
        peq[c] = peq.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    best, end = size, 0
    for at, c in enumerate(text):
        eq = peq.get(c, 0)
        across = (((eq & plus) + plus) ^ plus) | eq | minus
        up = minus | (full & ~(across | plus))
        down = plus & across
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        # The text may begin anywhere, so nothing is carried into the first row.
        up, down = (up << 1) & full, (down << 1) & full
        eq |= minus
        plus = down | (full & ~(eq | up))
        minus = up & eq
        if distance < best:
            best, end = distance, at + 1
    return best, end


class ItemSearch:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]], max_error: float):
        import ahocorasick

        self.items = {}
        self.automaton = ahocorasick.Automaton()
        where: dict[str, list[tuple[int, int]]] = {}
        for number, (key, text) in enumerate(items):
            edits = budget(text, max_error)
            self.items[number] = (key, text, edits)
            for offset, piece in pieces(text, edits):
                where.setdefault(piece, []).append((number, offset))
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int]]:
        """(item, distance, end in the normalised text) of each item found, at its best place."""
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                _, item, edits = self.items[number]
                begin = last - size + 1 - offset
                if best.get(number, (1,))[0] == 0 or (number, begin) in tried:
                    continue
                tried.add((number, begin))
                if text.startswith(item, max(0, begin)) and begin >= 0:
                    best[number] = (0, begin + len(item))
                    continue
                low = max(0, begin - edits)
                distance, end = best_match(item, text[low : begin + len(item) + edits])
                if distance <= edits and distance < best.get(number, (edits + 1,))[0]:
                    best[number] = (distance, low + end)
        return [(self.items[n][0], d, end) for n, (d, end) in best.items()]


def _blocks(items: DataFrame, key: str, text: str, min_chars: int, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of a bounded size; a longer item is a block of its own."""
    block, size = [], 0
    for row in items.select(key, text).where(F.col(key).isNotNull()).distinct().toLocalIterator():
        body = normalise(row[1])
        if len(body) >= min_chars:
            if block and size + len(body) > most_chars:
                yield block
                block, size = [], 0
            block.append((row[0], body))
            size += len(body)
    if block:
        yield block


def short_items(
    items: DataFrame, min_chars: int = 20, item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(item_id, n_chars) of the items that are too short to search for, blank ones included."""
    kind = items.schema[item_key].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> dict:
        return {"item_id": batch[0], "n_chars": [len(normalise(x)) for x in batch[1].to_pylist()]}

    sizes = map_batches(items.select(item_key, item_text), f"item_id {kind}, n_chars long", work)
    return sizes.where(F.col("n_chars") < min_chars)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    max_error: float = 0.05,
    min_chars: int = 20,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_chars: int = 4_000_000,
) -> DataFrame:
    """(key, item_id, distance, end_char) for each document and benchmark item found in it.

    A document holds an item if some passage is within ``max_error`` edits per
    character of it; case and white space don't count.  ``end_char`` is the
    passage's end in the normalised text.  Items of fewer than ``min_chars`` characters,
    which texts may hold by chance, and NULL ids match nothing (``short_items`` lists the former),
    NULL and empty texts hold nothing, and a repeated item or document gives its
    row once per copy of the document.  The items are sent out in blocks of at
    most ``block_chars`` characters, each searched in one pass over the documents.
    """
    kind = docs.schema[key].dataType.simpleString()
    item_kind = items.schema[item_key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id {item_kind}, distance int, end_char long"
    found = docs.sparkSession.createDataFrame([], schema)
    for number, block in enumerate(_blocks(items, item_key, item_text, max(1, min_chars), block_chars)):
        part = _find_block(docs.select(key, text), key, schema, block, max_error)
        found = found.unionByName(part) if number else part
    return found


def _find_block(docs, key, schema, block, max_error) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    search: list[ItemSearch] = []

    def work(batch: pa.RecordBatch) -> dict | None:
        if not search:
            search.append(ItemSearch(shared.value, max_error))
        rows = [
            (doc, *match)
            for doc, body in zip(batch[0].to_pylist(), batch[1].to_pylist())
            for match in search[0].matches(normalise(body))
        ]
        if not rows:
            return None
        return dict(zip((key, "item_id", "distance", "end_char"), map(list, zip(*rows))))

    return map_batches(docs, schema, work)
