"""Fingerprints of many substrings at once, with numpy, and a filter of fixed size over them.

All arithmetic is modulo 2**64, where numpy's unsigned integers wrap around.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import map_batches

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
FILTER_BITS = 1 << 27  # 16 MB, whatever the number of fingerprints
# Fingerprints are counted by their last 34 bits, 128 times finer than a filter tells them apart.
# With its count in the other 30 bits, each takes one number.
COUNT_BITS = 30
MOST = (1 << COUNT_BITS) - 1
COUNTED = (1 << 64 - COUNT_BITS) - 1
SHARE_BITS = 24  # fingerprints that only differ in these are added up together
HELD = 1 << 22  # numbers that are held before equal ones are added up


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power of 0, 1, 2 ... and the inverses of these."""
    steps = np.full((2, length), 1, np.uint64)
    steps[0, 1:] = BASE
    steps[1, 1:] = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


class Prefixes:
    """Prefix polynomials of a sequence, which give the fingerprint of any part in constant time."""

    def __init__(self, values: np.ndarray):
        size = max(1024, 1 << int(len(values)).bit_length())
        powers, self.inverses = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the parts [start, end)."""
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all parts of one length, by their start."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self.inverses[:count]


class Filter:
    """A bitmap that holds every fingerprint it was built from, and some others by chance.

    Its size is fixed.  A corpus with more fingerprints than it can tell apart lets more
    others through, which costs time but changes no result of those who check what it lets pass.
    """

    def __init__(self, found: DataFrame, column: str = "fingerprint"):
        bit = F.col(column).bitwiseAND(FILTER_BITS - 1)
        # At most FILTER_BITS / 64 rows reach the driver.
        words = found.groupBy(F.shiftright(bit, 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits")
        ).toArrow()
        self.bits = np.zeros(FILTER_BITS // 64, np.uint64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def has(self, fingerprints: np.ndarray) -> np.ndarray:
        bit = fingerprints & np.uint64(FILTER_BITS - 1)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_fingerprints(df: DataFrame, find: Callable[[pa.RecordBatch], Iterable[np.ndarray]], least: int) -> DataFrame:
    """The fingerprints that ``find`` gives at least ``least`` times for all rows together, and how often.

    Returns fingerprint (its last 34 bits) and count, which stops at ``MOST``.  Different fingerprints
    with the same last bits count as one, so a count may be too high but never too low.
    """

    def count(batch: pa.RecordBatch) -> dict | None:
        found = [np.unique(x & np.uint64(COUNTED), return_counts=True) for x in find(batch)]
        if not sum(len(values) for values, _ in found):
            return None
        numbers = _added([values << np.uint64(COUNT_BITS) | counts.astype(np.uint64) for values, counts in found])
        share = (numbers >> np.uint64(COUNT_BITS + SHARE_BITS)).astype(np.int32)
        first = np.flatnonzero(np.diff(share, prepend=-1))
        return {"share": share[first], "packed": [_pack(x) for x in np.split(numbers, first[1:])]}

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for packed in batch["packed"]:
                held.append(_unpack(packed.as_buffer()))
                size += len(held[-1])
                if size > HELD:
                    held = [_added(held)]
                    size = len(held[0]) // 2  # so that many different ones aren't sorted again for each row
        numbers = _added(held)
        numbers = numbers[numbers & np.uint64(MOST) >= min(least, MOST)]
        values = (numbers >> np.uint64(COUNT_BITS)) + np.uint64(key[0].as_py() << SHARE_BITS)
        yield pa.RecordBatch.from_pydict({"fingerprint": values.view(np.int64), "count": (numbers & np.uint64(MOST)).view(np.int64)})

    return map_batches(df, "share int, packed binary", count).groupBy("share").applyInArrow(add, "fingerprint long, count long")


def _added(parts: list[np.ndarray]) -> np.ndarray:
    """Numbers of fingerprint and count, sorted, with the counts of equal fingerprints added up."""
    numbers = np.sort(np.concatenate(parts))
    values = numbers >> np.uint64(COUNT_BITS)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    counts = np.minimum(np.add.reduceat(numbers & np.uint64(MOST), first), np.uint64(MOST))
    return values[first] << np.uint64(COUNT_BITS) | counts


def _pack(numbers: np.ndarray) -> bytes:
    """Steps from each fingerprint to the next and counts, with equal digits together: mostly zeros, which compress well."""
    values = numbers >> np.uint64(COUNT_BITS) & np.uint64((1 << SHARE_BITS) - 1)
    both = np.stack([np.diff(values, prepend=np.uint64(0)), numbers & np.uint64(MOST)]).astype("<u4")
    return both.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes()


def _unpack(packed: pa.Buffer) -> np.ndarray:
    digits = np.frombuffer(packed, np.uint8).reshape(2, 4, -1).transpose(0, 2, 1)
    steps, counts = np.ascontiguousarray(digits).view("<u4")[..., 0].astype(np.uint64)
    return np.cumsum(steps, dtype=np.uint64) << np.uint64(COUNT_BITS) | counts
