"""Counting of fingerprints over all rows of a table."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tierline.llm import fingerprints
from tierline.llm.fingerprints import COUNTED, count_fingerprints, mix


@pytest.mark.parametrize("least", [1, 3])
def test_counts_over_all_rows(spark, least):
    rows = [(i * i % 97,) for i in range(3000)]

    def find(batch: pa.RecordBatch):
        found = mix(batch["n"].to_numpy().astype(np.uint64))
        return [found[:100], found[100:], found[:0]]

    df = spark.createDataFrame(rows, "n long").repartition(5)
    truth = Counter(int(x) & COUNTED for x in mix(np.array(rows, np.uint64)[:, 0]))
    got = {r["fingerprint"]: r["count"] for r in count_fingerprints(df, find, least).collect()}
    assert got == {k: n for k, n in truth.items() if n >= least}
    assert count_fingerprints(df.limit(0), find, least).collect() == []


def test_packed_counts_are_small():
    """A million fingerprints take less than half of the eight bytes that each has."""
    values = np.unique(mix(np.arange(1_000_000, dtype=np.uint64)) & np.uint64(COUNTED))
    numbers = fingerprints._added([values << np.uint64(fingerprints.COUNT_BITS) | np.uint64(1)] * 2)
    share = numbers >> np.uint64(fingerprints.COUNT_BITS + fingerprints.SHARE_BITS)
    parts = np.split(numbers, np.flatnonzero(np.diff(share)) + 1)
    packed = [fingerprints._pack(x) for x in parts]
    assert len(pa.compress(b"".join(packed), "lz4", asbytes=True)) < 4 * len(values)
    inside = np.uint64((1 << fingerprints.COUNT_BITS + fingerprints.SHARE_BITS) - 1)
    assert all((fingerprints._unpack(pa.py_buffer(p)) == x & inside).all() for p, x in zip(packed, parts))
