"""Merges that rewrite only part of a stored table."""

import os

from pyspark.sql import functions as F

from conftest import rows
from tierline.operators.merge import upsert
from tierline.sources.tables import TableSpec, Warehouse

SPEC = TableSpec("stock", "sku string, shop int, pieces int", keys=("sku", "shop"), required=("sku",))


def files(root) -> dict[str, set[str]]:
    """Data files by partition folder."""
    return {folder: {n for n in names if n.endswith(".parquet")} for folder, _, names in os.walk(root) if "key_bucket=" in folder}


def test_a_small_change_leaves_other_partitions_as_they_were(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    n = F.col("id")
    start = spark.range(1000).select(F.concat(F.lit("s"), n).alias("sku"), (n % 3).cast("int").alias("shop"), n.cast("int").alias("pieces"))

    def merge(source, **more):
        return wh.merge_touched(source, SPEC, lambda old, new: upsert(old, new, SPEC.keys), "now", **more)

    assert rows(merge(start.limit(0), initial=start, buckets=64).collect()) == rows(start.collect())
    before = files(tmp_path)
    # One percent of the keys; one of them is new, and one takes a NULL.
    changes = start.where(F.col("pieces") % 111 == 5).withColumn("pieces", F.lit(-1)).unionByName(
        spark.createDataFrame([("new", 1, 7), ("s1", 1, None)], SPEC.schema))
    want = rows(upsert(start, changes, SPEC.keys).collect())
    for _ in range(2):
        assert rows(merge(changes).collect()) == want
    after = files(tmp_path)
    same = [folder for folder in before if after[folder] == before[folder]]
    assert len(before) == 64 and 64 - changes.count() <= len(same) < 64


def test_a_table_that_starts_empty(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = spark.createDataFrame([("a", 1, 2)], SPEC.schema)
    for _ in range(2):
        got = wh.merge_touched(first, SPEC, lambda old, new: upsert(old, new, SPEC.keys), "now")
        assert rows(got.collect()) == [("a", 1, 2)]
