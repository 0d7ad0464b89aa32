"""Approximate and frequency operators for very large line tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's mergeable percentile sketch; both aggregate partially on every
partition, so a hot group costs no more than a cold one.  Heavy hitters are
counted exactly per item with map-side combine; only the grand total (one
number) is brought to the driver to turn counts into shares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """Per group, an HLL++ estimate of the distinct values of each column.

    ``cols`` maps output name to input column; ``rsd`` is the relative
    standard deviation (0.01 keeps a 5% bound at five standard deviations).
    """
    return df.groupBy(*by).agg(
        *[F.approx_count_distinct(c, rsd).cast("double").alias(name) for name, c in cols.items()]
    )


def quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a column: one row per ``q`` with its value.

    Rank error is at most 1/``accuracy`` of the rows.
    """
    est = df.agg(F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value")


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Items holding at least ``min_share`` of all rows, with their share.

    Counts are exact; the threshold is compared on integers.
    """
    from fractions import Fraction

    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{col} {dict(df.dtypes)[col]}, approx_share double")
    share = Fraction(str(min_share))
    need = math.ceil(Fraction(total) * share)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= need).select(
        col, (F.col("n").cast("double") / F.lit(float(total))).alias("approx_share")
    )


def frequent_pairs(baskets: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """Unordered item pairs that occur together in at least ``min_baskets`` baskets.

    A-priori pruning first: a pair can only be frequent if both items are,
    so baskets are cut down to frequent items before they are joined with
    themselves on the basket id.  Each basket only pairs its own frequent
    items, and adaptive execution splits an oversized basket's partition.
    """
    distinct = baskets.select(basket, item).where(F.col(basket).isNotNull() & F.col(item).isNotNull()).distinct()
    frequent = distinct.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    kept = distinct.join(frequent.select(item), item, "left_semi")
    a = kept.select(F.col(basket), F.col(item).alias("item_a"))
    b = kept.select(F.col(basket), F.col(item).alias("item_b"))
    pairs = a.join(b, basket).where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).where(
        F.col("baskets") >= min_baskets
    )
