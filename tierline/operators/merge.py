"""Keyed merges for tables stored as plain files.

``upsert`` inserts new keys, replaces matched rows and never deletes.  It is a
full outer join on the key with presence flags, so a NULL arriving in the
source replaces an old value (``coalesce`` would keep the old one).
``latest_per_key`` picks the last version of each key by an ordering, as a
``max`` over a struct: it aggregates partially before the shuffle, so a key
repeated in a third of the input never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.sources.tables import unique_checked


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    update: Iterable[str] | None = None,
    stamp_col: str | None = None,
    stamp: Column | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``.

    - A key only in ``target`` keeps its row.
    - A key only in ``source`` is inserted with the source's columns.
    - A key in both takes the columns listed in ``update`` (all when None)
      from the source and keeps the others from the target.
    - ``stamp_col`` is set to ``stamp`` on every inserted or matched row.

    With ``check_unique`` (the default) the job fails if either side repeats
    a key; the check rides on the join's own partitioning by the key.
    """
    keys = list(keys)
    columns = list(columns or target.columns)
    values = [c for c in columns if c not in keys]
    refreshed = set(values if update is None else update)
    src_cols = set(source.columns)

    t = target.select(
        *keys,
        *[F.col(c).alias(f"t__{c}") for c in values],
        F.lit(True).alias("t__present"),
    )
    s = source.select(
        *keys,
        *[F.col(c).alias(f"s__{c}") for c in values if c in src_cols],
        F.lit(True).alias("s__present"),
    )
    if check_unique:
        t = unique_checked(t, keys, "upsert target")
        s = unique_checked(s, keys, "upsert source")
    joined = t.join(s, keys, "full")
    in_s = F.col("s__present").isNotNull()
    in_t = F.col("t__present").isNotNull()

    out: list[Column] = [F.col(k) for k in keys]
    for c in values:
        old = F.col(f"t__{c}")
        if c == stamp_col and stamp is not None:
            expr = F.when(in_s, stamp).otherwise(old)
        elif c not in src_cols:
            expr = old
        elif c in refreshed:
            expr = F.when(in_s, F.col(f"s__{c}")).otherwise(old)
        else:
            expr = F.when(in_t, old).otherwise(F.col(f"s__{c}"))
        out.append(expr.alias(c))
    return joined.select(*out)


def facts_by_key(df: DataFrame, key: str, **facts: Column) -> DataFrame:
    """One row per key with the given aggregates, to look up in a table where some keys are hot.

    Grouped by the key itself, the rows would come out partitioned as the join needs them, and
    the join would read them without a shuffle of its own.  Adaptive execution only splits a
    hot key if both sides of the join are shuffled for it, so the key is grouped inside a struct.
    """
    rows = df.groupBy(F.struct(key).alias("__key")).agg(*[value.alias(name) for name, value in facts.items()])
    return rows.select(F.col("__key")[key].alias(key), *facts)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the values of the row that sorts last by ``order``."""
    w = F.max(
        F.struct(
            *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
            *[F.col(c).alias(c) for c in values],
        )
    )
    return df.groupBy(*keys).agg(w.alias("__last")).select(
        *keys, *[F.col(f"__last.{c}").alias(c) for c in values]
    )
