"""Version history of slowly changing records and lookups of the version in force."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2(
    records: DataFrame,
    key: str,
    order: Sequence[str],
    tracked: Sequence[str],
    valid_from: str,
) -> DataFrame:
    """Type-2 history: a new version whenever a tracked column differs from the record before.

    NULLs are equal to each other.  The first column of ``order`` names the run that delivered a record.
    Changes are found within each run first; the runs of a key are then compared by one summary
    row each, which says how many versions came before and when the next one begins.  Records
    of a frequent key are thus spread over as many tasks as it has runs.
    """
    run, *inside = order
    within = Window.partitionBy(key, run).orderBy(*inside or [F.lit(0)])
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values, start = F.struct(*tracked), F.struct(F.col(valid_from).alias("at"))
    changes = (
        records.select(key, *dict.fromkeys([*order, valid_from]), values.alias("__values"))
        .withColumn("__before", F.lag("__values").over(within))
        .withColumn("__last", F.last("__values").over(whole))
        # A run's first record is kept until it is known how the run before ended.
        .where(F.col("__before").isNull() | ~F.col("__values").eqNullSafe(F.col("__before")))
        .select(key, F.col(run).alias("__run"), "__values", "__last", start.alias("__start"), F.row_number().over(within).alias("__step"))
    )
    first = F.col("__step") == 1
    runs = changes.groupBy(key, "__run").agg(
        F.max(F.when(first, F.col("__values"))).alias("__first"),
        F.max("__last").alias("__last"),
        F.max(F.when(first, F.col("__start"))).alias("__first_start"),
        F.max(F.when(F.col("__step") == 2, F.col("__start"))).alias("__second_start"),
        F.count(F.lit(1)).alias("__steps"),
    )
    by_run = Window.partitionBy(key).orderBy("__run")
    opens = ~F.col("__first").eqNullSafe(F.lag("__last").over(by_run))
    summary = (
        runs.withColumn("__opens", opens)
        .withColumn("__new", F.col("__steps") - F.when(F.col("__opens"), 0).otherwise(1))
        .withColumn("__begins", F.when(F.col("__opens"), F.col("__first_start")).otherwise(F.col("__second_start")))
        .select(
            key, "__run", "__opens", (F.sum("__new").over(by_run) - F.col("__steps")).alias("__offset"),
            F.first("__begins", ignorenulls=True).over(by_run.rowsBetween(1, Window.unboundedFollowing)).alias("__next_run"),
        )
    )
    after = F.coalesce(F.lead("__start").over(Window.partitionBy(key, "__run").orderBy("__step")), F.col("__next_run"))
    return (
        changes.drop("__last").join(summary, [key, "__run"])
        .where(F.col("__opens") | (F.col("__step") > 1))
        .select(
            key, (F.col("__offset") + F.col("__step")).cast("int").alias("version"), "__values.*",
            F.col("__start.at").alias("valid_from"), after["at"].alias("valid_to"), after.isNull().alias("is_current"),
        )
    )


def version_in_force(facts: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Attach the highest version whose [valid_from, valid_to) holds ``at`` (NULL when none).

    Late records can make validity ranges overlap, so versions are looked up once for each
    distinct key and instant.  The result is joined back by both, which keeps one
    row per fact and spreads the facts of a hot key.
    """
    moments = facts.select(F.col(key).alias("__k"), F.col(at).alias("__at")).distinct()
    v = versions.select(
        F.col(key).alias("__versioned"), F.col("version").alias("__version"),
        F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
    )
    cond = (
        (F.col("__k") == F.col("__versioned"))
        & (F.col("__from") <= F.col("__at"))
        & (F.col("__to").isNull() | (F.col("__at") < F.col("__to")))
    )
    held = moments.join(v, cond).groupBy("__k", "__at").agg(F.max("__version").alias("__version"))
    return facts.join(held, (F.col(key) == F.col("__k")) & (F.col(at) == F.col("__at")), "left").drop("__k", "__at")
