"""Declarative quality rules, evaluated as Spark jobs.

A rule returns violations with four text columns: ``rule_name``,
``severity``, ``entity_key`` and ``details``; no rows means the rule passes.
A rule is written as the condition for a *violation*, so a condition that
evaluates to NULL is no violation.

Row rules over the same frame are fused into one pass: each rule becomes a
conditional struct, and ``explode(filter(array(...)))`` emits one row per
rule that fires.  Catalyst does not merge the branches of a UNION ALL, so
fusing here saves one scan of the table per rule.  Rules that need their own
aggregation or join (emptiness, duplicate keys, rates, reconciliation) are
frame rules and are added by ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VIOLATION_DDL = "rule_name string, severity string, entity_key string, details string"
VIOLATION_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("rule_name", "severity", "entity_key", "details")]
)
VIOLATION_COLUMNS = [f.name for f in VIOLATION_SCHEMA.fields]
SEVERITIES = ("blocking", "reject", "warning")


@dataclass(frozen=True)
class Context:
    """Values a rule may depend on besides the tables (the run's instant)."""

    as_of: str

    @property
    def now(self) -> Column:
        return F.lit(self.as_of).cast("timestamp")


@dataclass(frozen=True)
class RowRule:
    """A per-row condition over a named frame; one violation per matching row."""

    name: str
    severity: str
    target: str
    frame: str
    condition: Callable[[Context], Column]
    key: Callable[[Context], Column]
    details: Callable[[Context], Column]

    def violation(self, ctx: Context) -> Column:
        return F.struct(
            F.lit(self.name).alias("rule_name"),
            F.lit(self.severity).alias("severity"),
            self.key(ctx).cast("string").alias("entity_key"),
            self.details(ctx).cast("string").alias("details"),
        )


@dataclass(frozen=True)
class FrameRule:
    """A rule computed by its own query over the tables."""

    name: str
    severity: str
    target: str
    build: Callable[[Mapping[str, DataFrame], Context], DataFrame]


Rule = RowRule | FrameRule


def violations_frame(df: DataFrame, name: str, severity: str, key: Column, details: Column) -> DataFrame:
    """Shape matching rows as violations."""
    return df.select(
        F.lit(name).alias("rule_name"),
        F.lit(severity).alias("severity"),
        key.cast("string").alias("entity_key"),
        details.cast("string").alias("details"),
    )


def not_empty(df: DataFrame, name: str, severity: str, details: str) -> DataFrame:
    """One violation when ``df`` has no rows; reads at most one row."""
    n = df.select(F.lit(1).alias("one")).limit(1).groupBy().count()
    return violations_frame(
        n.where(F.col("count") == 0), name, severity, F.lit(None), F.lit(details)
    )


def duplicate_keys(df: DataFrame, cols: list[str], name: str, severity: str) -> DataFrame:
    """One violation per key value held by more than one row."""
    counts = df.groupBy(*cols).count().where(F.col("count") > 1)
    key = F.concat_ws("/", *[F.col(c).cast("string") for c in cols])
    details = F.concat(F.col("count").cast("string"), F.lit(" rows share this value"))
    return violations_frame(counts, name, severity, key, details)


def orphans(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``child`` whose key has no row in ``parent`` (anti join)."""
    return child.join(parent.select(*keys), keys, "left_anti")


def evaluate_rows(frame: DataFrame, rules: Iterable[RowRule], ctx: Context) -> DataFrame:
    """Fused evaluation: every row rule over ``frame`` in one pass."""
    rules = list(rules)
    if not rules:
        return frame.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    fired = F.array(*[F.when(r.condition(ctx), r.violation(ctx)) for r in rules])
    return frame.select(F.explode(F.filter(fired, lambda v: v.isNotNull())).alias("v")).select(
        *[F.col(f"v.{c}").alias(c) for c in VIOLATION_COLUMNS]
    )


def evaluate_one(rule: Rule, frames: Mapping[str, DataFrame], tables: Mapping[str, DataFrame], ctx: Context) -> DataFrame:
    """Violations of a single rule."""
    if isinstance(rule, FrameRule):
        return rule.build(tables, ctx).select(*VIOLATION_COLUMNS)
    df = frames[rule.frame]
    return violations_frame(
        df.where(rule.condition(ctx)), rule.name, rule.severity, rule.key(ctx), rule.details(ctx)
    )


def run_checks(
    rules: Iterable[Rule],
    frames: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
    ctx: Context,
) -> DataFrame:
    """All violations of a rule set: fused row rules per frame, then frame rules."""
    rules = list(rules)
    parts: list[DataFrame] = []
    by_frame: dict[str, list[RowRule]] = {}
    for r in rules:
        if isinstance(r, RowRule):
            by_frame.setdefault(r.frame, []).append(r)
    for frame_name, frame_rules in by_frame.items():
        parts.append(evaluate_rows(frames[frame_name], frame_rules, ctx))
    for r in rules:
        if isinstance(r, FrameRule):
            parts.append(r.build(tables, ctx).select(*VIOLATION_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sql_rule(spark: SparkSession, name: str, severity: str, target: str, sql: str) -> FrameRule:
    """A user rule written as SQL over temporary views of the tables.

    The query must return exactly the four violation columns; its shape is
    checked when the rule is declared, its rows when the rule set runs.
    """
    if severity not in SEVERITIES:
        raise ValueError(f"severity must be one of {SEVERITIES}, got {severity!r}")
    shape = spark.sql(sql).schema
    names = [f.name for f in shape.fields]
    if names != VIOLATION_COLUMNS:
        raise ValueError(f"rule {name!r} must return {VIOLATION_COLUMNS}, got {names}")

    def build(tables: Mapping[str, DataFrame], ctx: Context) -> DataFrame:
        for view, df in tables.items():
            df.createOrReplaceTempView(view)
        return spark.sql(sql).select(*[F.col(c).cast("string").alias(c) for c in VIOLATION_COLUMNS])

    return FrameRule(name, severity, target, build)


def summarize(violations: DataFrame, row_counts: DataFrame, targets: list[str]) -> DataFrame:
    """Per target table: total rows, blocking, reject and warning counts, reject rate, and the
    sorted distinct names of the blocking rules that fired (at most as many as there are rules).

    ``violations`` carries ``target_table``; ``row_counts`` has
    ``target_table, total_rows``.  One aggregation over their union, so no
    join is needed; every listed target gets a row.
    """
    spark = violations.sparkSession
    zeros = spark.createDataFrame([(t,) for t in targets], "target_table string").select(
        "target_table", *[F.lit(0).cast("bigint").alias(c) for c in ("total_rows", "blocking", "rejects", "warnings")],
        F.lit(None).cast("string").alias("blocking_rule"),
    )
    sev = F.col("severity")
    counted = violations.select(
        "target_table",
        F.lit(0).cast("bigint").alias("total_rows"),
        (sev == "blocking").cast("bigint").alias("blocking"),
        (sev == "reject").cast("bigint").alias("rejects"),
        (sev == "warning").cast("bigint").alias("warnings"),
        F.when(sev == "blocking", F.col("rule_name")).alias("blocking_rule"),
    )
    rows = row_counts.select(
        "target_table", F.col("total_rows").cast("bigint"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("blocking", "rejects", "warnings")],
        F.lit(None).cast("string").alias("blocking_rule"),
    )
    agg = zeros.unionByName(counted).unionByName(rows).groupBy("target_table").agg(
        *[F.sum(c).alias(c) for c in ("total_rows", "blocking", "rejects", "warnings")],
        F.sort_array(F.collect_set("blocking_rule")).alias("blocking_rules"),
    )
    rate = F.when(
        F.col("total_rows") > 0,
        F.round(F.col("rejects").cast("decimal(20,0)") / F.col("total_rows").cast("decimal(20,0)"), 4),
    ).otherwise(F.lit(0))
    return agg.select(
        "target_table", "total_rows", "blocking", "rejects", "warnings",
        rate.cast("decimal(10,4)").alias("reject_rate"), "blocking_rules",
    )


def gate(summary: DataFrame, threshold: float | Decimal = Decimal("0.05")) -> DataFrame:
    """Verdict per table: any blocking rule fails; else a reject rate strictly
    above ``threshold`` (unrounded) fails; warnings never fail."""
    limit = F.lit(Decimal(str(threshold))).cast("decimal(20,10)")
    over = (F.col("total_rows") > 0) & (
        F.col("rejects").cast("decimal(38,0)") > F.col("total_rows").cast("decimal(38,0)") * limit
    )
    verdict = (
        F.when(F.size("blocking_rules") > 0, F.lit("fail_blocking"))
        .when(over, F.lit("fail_rate"))
        .otherwise(F.lit("pass"))
    )
    return summary.withColumn("verdict", verdict)


class QualityGateFailed(RuntimeError):
    """Raised after the audit rows are written, when a table fails its gate."""

    def __init__(self, target: str, verdict: str, rules: list[str], rate):
        self.target, self.verdict, self.rules, self.rate = target, verdict, rules, rate
        if verdict == "fail_blocking":
            msg = f"{target}: blocking rules failed: {', '.join(rules)}"
        else:
            msg = f"{target}: reject rate {rate} above threshold"
        super().__init__(msg)


def spelling_variants(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that differ only by letter case or surrounding white space.

    One row per stored spelling whose normalised form has two or more
    spellings, with its row count.  Rows are counted per spelling first (with
    map-side combine), so the grouping that follows only sees distinct
    spellings.
    """
    from pyspark.sql import Window

    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    norm = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    w = Window.partitionBy("normalized")
    return (
        counts.withColumn("normalized", norm)
        .withColumn("spellings", F.count(F.lit(1)).over(w))
        .where(F.col("spellings") > 1)
        .select("normalized", F.col(col).alias("variant"), F.col("rows").cast("bigint").alias("rows"),
                F.col("spellings").cast("bigint").alias("spellings"))
    )
