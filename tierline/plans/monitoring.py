"""Reports over stored check logs, landed records and silver tables, to find trouble early.

They answer when a rule began to fail, which rejected entities still wait for a repair, how the
source's fields changed, and where silver no longer says what its documents say.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.text import as_text, describe, key_text
from tierline.plans.model import SILVER_CART_ITEMS, SILVER_CARTS, SILVER_PRODUCTS
from tierline.plans.rules import CARTS, ITEMS, PRODUCTS
from tierline.plans.silver import exploded_lines, merge_lines, project_carts, project_products
from tierline.session import configure, ensure_checkpoint_dir
from tierline.sources.envelopes import classify
from tierline.sources.tables import read_documents, read_input

RULE = ["target_table", "rule_name"]


# --- check logs ------------------------------------------------------------------


def known_runs(log: DataFrame) -> DataFrame:
    """The distinct runs of a check log, numbered from 1 in text order.  One row for each run."""
    order = Window.orderBy("run_id")
    return log.select("run_id").distinct().select("run_id", F.row_number().over(order).alias("run_no"))


def quality_trend_of(log: DataFrame) -> DataFrame:
    """For every known run and every rule of the log, how many entities broke it, zeros included.

    A run that was checked again counts each entity once; all violations without an entity
    count as one more.  ``starts`` marks a rule that fails after a run without violations.
    """
    runs = known_runs(log)
    total = runs.count()
    found = log.groupBy("run_id", *RULE).agg(
        (F.count_distinct("entity_key") + F.max(F.col("entity_key").isNull().cast("int"))).alias("found")
    )
    # Every rule gets all run numbers, then the runs and what they found are looked up.
    rules = log.select(*RULE).distinct().withColumn("run_no", F.explode(F.sequence(F.lit(1), F.lit(total)) if total else F.array()))
    grid = rules.join(runs, "run_no").join(found, ["run_id", *RULE], "left")
    violations = F.coalesce("found", F.lit(0)).cast("bigint")
    before = F.lag(violations).over(Window.partitionBy(*RULE).orderBy("run_no"))
    return grid.select("run_id", *RULE, violations.alias("violations"), F.coalesce((violations > 0) & (before == 0), F.lit(False)).alias("starts"))


def reject_episodes_of(log: DataFrame) -> DataFrame:
    """Unbroken stretches of known runs in which the same entity was rejected by the same rule.

    Days without any log row are no runs, so they end nothing.  Open episodes reach the last known run.
    """
    entity = [*RULE, "entity_key"]
    runs = known_runs(log)
    numbered = runs.withColumn("is_last", F.lead("run_id").over(Window.orderBy("run_id")).isNull())
    rejects = log.where((F.col("severity") == "reject") & F.col("entity_key").isNotNull()).select("run_id", *entity)
    # Within a stretch, run numbers rise as fast as the entity's own rejects.
    own = F.row_number().over(Window.partitionBy(*entity).orderBy("run_no"))
    stretches = rejects.join(numbered, "run_id").distinct().withColumn("stretch", F.col("run_no") - own)
    return stretches.groupBy(*entity, "stretch").agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).alias("runs"), F.max("is_last").alias("is_open"),
    ).drop("stretch")


def quality_trend(spark: SparkSession, base: str) -> DataFrame:
    """Violations per run and rule over the stored check log, to see when a rule starts failing."""
    configure(spark)
    return quality_trend_of(read_input(spark, base, "shop_check_log"))


def reject_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Since when each quarantined entity has failed its rule, and whether it still does."""
    configure(spark)
    return reject_episodes_of(read_input(spark, base, "shop_check_log"))


# --- fields of the source ----------------------------------------------------------

NODE = "struct<path: string, value: variant>"


def json_type(value: Column) -> Column:
    """Object, array, string, number, boolean or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .otherwise("number")
    )


def _children(path: Column, value: Column) -> Column:
    """The fields of an object or the elements of an array, each with its path."""
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    prefix = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    elements = F.try_variant_get(value, "$", "array<variant>")
    named = F.transform(fields, lambda x: F.struct(F.concat(prefix, x["key"]).alias("path"), x["value"].alias("value")))
    listed = F.transform(elements, lambda x: F.struct(F.concat(path, F.lit("[]")).alias("path"), x.alias("value")))
    return F.coalesce(named, listed, F.array().cast(f"array<{NODE}>"))


def field_history(records: DataFrame) -> DataFrame:
    """Every path and JSON type that occurs in records of unknown shape, with its first and last run.

    ``records`` has entity, run_id and record (a VARIANT).  Each pass goes one level deeper in all
    records at once and keeps what is left to open, until nothing is.  A record counts
    once for each path and type, so the counts add up before they are shuffled.
    """
    spark = records.sparkSession
    spark.sparkContext.setCheckpointDir(ensure_checkpoint_dir(spark))
    level = records.select("entity", "run_id", F.array(F.struct(F.lit("").alias("path"), F.col("record").alias("value"))).alias("nodes"))
    history = None
    while True:
        opened = level.select("entity", "run_id", F.flatten(F.transform("nodes", lambda x: _children(x["path"], x["value"]))).alias("nodes"))
        level = opened.where(F.size("nodes") > 0).checkpoint()
        if level.isEmpty():
            break
        seen = F.array_distinct(F.transform("nodes", lambda x: F.struct(x["path"].alias("path"), json_type(x["value"]).alias("json_type"))))
        found = level.select("entity", "run_id", F.inline(seen)).groupBy("entity", "path", "json_type").agg(
            F.count(F.lit(1)).alias("records"), F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id")
        )
        history = found if history is None else history.unionByName(found)
    if history is None:
        return spark.createDataFrame([], "entity string, path string, json_type string, records bigint, first_run_id string, last_run_id string")
    # A field name may hold a dot, so a path can turn up on two levels.
    return history.groupBy("entity", "path", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_run_id").alias("first_run_id"), F.max("last_run_id").alias("last_run_id")
    )


def source_schema_history(spark: SparkSession, base: str) -> DataFrame:
    """Fields of the landed records by JSON type and run, to catch a changed source contract before it breaks typing."""
    configure(spark)
    files = classify(read_documents(spark, base, "landing_files"))
    return field_history(files.select("entity", "run_id", F.explode("records").alias("record")))


# --- silver against its documents ------------------------------------------------------


def compare_rows(expected: DataFrame, actual: DataFrame, keys: Sequence[str], columns: Sequence[str], how: str = "left") -> DataFrame:
    """Differences between two tables by key: ``stale`` columns, ``missing`` rows and, with ``how="full"``, ``dropped`` ones.

    NULL equals only NULL.  Rows with a NULL key are left out.
    """
    def side(table: DataFrame, name: str) -> DataFrame:
        whole = F.struct(*[F.col(c) for c in columns]).alias(name)
        return table.dropna(subset=list(keys)).select(*keys, whole)

    def finding(column: str, problem: str, details: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem"), details.alias("details"))

    new, old = F.col("__new"), F.col("__old")
    stale = [
        F.when(~new[c].eqNullSafe(old[c]), finding(c, "stale", describe(("document", as_text(new[c])), ("silver", as_text(old[c])))))
        for c in columns
    ]
    findings = (
        F.when(old.isNull(), F.array(finding("*", "missing", F.lit("only the document has it"))))
        .when(new.isNull(), F.array(finding("*", "dropped", F.lit("the document no longer has it"))))
        .otherwise(F.filter(F.array(*stale), lambda x: x.isNotNull()))
    )
    both = side(expected, "__new").join(side(actual, "__old"), list(keys), how)
    return both.select(*keys, F.inline(findings))


def silver_drift_of(product_docs: DataFrame, cart_docs: DataFrame, products: DataFrame, carts: DataFrame, lines: DataFrame) -> DataFrame:
    """Where the typed tables differ from the documents they come from.

    A silver line counts as dropped only if its cart has a document, as that is what no longer holds it.
    """
    def named(target: str, findings: DataFrame, *keys: str) -> DataFrame:
        return findings.select(F.lit(target).alias("target_table"), key_text(*keys).alias("entity_key"), "column_name", "problem", "details")

    def values(spec) -> list[str]:
        return [c for c in spec.columns if c not in (*spec.keys, "transformed_at")]

    typed_carts = project_carts(cart_docs)
    found = compare_rows(merge_lines(exploded_lines(cart_docs)), lines, ["cart_id", "product_id"], values(SILVER_CART_ITEMS), "full")
    gone = F.col("problem") == "dropped"
    known = found.where(gone).join(typed_carts.select("cart_id").distinct(), "cart_id", "left_semi")
    return (
        named(PRODUCTS, compare_rows(project_products(product_docs), products, ["product_id"], values(SILVER_PRODUCTS)), "product_id")
        .unionByName(named(CARTS, compare_rows(typed_carts, carts, ["cart_id"], values(SILVER_CARTS)), "cart_id"))
        .unionByName(named(ITEMS, found.where(~gone), "cart_id", "product_id"))
        .unionByName(named(ITEMS, known, "cart_id", "product_id"))
        .distinct()  # silver lines may be stored twice
    )


def silver_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stale values, missing rows and dropped cart lines in the silver tables."""
    configure(spark)
    return silver_drift_of(
        read_documents(spark, base, "product_docs"), read_documents(spark, base, "cart_docs"),
        *[read_input(spark, base, name) for name in ("shop_products", "shop_carts", "shop_cart_lines")],
    )


# Check SQL (DuckDB) for the reports over check logs, with subqueries in place of windows.
QUALITY_TREND_SQL = """
WITH runs AS (SELECT run_id, (SELECT max(b.run_id) FROM shop_check_log b WHERE b.run_id < a.run_id) AS previous
              FROM (SELECT DISTINCT run_id FROM shop_check_log) a),
rules AS (SELECT DISTINCT target_table, rule_name FROM shop_check_log),
found AS (SELECT run_id, target_table, rule_name, count(DISTINCT coalesce('k' || entity_key, '')) AS n
          FROM shop_check_log GROUP BY ALL)
SELECT r.run_id, q.target_table, q.rule_name, CAST(coalesce(f.n, 0) AS BIGINT) AS violations,
       r.previous IS NOT NULL AND f.n IS NOT NULL AND p.n IS NULL AS starts
FROM runs r CROSS JOIN rules q
LEFT JOIN found f ON f.run_id = r.run_id AND f.target_table = q.target_table AND f.rule_name = q.rule_name
LEFT JOIN found p ON p.run_id = r.previous AND p.target_table = q.target_table AND p.rule_name = q.rule_name
"""

REJECT_EPISODES_SQL = """
WITH runs AS (SELECT a.run_id, max(b.run_id) AS previous
              FROM (SELECT DISTINCT run_id FROM shop_check_log) a
              LEFT JOIN (SELECT DISTINCT run_id FROM shop_check_log) b ON b.run_id < a.run_id GROUP BY a.run_id),
rejects AS (SELECT DISTINCT run_id, target_table, rule_name, entity_key FROM shop_check_log
            WHERE severity = 'reject' AND entity_key IS NOT NULL),
firsts AS (SELECT r.* FROM rejects r JOIN runs USING (run_id)
           ANTI JOIN rejects p ON p.run_id = runs.previous AND p.target_table = r.target_table
                               AND p.rule_name = r.rule_name AND p.entity_key = r.entity_key)
SELECT f.target_table, f.rule_name, f.entity_key, f.run_id AS first_run_id, max(r.run_id) AS last_run_id,
       CAST(count(*) AS BIGINT) AS runs, max(r.run_id) = (SELECT max(run_id) FROM shop_check_log) AS is_open
FROM rejects r ASOF JOIN firsts f ON f.target_table = r.target_table AND f.rule_name = r.rule_name
                                  AND f.entity_key = r.entity_key AND r.run_id >= f.run_id
GROUP BY ALL
"""
