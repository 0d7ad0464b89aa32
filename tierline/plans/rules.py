"""The 21 retail quality rules, the per-table check jobs and the gate.

Rules on ``silver_products`` and ``silver_carts`` are row conditions on the
table itself, plus emptiness, SKU uniqueness and brand completeness.  Rules on
``silver_cart_items`` run on the line table enriched once with two flags
from the dimension tables: whether the product exists and the header's user
(one left join on ``product_id``, one on ``cart_id``).  Header totals are
reconciled against line sums aggregated per cart *before* the join.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import as_text, describe, key_text, quoted, strip_spaces
from tierline.operators.merge import facts_by_key
from tierline.operators.quality import (
    Context,
    FrameRule,
    QualityGateFailed,
    RowRule,
    Rule,
    duplicate_keys,
    evaluate_one,
    gate,
    run_checks,
    sql_rule,
    summarize,
)
from tierline.plans.model import (
    DEFAULT_AS_OF,
    DEFAULT_RUN_ID,
    QUALITY_CHECK_LOG,
    QUALITY_REJECTS,
    SILVER_INPUTS,
)
from tierline.session import configure
from tierline.sources.tables import Warehouse, dataset_warehouse, read_input

LOG = logging.getLogger(__name__)
PRODUCTS, CARTS, ITEMS = "silver_products", "silver_carts", "silver_cart_items"
TARGETS = [PRODUCTS, CARTS, ITEMS]
REJECT_THRESHOLD = "0.05"

c = F.col


def product_key(ctx: Context):
    """Entity key of a product: its id as text."""
    return c("product_id")


def cart_key(ctx: Context):
    """Entity key of a cart: its id as text."""
    return c("cart_id")


def line_key(ctx: Context):
    """Entity key of a cart line: 'cart/product'."""
    return key_text("cart_id", "product_id")


# --- rules on silver_products ----------------------------------------------------


def _brand_rate(ctx: Context):
    """Share of NULL brands in percent, one decimal, half away from zero."""
    return F.round(c("null_brands").cast("decimal(20,0)") * 100 / c("rows").cast("decimal(20,0)"), 1)


def duplicate_skus(tables: Mapping[str, DataFrame], ctx: Context) -> DataFrame:
    skus = tables[PRODUCTS].where(c("sku").isNotNull() & (strip_spaces("sku") != ""))
    return duplicate_keys(skus.select("sku"), ["sku"], "products_sku_unique", "reject")


PRODUCT_RULES: list[Rule] = [
    RowRule(
        "products_not_empty", "blocking", PRODUCTS, "product_stats",
        lambda ctx: c("rows") == 0,
        lambda ctx: F.lit(None),
        lambda ctx: F.lit("silver_products has no rows"),
    ),
    RowRule(
        "products_mandatory_not_blank", "reject", PRODUCTS, "products",
        lambda ctx: (strip_spaces("title") == "") | (strip_spaces("category") == ""),
        product_key,
        lambda ctx: describe(("title", quoted("title")), ("category", quoted("category"))),
    ),
    FrameRule("products_sku_unique", "reject", PRODUCTS, duplicate_skus),
    RowRule(
        "products_domain_valid", "reject", PRODUCTS, "products",
        lambda ctx: (c("price") < 0)
        | (c("discount_percentage") < 0) | (c("discount_percentage") > 100)
        | (c("rating") < 0) | (c("rating") > 5)
        | (c("stock") < 0)
        | (c("minimum_order_quantity") <= 0),
        product_key,
        lambda ctx: describe(
            ("price", as_text("price")), ("discount", as_text("discount_percentage")),
            ("rating", as_text("rating")), ("stock", as_text("stock")),
            ("min_order", as_text("minimum_order_quantity")),
        ),
    ),
    RowRule(
        "products_stock_status_coherent", "reject", PRODUCTS, "products",
        lambda ctx: ((c("availability_status") == "Out of Stock") & (c("stock") > 0))
        | ((c("stock") == 0) & (c("availability_status") != "Out of Stock")),
        product_key,
        lambda ctx: describe(("availability_status", quoted("availability_status")), ("stock", as_text("stock"))),
    ),
    RowRule(
        "products_updated_not_future", "reject", PRODUCTS, "products",
        lambda ctx: c("source_updated_at") > ctx.now,
        product_key,
        lambda ctx: describe(("source_updated_at", as_text("source_updated_at")), ("as_of", as_text(ctx.now))),
    ),
    RowRule(
        "products_updated_after_created", "reject", PRODUCTS, "products",
        lambda ctx: c("source_updated_at") < c("source_created_at"),
        product_key,
        lambda ctx: describe(("created", as_text("source_created_at")), ("updated", as_text("source_updated_at"))),
    ),
    RowRule(
        "products_brand_completeness", "warning", PRODUCTS, "product_stats",
        # Strictly above 30%: nulls / rows > 3 / 10, compared on integers.
        lambda ctx: (c("rows") > 0) & (c("null_brands") * 10 > c("rows") * 3),
        lambda ctx: F.lit(None),
        lambda ctx: F.concat(F.lit("share of NULL brands = "), _brand_rate(ctx).cast("decimal(4,1)").cast("string"), F.lit("%")),
    ),
]


# --- rules on silver_carts -------------------------------------------------------

CART_RULES: list[Rule] = [
    RowRule(
        "carts_not_empty", "blocking", CARTS, "cart_stats",
        lambda ctx: c("rows") == 0,
        lambda ctx: F.lit(None),
        lambda ctx: F.lit("silver_carts has no rows"),
    ),
    RowRule(
        "carts_amounts_non_negative", "reject", CARTS, "carts",
        lambda ctx: (c("total") < 0) | (c("discounted_total") < 0),
        cart_key,
        lambda ctx: describe(("total", as_text("total")), ("discounted_total", as_text("discounted_total"))),
    ),
    RowRule(
        "carts_discounted_le_total", "reject", CARTS, "carts",
        lambda ctx: c("discounted_total") > c("total"),
        cart_key,
        lambda ctx: describe(("discounted_total", as_text("discounted_total")), ("total", as_text("total"))),
    ),
    RowRule(
        "carts_counters_positive", "reject", CARTS, "carts",
        lambda ctx: (c("total_products") <= 0) | (c("total_quantity") <= 0),
        cart_key,
        lambda ctx: describe(("total_products", as_text("total_products")), ("total_quantity", as_text("total_quantity"))),
    ),
    RowRule(
        "carts_quantity_ge_products", "reject", CARTS, "carts",
        lambda ctx: c("total_quantity") < c("total_products"),
        cart_key,
        lambda ctx: describe(("total_quantity", as_text("total_quantity")), ("total_products", as_text("total_products"))),
    ),
]


# --- rules on silver_cart_items --------------------------------------------------

ITEM_RULES: list[Rule] = [
    RowRule(
        "items_product_fk", "reject", ITEMS, "lines",
        lambda ctx: c("has_product").isNull(),
        line_key,
        lambda ctx: describe(("product_id", as_text("product_id"))),
    ),
    RowRule(
        "items_cart_fk", "reject", ITEMS, "lines",
        lambda ctx: c("header_rows").isNull(),
        line_key,
        lambda ctx: describe(("cart_id", as_text("cart_id"))),
    ),
    RowRule(
        "items_reconciliation", "blocking", ITEMS, "cart_totals",
        lambda ctx: F.abs(c("total") - c("lines_total")) > F.lit(0.01).cast("decimal(3,2)"),
        cart_key,
        lambda ctx: describe(("total", as_text("total")), ("sum_line_total", as_text("lines_total"))),
    ),
    RowRule(
        "items_quantity_matches_cart", "blocking", ITEMS, "cart_totals",
        lambda ctx: c("total_quantity") != c("lines_quantity"),
        cart_key,
        lambda ctx: describe(("total_quantity", as_text("total_quantity")), ("sum_quantity", as_text("lines_quantity"))),
    ),
    RowRule(
        "items_domain_valid", "reject", ITEMS, "lines",
        lambda ctx: (c("quantity") <= 0) | (c("unit_price") < 0)
        | (c("discount_percentage") < 0) | (c("discount_percentage") > 100),
        line_key,
        lambda ctx: describe(
            ("quantity", as_text("quantity")), ("unit_price", as_text("unit_price")),
            ("discount", as_text("discount_percentage")),
        ),
    ),
    RowRule(
        "items_line_total_consistent", "reject", ITEMS, "lines",
        lambda ctx: F.abs(c("line_total") - c("unit_price") * c("quantity")) > F.lit(0.01).cast("decimal(3,2)"),
        line_key,
        lambda ctx: describe(
            ("line_total", as_text("line_total")), ("unit_price", as_text("unit_price")),
            ("quantity", as_text("quantity")),
        ),
    ),
    RowRule(
        "items_discounted_le_total", "reject", ITEMS, "lines",
        lambda ctx: c("line_discounted_total") > c("line_total"),
        line_key,
        lambda ctx: describe(
            ("line_discounted_total", as_text("line_discounted_total")), ("line_total", as_text("line_total"))
        ),
    ),
    RowRule(
        "items_user_matches_cart", "reject", ITEMS, "lines",
        lambda ctx: (c("header_min_user") != c("user_id")) | (c("header_max_user") != c("user_id")),
        line_key,
        lambda ctx: describe(("user_id", as_text("user_id")), ("cart_user_id", as_text("header_min_user"))),
    ),
]

RULES: list[Rule] = PRODUCT_RULES + CART_RULES + ITEM_RULES
RULES_BY_NAME: dict[str, Rule] = {r.name: r for r in RULES}
RULES_BY_TARGET: dict[str, list[Rule]] = {t: [r for r in RULES if r.target == t] for t in TARGETS}


STATS_FRAMES = {"product_stats", "cart_stats", "line_stats"}


def frames(tables: Mapping[str, DataFrame], needed: set[str] | None = None) -> dict[str, DataFrame]:
    """Frames row rules run on, built only when ``needed``.

    ``*_stats`` frames are one-row table statistics (row counts, NULL
    brands): emptiness, completeness and the gate's denominators all come
    from them.  The line count is summed from the per-cart totals that
    reconciliation needs anyway, so the line table is aggregated once.
    """
    needed = needed or {"products", "carts", "lines", "cart_totals", *STATS_FRAMES}
    out: dict[str, DataFrame] = {}
    if "products" in needed:
        out["products"] = tables[PRODUCTS]
    if "carts" in needed:
        out["carts"] = tables[CARTS]
    if "product_stats" in needed:
        out["product_stats"] = tables[PRODUCTS].agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(c("brand").isNull()).alias("null_brands")
        )
    if "cart_stats" in needed:
        out["cart_stats"] = tables[CARTS].agg(F.count(F.lit(1)).alias("rows"))
    if "lines" in needed:
        # One row per line whatever the dimension tables hold: each side is
        # reduced to one row per key before the left joins.
        product_ids = facts_by_key(tables[PRODUCTS], "product_id", has_product=F.first(F.lit(True)))
        headers = facts_by_key(
            tables[CARTS], "cart_id", header_rows=F.count(F.lit(1)),
            header_min_user=F.min("user_id"), header_max_user=F.max("user_id"),
        )
        out["lines"] = (
            tables[ITEMS].join(product_ids, "product_id", "left").join(headers, "cart_id", "left")
        )
    if needed & {"cart_totals", "line_stats"}:
        per_cart = tables[ITEMS].groupBy("cart_id").agg(
            F.sum("line_total").alias("lines_total"),
            F.sum("quantity").alias("lines_quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
        out["cart_totals"] = tables[CARTS].select("cart_id", "total", "total_quantity").join(
            per_cart.where(c("cart_id").isNotNull()), "cart_id", "inner"
        )
        out["line_stats"] = per_cart.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("rows"))
    return out


STATS_OF = {PRODUCTS: "product_stats", CARTS: "cart_stats", ITEMS: "line_stats"}


def load_silver(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three silver tables from the input folder, keyed by silver name."""
    return {t: read_input(spark, base, src) for t, src in SILVER_INPUTS.items()}


def _needed(rules: list[Rule]) -> set[str]:
    return {r.frame for r in rules if isinstance(r, RowRule)}


def check(tables: Mapping[str, DataFrame], target: str, as_of: str, rules: list[Rule] | None = None,
          built: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """All violations of one table's rule set, with ``target_table``."""
    rules = RULES_BY_TARGET[target] if rules is None else rules
    fr = built if built is not None else frames(tables, _needed(rules))
    v = run_checks(rules, fr, tables, Context(as_of))
    return v.withColumn("target_table", F.lit(target))


def check_all(tables: Mapping[str, DataFrame], as_of: str, extra: list[Rule] | None = None,
              built: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Violations of every rule on every table."""
    fr = built if built is not None else frames(tables)
    out = None
    for t in TARGETS:
        rules = RULES_BY_TARGET[t] + [r for r in (extra or []) if r.target == t]
        v = check(tables, t, as_of, rules, fr)
        out = v if out is None else out.unionByName(v)
    return out


def row_counts(tables: Mapping[str, DataFrame], built: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rows per checked table, from the one-row statistics frames."""
    fr = built if built is not None else frames(tables, set(STATS_FRAMES))
    out = None
    for t in TARGETS:
        n = fr[STATS_OF[t]].select(F.lit(t).alias("target_table"), F.col("rows").cast("bigint").alias("total_rows"))
        out = n if out is None else out.unionByName(n)
    return out


def rule_violations(spark: SparkSession, base: str, name: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violations of one named rule over the input tables."""
    configure(spark)
    tables = load_silver(spark, base)
    rule = RULES_BY_NAME[name]
    needed = {rule.frame} if isinstance(rule, RowRule) else set()
    return evaluate_one(rule, frames(tables, needed), tables, Context(as_of))


# --- audit, summary and gate -----------------------------------------------------


def audit_log(violations: DataFrame, run_id: str, as_of: str) -> DataFrame:
    """Check-log rows: one per violation, any severity, with a unique id."""
    return QUALITY_CHECK_LOG.conform(
        violations.select(
            F.monotonically_increasing_id().alias("id"),
            F.lit(run_id).alias("run_id"),
            "target_table", "rule_name", "severity", "entity_key", "details",
            F.lit(as_of).cast("timestamp").alias("checked_at"),
        )
    )


def rejects_of(log: DataFrame, as_of: str) -> DataFrame:
    """Quarantine rows: the reject violations of a log, without severity."""
    return QUALITY_REJECTS.conform(
        log.where(F.col("severity") == "reject").select(
            "id", "run_id", "target_table", "rule_name", "entity_key", "details",
            F.lit(as_of).cast("timestamp").alias("rejected_at"),
        )
    )


def record_checks(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], target: str, run_id: str, as_of: str,
    extra: list[Rule] | None = None,
) -> DataFrame:
    """Write a table's check log and rejects for one run, replacing a replay's rows.

    Violations are computed once and written; the rejects and the summary are
    read from what was written, so nothing large is recomputed or collected.
    """
    rules = RULES_BY_TARGET[target] + [r for r in (extra or []) if r.target == target]
    log = warehouse.write(audit_log(check(tables, target, as_of, rules), run_id, as_of), QUALITY_CHECK_LOG, run_id, target)
    warehouse.write(rejects_of(log, as_of), QUALITY_REJECTS, run_id, target)
    return log


def gate_for(log: DataFrame, table: DataFrame, target: str, threshold: str = REJECT_THRESHOLD) -> dict:
    """Summary and verdict of one table from its written log (one small row)."""
    counts = table.groupBy().count().select(F.lit(target).alias("target_table"), F.col("count").alias("total_rows"))
    summary = summarize(log, counts, [target])
    verdict = gate(summary, threshold)
    return verdict.collect()[0].asDict()


def run_table_check(
    spark: SparkSession, base: str, target: str, run_id: str = DEFAULT_RUN_ID,
    as_of: str = DEFAULT_AS_OF, enforce: bool = True, warehouse: Warehouse | None = None,
) -> DataFrame:
    """Check one silver table for a run: log, quarantine, then gate.

    Returns the run's check log.  With ``enforce`` the gate raises
    ``QualityGateFailed`` after the audit rows are written.
    """
    configure(spark)
    warehouse = warehouse or dataset_warehouse(spark, base)
    tables = load_silver(spark, base)
    log = record_checks(warehouse, tables, target, run_id, as_of)
    result = gate_for(log, tables[target], target)
    LOG.info("quality gate %s run %s: %s", target, run_id, result)
    if enforce and result["verdict"] != "pass":
        raise QualityGateFailed(target, result["verdict"], result["blocking_rules"], result["reject_rate"])
    return log


def check_products_quality(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID,
                           as_of: str = DEFAULT_AS_OF, enforce: bool = False) -> DataFrame:
    """Check the product table for a run and return its check log.

    The log and rejects are written first; the verdict is logged, and with
    ``enforce`` a failed gate raises (as the daily run does).
    """
    return run_table_check(spark, base, PRODUCTS, run_id, as_of, enforce)


def check_carts_quality(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID,
                        as_of: str = DEFAULT_AS_OF, enforce: bool = False) -> DataFrame:
    """Check the cart header table for a run and return its check log (see above)."""
    return run_table_check(spark, base, CARTS, run_id, as_of, enforce)


def check_cart_items_quality(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID,
                             as_of: str = DEFAULT_AS_OF, enforce: bool = False) -> DataFrame:
    """Check the cart line table for a run and return its check log (see above)."""
    return run_table_check(spark, base, ITEMS, run_id, as_of, enforce)


def quality_summary_of(tables: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    fr = frames(tables)
    return summarize(check_all(tables, as_of, built=fr), row_counts(tables, fr), TARGETS).drop("blocking_rules")


def quality_summary(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per silver table: rows, blocking, reject and warning counts and the reject rate."""
    configure(spark)
    return quality_summary_of(load_silver(spark, base), as_of)


def quality_gate(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                 threshold: str = REJECT_THRESHOLD) -> DataFrame:
    """Pass or fail per silver table, with the blocking rules that fired."""
    configure(spark)
    tables = load_silver(spark, base)
    fr = frames(tables)
    v = check_all(tables, as_of, built=fr)
    verdict = gate(summarize(v, row_counts(tables, fr), TARGETS), threshold)
    return verdict.select("target_table", "verdict", "blocking_rules")


def rule_results_of(violations: DataFrame, run_id: str) -> DataFrame:
    """One row per declared rule, passes included, with its violation count."""
    spark = violations.sparkSession
    catalogue = spark.createDataFrame(
        [(r.target, r.name, r.severity) for r in RULES],
        "target_table string, rule_name string, severity string",
    )
    counts = violations.groupBy("rule_name").agg(F.count(F.lit(1)).alias("violations"))
    n = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return catalogue.join(counts, "rule_name", "left").select(
        F.lit(run_id).alias("run_id"), "target_table", "rule_name", "severity",
        n.alias("violations"), (n == 0).alias("passed"),
    )


def rule_results(spark: SparkSession, base: str, run_id: str = DEFAULT_RUN_ID,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rule-by-rule results of a run, passes included."""
    configure(spark)
    return rule_results_of(check_all(load_silver(spark, base), as_of), run_id)


# A user rule, as an example of the rule contract: carts whose discounted
# total is more than half off.  Any query returning the four columns works.
HALF_PRICE_CARTS_SQL = """
SELECT 'carts_discount_over_half' AS rule_name, 'warning' AS severity,
       CAST(cart_id AS STRING) AS entity_key,
       concat('total=', CAST(total AS STRING), ', discounted_total=', CAST(discounted_total AS STRING)) AS details
FROM silver_carts
WHERE discounted_total * 2 < total
"""


def custom_sql_rule(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                    sql: str = HALF_PRICE_CARTS_SQL, name: str = "carts_discount_over_half",
                    severity: str = "warning", target: str = CARTS) -> DataFrame:
    """Declare a user SQL rule, check its shape, and run it with the table's rule set."""
    configure(spark)
    tables = load_silver(spark, base)
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    rule = sql_rule(spark, name, severity, target, sql)
    return check(tables, target, as_of, RULES_BY_TARGET[target] + [rule])


# --- one job per rule, over the input tables -------------------------------------


def products_not_empty(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Blocking: the product table has no rows."""
    return rule_violations(spark, base, "products_not_empty", as_of)


def products_mandatory_not_blank(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: title or category empty after stripping spaces."""
    return rule_violations(spark, base, "products_mandatory_not_blank", as_of)


def products_sku_unique(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: a non-blank SKU held by more than one product, one row per SKU."""
    return rule_violations(spark, base, "products_sku_unique", as_of)


def products_domain_valid(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: price, discount, rating, stock or minimum order out of range."""
    return rule_violations(spark, base, "products_domain_valid", as_of)


def products_stock_status_coherent(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: availability status contradicts stock."""
    return rule_violations(spark, base, "products_stock_status_coherent", as_of)


def products_updated_not_future(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: source update time after the run's instant."""
    return rule_violations(spark, base, "products_updated_not_future", as_of)


def products_updated_after_created(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: updated before created."""
    return rule_violations(spark, base, "products_updated_after_created", as_of)


def products_brand_completeness(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Warning: more than 30% of products have no brand."""
    return rule_violations(spark, base, "products_brand_completeness", as_of)


def carts_not_empty(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Blocking: the cart header table has no rows."""
    return rule_violations(spark, base, "carts_not_empty", as_of)


def carts_amounts_non_negative(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: negative total or discounted total."""
    return rule_violations(spark, base, "carts_amounts_non_negative", as_of)


def carts_discounted_le_total(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: discounted total above total."""
    return rule_violations(spark, base, "carts_discounted_le_total", as_of)


def carts_counters_positive(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: product count or quantity zero or negative."""
    return rule_violations(spark, base, "carts_counters_positive", as_of)


def carts_quantity_ge_products(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: total quantity below product count."""
    return rule_violations(spark, base, "carts_quantity_ge_products", as_of)


def items_product_fk(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: line whose product is missing from the product table."""
    return rule_violations(spark, base, "items_product_fk", as_of)


def items_cart_fk(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: line whose cart is missing from the header table."""
    return rule_violations(spark, base, "items_cart_fk", as_of)


def items_reconciliation(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Blocking: header total off from its summed line totals by more than a cent."""
    return rule_violations(spark, base, "items_reconciliation", as_of)


def items_quantity_matches_cart(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Blocking: header quantity differs from summed line quantities."""
    return rule_violations(spark, base, "items_quantity_matches_cart", as_of)


def items_domain_valid(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: non-positive quantity, negative price or discount outside 0..100."""
    return rule_violations(spark, base, "items_domain_valid", as_of)


def items_line_total_consistent(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: line total off from unit price times quantity by more than a cent."""
    return rule_violations(spark, base, "items_line_total_consistent", as_of)


def items_discounted_le_total(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: discounted line total above line total."""
    return rule_violations(spark, base, "items_discounted_le_total", as_of)


def items_user_matches_cart(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reject: line user differs from its cart header's user."""
    return rule_violations(spark, base, "items_user_matches_cart", as_of)


# --- check SQL (DuckDB) ------------------------------------------------------
# The violations of all 21 rules as (target_table, rule_name, severity,
# entity_key), over the input tables named as views, at the default instant.
# Details are free text and are not compared.
RULE_KEYS_SQL = """
WITH p AS (SELECT * FROM shop_products), c AS (SELECT * FROM shop_carts), l AS (SELECT * FROM shop_cart_lines),
v AS (
  SELECT 'silver_products' AS target_table, 'products_not_empty' AS rule_name, 'blocking' AS severity, CAST(NULL AS VARCHAR) AS entity_key
  WHERE NOT EXISTS (SELECT 1 FROM p)
  UNION ALL SELECT 'silver_products', 'products_mandatory_not_blank', 'reject', CAST(product_id AS VARCHAR) FROM p
  WHERE trim(title, ' ') = '' OR trim(category, ' ') = ''
  UNION ALL SELECT 'silver_products', 'products_sku_unique', 'reject', sku FROM p
  WHERE sku IS NOT NULL AND trim(sku, ' ') <> '' GROUP BY sku HAVING count(*) > 1
  UNION ALL SELECT 'silver_products', 'products_domain_valid', 'reject', CAST(product_id AS VARCHAR) FROM p
  WHERE price < 0 OR discount_percentage < 0 OR discount_percentage > 100 OR rating < 0 OR rating > 5
     OR stock < 0 OR minimum_order_quantity <= 0
  UNION ALL SELECT 'silver_products', 'products_stock_status_coherent', 'reject', CAST(product_id AS VARCHAR) FROM p
  WHERE (availability_status = 'Out of Stock' AND stock > 0) OR (stock = 0 AND availability_status <> 'Out of Stock')
  UNION ALL SELECT 'silver_products', 'products_updated_not_future', 'reject', CAST(product_id AS VARCHAR) FROM p
  WHERE source_updated_at > TIMESTAMPTZ '2026-03-06 05:00:00+00'
  UNION ALL SELECT 'silver_products', 'products_updated_after_created', 'reject', CAST(product_id AS VARCHAR) FROM p
  WHERE source_updated_at < source_created_at
  UNION ALL SELECT 'silver_products', 'products_brand_completeness', 'warning', NULL FROM p
  HAVING count(*) > 0 AND count(*) FILTER (WHERE brand IS NULL) * 10 > count(*) * 3
  UNION ALL SELECT 'silver_carts', 'carts_not_empty', 'blocking', NULL WHERE NOT EXISTS (SELECT 1 FROM c)
  UNION ALL SELECT 'silver_carts', 'carts_amounts_non_negative', 'reject', CAST(cart_id AS VARCHAR) FROM c
  WHERE total < 0 OR discounted_total < 0
  UNION ALL SELECT 'silver_carts', 'carts_discounted_le_total', 'reject', CAST(cart_id AS VARCHAR) FROM c
  WHERE discounted_total > total
  UNION ALL SELECT 'silver_carts', 'carts_counters_positive', 'reject', CAST(cart_id AS VARCHAR) FROM c
  WHERE total_products <= 0 OR total_quantity <= 0
  UNION ALL SELECT 'silver_carts', 'carts_quantity_ge_products', 'reject', CAST(cart_id AS VARCHAR) FROM c
  WHERE total_quantity < total_products
  UNION ALL SELECT 'silver_cart_items', 'items_product_fk', 'reject', cart_id || '/' || product_id FROM l
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = l.product_id)
  UNION ALL SELECT 'silver_cart_items', 'items_cart_fk', 'reject', cart_id || '/' || product_id FROM l
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.cart_id = l.cart_id)
  UNION ALL SELECT 'silver_cart_items', 'items_reconciliation', 'blocking', CAST(c.cart_id AS VARCHAR)
  FROM c JOIN (SELECT cart_id, sum(line_total) AS s FROM l GROUP BY cart_id) t ON c.cart_id = t.cart_id
  WHERE abs(c.total - t.s) > 0.01
  UNION ALL SELECT 'silver_cart_items', 'items_quantity_matches_cart', 'blocking', CAST(c.cart_id AS VARCHAR)
  FROM c JOIN (SELECT cart_id, sum(quantity) AS q FROM l GROUP BY cart_id) t ON c.cart_id = t.cart_id
  WHERE c.total_quantity <> t.q
  UNION ALL SELECT 'silver_cart_items', 'items_domain_valid', 'reject', cart_id || '/' || product_id FROM l
  WHERE quantity <= 0 OR unit_price < 0 OR discount_percentage < 0 OR discount_percentage > 100
  UNION ALL SELECT 'silver_cart_items', 'items_line_total_consistent', 'reject', cart_id || '/' || product_id FROM l
  WHERE abs(line_total - unit_price * quantity) > 0.01
  UNION ALL SELECT 'silver_cart_items', 'items_discounted_le_total', 'reject', cart_id || '/' || product_id FROM l
  WHERE line_discounted_total > line_total
  UNION ALL SELECT 'silver_cart_items', 'items_user_matches_cart', 'reject', cart_id || '/' || product_id FROM l
  WHERE EXISTS (SELECT 1 FROM c WHERE c.cart_id = l.cart_id AND c.user_id <> l.user_id)
)
"""

QUALITY_SUMMARY_SQL = RULE_KEYS_SQL + """
, n AS (
  SELECT 'silver_products' AS target_table, count(*) AS total_rows FROM p
  UNION ALL SELECT 'silver_carts', count(*) FROM c
  UNION ALL SELECT 'silver_cart_items', count(*) FROM l
), s AS (
  SELECT n.target_table, n.total_rows,
         count(v.rule_name) FILTER (WHERE v.severity = 'blocking') AS blocking,
         count(v.rule_name) FILTER (WHERE v.severity = 'reject') AS rejects,
         count(v.rule_name) FILTER (WHERE v.severity = 'warning') AS warnings
  FROM n LEFT JOIN v ON v.target_table = n.target_table
  GROUP BY n.target_table, n.total_rows
)
SELECT target_table, CAST(total_rows AS BIGINT) AS total_rows, CAST(blocking AS BIGINT) AS blocking,
       CAST(rejects AS BIGINT) AS rejects, CAST(warnings AS BIGINT) AS warnings,
       CAST(CAST(CASE WHEN total_rows = 0 THEN 0
                 ELSE ((rejects * 20000 + total_rows) // (2 * total_rows)) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS reject_rate
FROM s
"""

QUALITY_GATE_SQL = RULE_KEYS_SQL + """
, n AS (
  SELECT 'silver_products' AS target_table, count(*) AS total_rows FROM p
  UNION ALL SELECT 'silver_carts', count(*) FROM c
  UNION ALL SELECT 'silver_cart_items', count(*) FROM l
), s AS (
  SELECT n.target_table, n.total_rows,
         count(v.rule_name) FILTER (WHERE v.severity = 'reject') AS rejects,
         list_sort(list_distinct(list(v.rule_name) FILTER (WHERE v.severity = 'blocking'))) AS blocking_rules
  FROM n LEFT JOIN v ON v.target_table = n.target_table
  GROUP BY n.target_table, n.total_rows
)
SELECT target_table,
       CASE WHEN len(coalesce(blocking_rules, [])) > 0 THEN 'fail_blocking'
            WHEN total_rows > 0 AND rejects * 100 > total_rows * 5 THEN 'fail_rate'
            ELSE 'pass' END AS verdict,
       coalesce(blocking_rules, CAST([] AS VARCHAR[])) AS blocking_rules
FROM s
"""

RULE_RESULTS_SQL = RULE_KEYS_SQL + """
, catalogue(target_table, rule_name, severity) AS (VALUES
  ('silver_products', 'products_not_empty', 'blocking'),
  ('silver_products', 'products_mandatory_not_blank', 'reject'),
  ('silver_products', 'products_sku_unique', 'reject'),
  ('silver_products', 'products_domain_valid', 'reject'),
  ('silver_products', 'products_stock_status_coherent', 'reject'),
  ('silver_products', 'products_updated_not_future', 'reject'),
  ('silver_products', 'products_updated_after_created', 'reject'),
  ('silver_products', 'products_brand_completeness', 'warning'),
  ('silver_carts', 'carts_not_empty', 'blocking'),
  ('silver_carts', 'carts_amounts_non_negative', 'reject'),
  ('silver_carts', 'carts_discounted_le_total', 'reject'),
  ('silver_carts', 'carts_counters_positive', 'reject'),
  ('silver_carts', 'carts_quantity_ge_products', 'reject'),
  ('silver_cart_items', 'items_product_fk', 'reject'),
  ('silver_cart_items', 'items_cart_fk', 'reject'),
  ('silver_cart_items', 'items_reconciliation', 'blocking'),
  ('silver_cart_items', 'items_quantity_matches_cart', 'blocking'),
  ('silver_cart_items', 'items_domain_valid', 'reject'),
  ('silver_cart_items', 'items_line_total_consistent', 'reject'),
  ('silver_cart_items', 'items_discounted_le_total', 'reject'),
  ('silver_cart_items', 'items_user_matches_cart', 'reject')
)
SELECT 'manual__2026-03-06T05:00:00+00:00' AS run_id, k.target_table, k.rule_name, k.severity,
       CAST(count(v.rule_name) AS BIGINT) AS violations, count(v.rule_name) = 0 AS passed
FROM catalogue k LEFT JOIN v ON v.rule_name = k.rule_name
GROUP BY k.target_table, k.rule_name, k.severity
"""
