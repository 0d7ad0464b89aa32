"""Plan checks: no Python evaluation, no Cartesian product, pruned scans."""

import pytest

from tierline.plans import bronze, gold, insights, marts, rules, silver, stewardship

JOBS = [
    gold.gold_sales_by_category, gold.gold_top_products, gold.product_sales_job,
    silver.project_products_job, silver.project_carts_job, silver.exploded_cart_lines_job, silver.merge_cart_lines_job,
    rules.quality_summary, rules.quality_gate, rules.rule_results, rules.items_reconciliation,
    bronze.envelope_violations_job, bronze.run_record_counts, bronze.split_cart_records, bronze.bronze_volume_gate,
    marts.orphan_line_revenue, marts.line_price_vs_master, marts.user_spend, marts.dim_product, marts.dim_user,
    marts.dim_date, marts.products_scd2, marts.fact_cart_items, marts.gold_sales_by_category_strict,
    marts.silver_constraint_violations, marts.product_reviews,
    insights.approx_carts_per_category, insights.basket_value_quantiles, insights.frequent_product_pairs,
    stewardship.category_variants,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_has_no_cartesian_product(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"):
        assert bad not in plan, bad


def test_category_mart_reads_only_needed_columns(spark, sf001):
    plan = gold.gold_sales_by_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    import re

    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    lines = [s for s in schemas if s.startswith("struct<cart_id")]
    assert lines and all("user_id" not in s and "unit_price" not in s for s in lines)
    assert lines[0].startswith("struct<cart_id:bigint,product_id:bigint,quantity:int,line_total:decimal(12,2)")
    assert "struct<product_id:bigint,category:string>" in schemas


HOT_KEYS = {  # so small that a tenth of the sample lines counts as a hot key
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.shuffle.partitions": "20",
}


def test_a_hot_product_is_split_over_tasks(spark):
    """Made-up lines, half of them of one product."""
    from pyspark.sql import functions as F

    before = {k: spark.conf.get(k, None) for k in HOT_KEYS}
    for k, v in HOT_KEYS.items():
        spark.conf.set(k, v)
    try:
        n = F.col("id")
        lines = spark.range(0, 40_000, 1, 16).select(
            (n % 9000).alias("cart_id"), F.when(n % 2 == 0, -1).otherwise(n % 500).alias("product_id"), (n % 70).alias("user_id"),
            n.cast("int").alias("quantity"), *[F.rand(1).cast("decimal(10,2)").alias(c) for c in ("unit_price", "discount_percentage", "line_total", "line_discounted_total")],
        )
        products = spark.range(500).select(F.col("id").alias("product_id"))
        carts = spark.range(9000).select(F.col("id").alias("cart_id"), (F.col("id") % 70).alias("user_id"))
        flagged = rules.frames({rules.ITEMS: lines, rules.PRODUCTS: products, rules.CARTS: carts}, {"lines"})["lines"]
        for found in (flagged, marts.orphan_revenue(lines, products)):
            rows = found.collect()
            assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
        assert rows[0].orphan_lines == 20_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
