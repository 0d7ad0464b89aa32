from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows
from hand import silver
from tierline.operators.quality import sql_rule
from tierline.plans import rules

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def clean(spark):
    return silver(spark)


def fired(tables, as_of=AS_OF):
    return rows(rules.check_all(tables, as_of).select("rule_name", "entity_key").collect())


def mutate(tables, name, where, **changes):
    df = tables[name]
    for col, expr in changes.items():
        df = df.withColumn(col, F.when(F.expr(where), F.expr(expr)).otherwise(F.col(col)))
    return {**tables, name: df}


def test_clean_fixture_passes_every_rule(clean):
    assert fired(clean) == []


P, C, L = "silver_products", "silver_carts", "silver_cart_items"

MUTATIONS = [
    ("products_mandatory_not_blank", P, "product_id = 1", {"title": "'  '"}, "1"),
    ("products_sku_unique", P, "product_id = 2", {"sku": "'H-1'"}, "H-1"),
    ("products_domain_valid", P, "product_id = 1", {"rating": "CAST(5.01 AS DECIMAL(3,2))"}, "1"),
    ("products_stock_status_coherent", P, "product_id = 1", {"stock": "0"}, "1"),
    ("products_updated_not_future", P, "product_id = 1", {"source_updated_at": "TIMESTAMP'2030-01-01'"}, "1"),
    ("products_updated_after_created", P, "product_id = 1", {"source_updated_at": "TIMESTAMP'2023-01-01'"}, "1"),
    ("products_brand_completeness", P, "product_id = 1", {"brand": "NULL"}, None),
    ("carts_amounts_non_negative", C, "cart_id = 10", {"discounted_total": "-1"}, "10"),
    ("carts_discounted_le_total", C, "cart_id = 10", {"discounted_total": "total + 1"}, "10"),
    ("carts_counters_positive", C, "cart_id = 10", {"total_products": "0"}, "10"),
    ("carts_quantity_ge_products", C, "cart_id = 10", {"total_products": "total_quantity + 1"}, "10"),
    ("items_reconciliation", C, "cart_id = 10", {"total": "total + 0.02"}, "10"),
    ("items_quantity_matches_cart", C, "cart_id = 10", {"total_quantity": "total_quantity + 1"}, "10"),
    ("items_product_fk", L, "cart_id = 11 AND product_id = 3", {"product_id": "product_id + 1000000000"}, "11/1000000003"),
    ("items_domain_valid", L, "cart_id = 10 AND product_id = 2", {"discount_percentage": "101"}, "10/2"),
    ("items_line_total_consistent", L, "cart_id = 10 AND product_id = 1", {"unit_price": "unit_price - 1"}, "10/1"),
    ("items_discounted_le_total", L, "cart_id = 10 AND product_id = 2", {"line_discounted_total": "line_total + 1"}, "10/2"),
    ("items_user_matches_cart", L, "cart_id = 10 AND product_id = 2", {"user_id": "user_id + 1"}, "10/2"),
]


@pytest.mark.parametrize("rule,table,where,changes,key", MUTATIONS, ids=[m[0] for m in MUTATIONS])
def test_each_rule_fires_on_its_mutation(clean, rule, table, where, changes, key):
    assert fired(mutate(clean, table, where, **changes)) == [(rule, key)]


def test_empty_tables_block(clean, spark):
    no_products = {**clean, P: clean[P].limit(0)}
    got = fired(no_products)
    assert ("products_not_empty", None) in got
    assert sum(1 for r in got if r[0] == "items_product_fk") == 4
    no_carts = fired({**clean, C: clean[C].limit(0)})
    assert ("carts_not_empty", None) in no_carts
    assert sorted(k for r, k in no_carts if r == "items_cart_fk") == ["10/1", "10/2", "11/2", "11/3"]


def test_boundaries_and_nulls_do_not_fire(clean):
    edge = mutate(clean, C, "cart_id = 10", total="total + 0.01")
    edge = mutate(edge, P, "product_id = 1", price="0", title="'\t'")
    edge = mutate(edge, P, "product_id = 3", availability_status="NULL")
    edge = mutate(edge, C, "cart_id = 11", total="NULL")
    assert fired(edge) == []


def test_brand_rate_boundary(spark):
    def products(nulls):
        return spark.createDataFrame([(i, "t", "c", None if i < nulls else "b") for i in range(10)],
                                     "product_id bigint, title string, category string, brand string")
    def brand_rule(df):
        tables = {P: df}
        rule = rules.RULES_BY_NAME["products_brand_completeness"]
        return rules.evaluate_one(rule, rules.frames(tables, {"product_stats"}), tables, rules.Context(AS_OF))

    assert brand_rule(products(3)).count() == 0
    out = brand_rule(products(4)).collect()
    assert len(out) == 1 and "40.0" in out[0].details


def test_gate_threshold_is_strict(spark):
    from tierline.operators.quality import gate, summarize

    def verdict(rejects, total):
        v = spark.createDataFrame([("t", "r", "reject")] * rejects, "target_table string, rule_name string, severity string")
        n = spark.createDataFrame([("t", total)], "target_table string, total_rows bigint")
        return gate(summarize(v, n, ["t"])).collect()[0]

    assert verdict(1, 20).verdict == "pass"
    assert verdict(2, 20).verdict == "fail_rate"
    assert verdict(2, 20).reject_rate == Decimal("0.1000")
    assert verdict(0, 0).reject_rate == Decimal("0.0000")


def test_user_sql_rule_shape_is_checked(spark, clean):
    for view, df in clean.items():
        df.createOrReplaceTempView(view)
    with pytest.raises(ValueError):
        sql_rule(spark, "bad", "reject", C, "SELECT cart_id FROM silver_carts")
    ok = sql_rule(spark, "carts_total_over_30", "warning", C,
                  "SELECT 'carts_total_over_30' AS rule_name, 'warning' AS severity, "
                  "CAST(cart_id AS STRING) AS entity_key, 'big' AS details FROM silver_carts WHERE total > 30")
    got = rules.check(clean, C, AS_OF, rules.RULES_BY_TARGET[C] + [ok]).select("rule_name", "entity_key").collect()
    assert rows(got) == [("carts_total_over_30", "10")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_keys_match_check_sql(spark, scale):
    base = data_dir(scale)
    got = rules.check_all(rules.load_silver(spark, base), rules.DEFAULT_AS_OF)
    exp = duck(base).execute(rules.RULE_KEYS_SQL + " SELECT * FROM v").fetchall()
    assert rows(got.select("target_table", "rule_name", "severity", "entity_key").collect()) == rows(exp)


@pytest.mark.parametrize("job,sql", [
    (rules.quality_summary, rules.QUALITY_SUMMARY_SQL),
    (rules.quality_gate, rules.QUALITY_GATE_SQL),
    (rules.rule_results, rules.RULE_RESULTS_SQL),
])
def test_summary_gate_and_results_match_check_sql(spark, sf001, job, sql):
    assert rows(job(spark, sf001).collect()) == rows(duck(sf001).execute(sql).fetchall())


def test_check_job_writes_log_and_rejects_and_replay_replaces(spark, sf001):
    from tierline.plans.model import QUALITY_CHECK_LOG, QUALITY_REJECTS
    from tierline.sources.tables import dataset_warehouse

    wh = dataset_warehouse(spark, sf001)
    cols = ["rule_name", "severity", "entity_key", "details"]
    first = rows(rules.check_products_quality(spark, sf001, run_id="r-replay").select(cols).collect())
    again = rules.check_products_quality(spark, sf001, run_id="r-replay")
    assert first == rows(again.select(cols).collect())
    log = wh.read_all(QUALITY_CHECK_LOG, depth=2).where("run_id = 'r-replay'")
    assert log.count() == len(first) > 0
    assert log.select("id").distinct().count() == log.count()
    rejects = wh.read_all(QUALITY_REJECTS, depth=2).where("run_id = 'r-replay'")
    assert rejects.count() == sum(1 for r in first if r[1] == "reject")


def test_check_job_enforced_gate_raises_after_writing(spark, sf001):
    from tierline.operators.quality import QualityGateFailed

    with pytest.raises(QualityGateFailed) as err:
        rules.check_cart_items_quality(spark, sf001, run_id="r-gate", enforce=True)
    assert err.value.verdict == "fail_blocking"
    assert err.value.rules == sorted(err.value.rules)


@pytest.mark.parametrize("job,target", [
    (rules.check_products_quality, "silver_products"),
    (rules.check_carts_quality, "silver_carts"),
    (rules.check_cart_items_quality, "silver_cart_items"),
])
def test_check_logs_hold_exactly_the_table_violations(spark, sf001, job, target):
    from tierline.plans.model import QUALITY_REJECTS
    from tierline.sources.tables import dataset_warehouse

    log = job(spark, sf001, run_id="r-logs")
    got = rows(log.select("target_table", "rule_name", "severity", "entity_key").collect())
    exp = duck(sf001).execute(rules.RULE_KEYS_SQL + f" SELECT * FROM v WHERE target_table = '{target}'").fetchall()
    assert got == rows(exp)
    assert {r.run_id for r in log.select("run_id").distinct().collect()} <= {"r-logs"}
    rejects = dataset_warehouse(spark, sf001).read(QUALITY_REJECTS, "r-logs", target)
    assert rows(rejects.select("rule_name", "entity_key").collect()) == rows(
        [(r[1], r[3]) for r in exp if r[2] == "reject"])
