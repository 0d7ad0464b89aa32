"""Reports on check logs, source fields and drift, against plain versions."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

from conftest import duck, rows
from hand import CARTS, PRODUCTS
from tierline.plans import monitoring, silver
from tierline.plans.model import SILVER_CART_ITEMS, SILVER_CARTS, SILVER_PRODUCTS

LOG = "run_id string, target_table string, rule_name string, severity string, entity_key string"


@pytest.mark.parametrize("job, sql", [
    (monitoring.quality_trend, monitoring.QUALITY_TREND_SQL),
    (monitoring.reject_episodes, monitoring.REJECT_EPISODES_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_reports_match_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    got = job(spark, base)
    want = duck(base, ["shop_check_log"]).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert rows(got.collect()) == rows(want.fetchall())


def test_double_checks_and_days_without_a_run(spark):
    # Made up: day 3 never ran, day 2 was checked twice, and the rule's severity changed on day 5.
    log = [("d1", "t", "r", "reject", "a"), ("d2", "t", "r", "reject", "a"), ("d2", "t", "r", "reject", "a"),
           ("d4", "t", "r", "reject", "a"), ("d5", "t", "r", "warning", "a"), ("d5", "t", "q", "blocking", None),
           ("d6", "t", "r", "reject", "a"), ("d6", "t", "r", "reject", "b"), ("d6", "t", "r", "reject", None)]
    df = spark.createDataFrame(log, LOG)
    episodes = rows(monitoring.reject_episodes_of(df).collect())
    assert episodes == [("t", "r", "a", "d1", "d4", 3, False), ("t", "r", "a", "d6", "d6", 1, True), ("t", "r", "b", "d6", "d6", 1, True)]
    distinct = {x for x in log if x[3] == "reject" and x[4]}
    assert sum(e[5] for e in episodes) == len(distinct)
    trend = {(r.run_id, r.rule_name): (r.violations, r.starts) for r in monitoring.quality_trend_of(df).collect()}
    assert len(trend) == 10
    assert trend["d2", "r"] == (1, False) and trend["d6", "r"] == (3, False)
    assert trend["d1", "q"] == (0, False) and trend["d5", "q"] == (1, True) and trend["d6", "q"] == (0, False)


def test_empty_log(spark):
    empty = spark.createDataFrame([], LOG)
    assert monitoring.quality_trend_of(empty).collect() == monitoring.reject_episodes_of(empty).collect() == []


def walk(value, path=""):
    """Path and type of everything inside a JSON value."""
    inside = value.items() if isinstance(value, dict) else [("[]", x) for x in value] if isinstance(value, list) else []
    for name, x in inside:
        at = path + name if name == "[]" and isinstance(value, list) else f"{path}.{name}" if path else name
        kinds = [(dict, "object"), (list, "array"), (str, "string"), (bool, "boolean"), (type(None), "null")]
        yield at, next((k for t, k in kinds if isinstance(x, t)), "number")
        yield from walk(x, at)


def expected_fields(records):
    found = defaultdict(list)
    for entity, run, record in records:
        for key in set(walk(record)):
            found[entity, *key].append(run)
    return rows((*k, len(runs), min(runs), max(runs)) for k, runs in found.items())


def test_fields_of_nested_and_mixed_records(spark):
    # Made up: fields that change their type, nested and empty lists, and names with dots.
    bodies = [
        ("r1", {"id": 1, "a": {"b": [[1, "x"], []], "c": None}, "d": True, "e": 1.5, "f": {}, "x.y": 1}),
        ("r2", {"id": "1", "a": [{"b": 1}, {"b": "2"}, {"b": 3}], "d": "2024-01-01", "e": 10**25, "x": {"y": 2}}),
        ("r3", {"id": 2, "a": "text", "é": [None, [[{"deep": [1]}]]]}),
    ]
    df = spark.createDataFrame([("products", run, json.dumps(x)) for run, x in bodies], "entity string, run_id string, body string")
    got = monitoring.field_history(df.selectExpr("entity", "run_id", "parse_json(body) AS record"))
    assert rows(got.collect()) == expected_fields([("products", *x) for x in bodies])


def test_fields_of_the_sample_files(spark, sf001):
    records = []
    for entity, run, body in duck(sf001).execute("SELECT entity, run_id, body FROM landing_files").fetchall():
        try:
            records += [(entity, run, x) for x in json.loads(body)[entity] or []]
        except (ValueError, KeyError):
            pass
    assert rows(monitoring.source_schema_history(spark, sf001).collect()) == expected_fields(records)


def documents(spark, records, key):
    rows_ = [(r["id"], json.dumps(r), datetime(2024, 1, 1)) for r in records]
    return spark.createDataFrame(rows_, f"{key} bigint, content string, loaded_at timestamp_ntz")


def test_drift_of_a_fresh_build_and_of_changed_documents(spark):
    products, carts = documents(spark, PRODUCTS, "product_id"), documents(spark, CARTS, "cart_id")
    at = "2024-01-02 00:00:00"
    built = [
        silver.merge_products(SILVER_PRODUCTS.empty(spark), products, at),
        silver.merge_carts(SILVER_CARTS.empty(spark), carts, at),
        silver.merge_cart_items(SILVER_CART_ITEMS.empty(spark), carts, at),
    ]
    assert monitoring.silver_drift_of(products, carts, *built).collect() == []
    # Made up: one price and one brand change, a product is new, and a cart loses a line while another cart has no document.
    changed = [PRODUCTS[0] | {"price": 11, "brand": None}, *PRODUCTS[1:], PRODUCTS[1] | {"id": 99}]
    fewer = [CARTS[0] | {"products": CARTS[0]["products"][1:2], "total": 4.5}]
    got = monitoring.silver_drift_of(documents(spark, changed, "product_id"), documents(spark, fewer, "cart_id"), *built)
    assert sorted(tuple(r)[:4] for r in got.collect()) == [
        ("silver_cart_items", "10/1", "*", "dropped"), ("silver_carts", "10", "total", "stale"),
        ("silver_products", "1", "brand", "stale"), ("silver_products", "1", "price", "stale"),
        ("silver_products", "99", "*", "missing"),
    ]


def test_drift_over_odd_tables(spark, odd):
    found = monitoring.silver_drift(spark, odd)
    assert found.count() == found.select("target_table", "entity_key", "column_name").distinct().count() > 0
