"""Typing and merging of bronze documents into silver tables."""

import json
from decimal import Decimal

import pytest

from conftest import data_dir, duck, rows
from hand import CARTS, PRODUCTS, docs, silver
from tierline.plans import model
from tierline.plans import silver as s

AS_OF, LATER = "2025-01-01 00:00:00", "2025-01-02 00:00:00"


def test_hand_fixture_cart_lines_are_merged(spark):
    t = silver(spark)
    got = rows(t["silver_cart_items"].drop("transformed_at").collect())
    D = Decimal
    assert got == rows([
        (10, 1, 7, 3, D("10.00"), D("10.00"), D("30.00"), D("26.00")),
        (10, 2, 7, 1, D("4.50"), D("0.00"), D("4.50"), D("4.50")),
        (11, 2, 8, 1, D("4.50"), D("0.00"), D("4.50"), D("4.50")),
        (11, 3, 8, 5, D("2.00"), D("10.00"), D("10.00"), D("9.00")),
    ])


def test_products_keep_text_exactly_and_honour_offsets(spark):
    got = {r.product_id: r for r in s.project_products(docs(spark, PRODUCTS, "product_id")).collect()}
    assert got[1].title == "Lampe à poser" and got[2].brand is None
    assert str(got[3].source_updated_at) == "2024-03-01 08:00:00"
    assert got[3].rating == Decimal("3.25") and got[4].source_created_at is None


def test_decimals_round_half_away_from_zero_and_numeric_strings_pass(spark):
    d = docs(spark, [{"id": 9, "title": "t", "category": "c", "price": 1.005, "rating": "4.125", "stock": "7"}], "product_id")
    r = s.project_products(d).collect()[0]
    assert (r.price, r.rating, r.stock) == (Decimal("1.01"), Decimal("4.13"), 7)


@pytest.mark.parametrize("field,value", [("stock", 2.5), ("stock", 2.0), ("stock", "x"), ("rating", 10), ("price", "abc")])
def test_uncastable_values_fail_the_job(spark, field, value):
    rec = {"id": 9, "title": "t", "category": "c", "price": 1, field: value}
    with pytest.raises(Exception):
        s.project_products(docs(spark, [rec], "product_id")).collect()


def test_missing_required_title_fails_the_merge(spark):
    d = docs(spark, [{"id": 9, "category": "c", "price": 1}], "product_id")
    with pytest.raises(Exception, match="required column title"):
        s.merge_products(model.SILVER_PRODUCTS.empty(spark), d, AS_OF).collect()


def test_empty_or_missing_product_arrays_give_no_lines(spark):
    d = docs(spark, [{"id": 1, "userId": 1, "products": []}, {"id": 2, "userId": 1}, {"id": 3, "userId": 1, "products": None}], "cart_id")
    assert s.exploded_lines(d).count() == 0
    assert s.project_carts(d).count() == 3


def test_second_run_refreshes_only_listed_product_columns(spark):
    first = s.merge_products(model.SILVER_PRODUCTS.empty(spark), docs(spark, PRODUCTS, "product_id"), AS_OF).cache()
    changed = [dict(PRODUCTS[0], price=12.0, category="garden", stock=0, availabilityStatus="Out of Stock")]
    second = {r.product_id: r for r in s.merge_products(first, docs(spark, changed, "product_id"), LATER).collect()}
    p1 = second[1]
    assert (p1.price, p1.category, p1.stock, p1.availability_status) == (Decimal("12.00"), "home", 0, "In Stock")
    assert str(p1.transformed_at) == LATER and str(second[2].transformed_at) == AS_OF


def test_cart_upsert_lets_null_replace_and_never_deletes_lines(spark):
    carts = s.merge_carts(model.SILVER_CARTS.empty(spark), docs(spark, CARTS, "cart_id"), AS_OF).cache()
    lines = s.merge_cart_items(model.SILVER_CART_ITEMS.empty(spark), docs(spark, CARTS, "cart_id"), AS_OF).cache()
    cart10 = dict(CARTS[0], discountedTotal=None, products=[p for p in CARTS[0]["products"] if p["id"] == 1])
    new_carts = {r.cart_id: r for r in s.merge_carts(carts, docs(spark, [cart10], "cart_id"), LATER).collect()}
    assert new_carts[10].discounted_total is None and new_carts[11].discounted_total == Decimal("13.50")
    new_lines = {(r.cart_id, r.product_id) for r in s.merge_cart_items(lines, docs(spark, [cart10], "cart_id"), LATER).collect()}
    assert (10, 2) in new_lines and len(new_lines) == 4


def test_merged_sums_equal_exploded_sums(spark, sf001):
    exploded = s.exploded_cart_lines_job(spark, sf001).agg({"quantity": "sum", "line_total": "sum"}).collect()[0]
    merged = s.merge_cart_lines_job(spark, sf001).agg({"quantity": "sum", "line_total": "sum"}).collect()[0]
    assert tuple(exploded) == tuple(merged)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (s.project_products_job, s.PROJECT_PRODUCTS_SQL),
    (s.project_carts_job, s.PROJECT_CARTS_SQL),
    (s.exploded_cart_lines_job, s.EXPLODED_CART_LINES_SQL),
    (s.merge_cart_lines_job, s.MERGE_CART_LINES_SQL),
    (s.build_silver_products, s.BUILD_SILVER_PRODUCTS_SQL),
    (s.build_silver_carts, s.BUILD_SILVER_CARTS_SQL),
    (s.build_silver_cart_items, s.BUILD_SILVER_CART_ITEMS_SQL),
])
def test_silver_matches_check_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert rows(job(spark, base).collect()) == rows(duck(base).execute(sql).fetchall())


def test_one_json_parse_per_document(spark, sf001):
    plan = s.exploded_cart_lines_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<content:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
