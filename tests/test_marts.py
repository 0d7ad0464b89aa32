"""Analytical marts: leakage, drift, spend, star schema, history, strict marts."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from conftest import data_dir, duck, rows
from tierline.plans import marts
from tierline.plans.model import LANDING


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (marts.orphan_line_revenue, marts.ORPHAN_LINE_REVENUE_SQL),
    (marts.line_price_vs_master, marts.LINE_PRICE_VS_MASTER_SQL),
    (marts.user_spend, marts.USER_SPEND_SQL),
    (marts.dim_date, marts.DIM_DATE_SQL),
    (marts.gold_sales_by_category_strict, marts.GOLD_SALES_BY_CATEGORY_STRICT_SQL),
    (marts.gold_top_products_strict, marts.GOLD_TOP_PRODUCTS_STRICT_SQL),
])
def test_marts_match_check_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert rows(job(spark, base).collect()) == rows(duck(base).execute(sql).fetchall())


def test_dimension_keys_are_unique_and_stable(spark, sf001, odd):
    for base in (sf001, odd):
        products = marts.dim_product(spark, base)
        assert products.select("product_sk").distinct().count() == products.count()
        assert rows(products.collect()) == rows(marts.dim_product(spark, base).collect())
        users = marts.dim_user(spark, base)
        assert users.select("user_id").distinct().count() == users.count() == users.select("user_sk").distinct().count()


def test_dim_user_counts_header_carts_only(spark):
    carts = spark.createDataFrame([(1, 100), (2, 100)], "cart_id bigint, user_id bigint")
    lines = spark.createDataFrame([(3, 200), (1, 100)], "cart_id bigint, user_id bigint")
    got = {r.user_id: r.carts for r in marts.user_dimension(carts, lines).collect()}
    assert got == {100: 2, 200: 0}


def product_landing(spark):
    # Made-up product extractions over three runs; the second changes only the
    # stock (no new version), the third changes the price.
    def env(**changes):
        rec = {"id": 1, "title": "Mug", "category": "home", "brand": None, "price": 4.5, "stock": 3,
               "meta": {"createdAt": "2024-01-01T00:00:00Z", "updatedAt": "2025-01-01T00:00:00Z"}}
        rec.update(changes)
        return json.dumps({"products": [rec]})
    data = [
        (1, "products", "scheduled__2026-01-01T05:00:00+00:00", "p/1.json", datetime(2026, 1, 1, 5), env()),
        (2, "products", "scheduled__2026-01-02T05:00:00+00:00", "p/2.json", datetime(2026, 1, 2, 5), env(stock=2)),
        (3, "products", "scheduled__2026-01-03T05:00:00+00:00", "p/3.json", datetime(2026, 1, 3, 5),
         env(price=5.0, meta={"createdAt": "2024-01-01T00:00:00Z", "updatedAt": "2026-01-02T00:00:00Z"})),
    ]
    return spark.createDataFrame(data, LANDING.schema)


def test_scd2_opens_versions_only_on_tracked_changes(spark):
    hist = marts.product_history(product_landing(spark)).orderBy("version").collect()
    assert [(h.version, h.price, h.is_current) for h in hist] == [(1, Decimal("4.50"), False), (2, Decimal("5.00"), True)]
    assert hist[0].valid_to == hist[1].valid_from == datetime(2026, 1, 3, 5) and hist[1].valid_to is None


def test_fact_links_the_version_in_force(spark):
    cart = json.dumps({"id": 9, "userId": 1, "products": [{"id": 1, "quantity": 1, "price": 4.5, "total": 4.5}]})
    carts = spark.createDataFrame([(9, cart, datetime(2026, 1, 2, 12)), (10, cart.replace('"id": 9', '"id": 10'), None)],
                                  "cart_id bigint, content string, loaded_at timestamp_ntz")
    got = {r.cart_id: (r.date_key, r.product_version) for r in marts.cart_item_facts(carts, product_landing(spark)).collect()}
    assert got == {9: (20260102, 1), 10: (None, None)}


def test_incremental_selects_changes_after_high_water(spark):
    got = marts.changed_products(product_landing(spark), "2025-06-01 00:00:00").collect()
    assert [(r.product_id, r.price) for r in got] == [(1, Decimal("5.00"))]
    assert marts.changed_products(product_landing(spark), "2026-01-02 00:00:00").count() == 0


def test_constraint_report_lists_nulls_and_bad_casts(spark):
    # Made-up broken documents.
    products = spark.createDataFrame([
        (1, json.dumps({"id": 1, "title": "ok", "category": "c", "price": 1})),
        (2, json.dumps({"id": 2, "category": "c", "price": "abc", "stock": 2.5})),
    ], "product_id bigint, content string")
    carts = spark.createDataFrame([
        (6, '{"id": 6, "userId"'),
        (5, json.dumps({"id": 5, "userId": None, "totalProducts": 1.5,
                        "products": [{"id": 7, "quantity": "x", "price": 1}, {"id": 8, "price": 1}]})),
    ], "cart_id bigint, content string")
    got = rows(marts.constraint_problems(products, carts).collect())
    assert got == rows([
        ("silver_products", "2", "price", "cast"), ("silver_products", "2", "stock", "cast"),
        ("silver_products", "2", "title", "null"),
        ("silver_carts", "5", "total_products", "cast"), ("silver_carts", "5", "user_id", "null"),
        ("silver_cart_items", "5/7", "quantity", "cast"),
        ("silver_cart_items", "5/7", "user_id", "null"), ("silver_carts", "6", "user_id", "null"),
        ("silver_cart_items", "5/8", "user_id", "null"), ("silver_cart_items", "5/8", "quantity", "null"),
    ])


def test_reviews_are_flattened_and_typed(spark):
    doc = {"id": 3, "reviews": [{"rating": 5, "comment": "très bien", "date": "2025-01-01T10:00:00+02:00",
                                 "reviewerName": "A", "reviewerEmail": "a@example.com"}, {"rating": 1}]}
    d = spark.createDataFrame([(3, json.dumps(doc)), (4, json.dumps({"id": 4}))], "product_id bigint, content string")
    got = marts.reviews_of(d).orderBy("position").collect()
    assert [(r.product_id, r.position, r.rating, r.comment) for r in got] == [(3, 0, 5, "très bien"), (3, 1, 1, None)]
    assert got[0].review_at == datetime(2025, 1, 1, 8)


def test_strict_mart_excludes_quarantined_rows(spark, sf001):
    strict = {r.category: r.ca_brut for r in marts.gold_sales_by_category_strict(spark, sf001).collect()}
    from tierline.plans import gold
    loose = {r.category: r.ca_brut for r in gold.gold_sales_by_category(spark, sf001).collect()}
    assert sum(strict.values()) < sum(loose.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (marts.product_reviews, marts.PRODUCT_REVIEWS_SQL),
    (marts.fact_cart_items, marts.FACT_CART_ITEMS_SQL),
    (marts.incremental_products, marts.INCREMENTAL_PRODUCTS_SQL),
])
def test_document_marts_match_check_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert rows(job(spark, base).collect()) == rows(duck(base).execute(sql).fetchall())


def test_product_history_matches_check_sql(spark, sf001):
    got = marts.products_scd2(spark, sf001).drop("product_sk")
    assert got.count() > 0
    assert rows(got.collect()) == rows(duck(sf001).execute(marts.PRODUCT_HISTORY_SQL).fetchall())


def test_dim_user_matches_check_sql(spark, sf001):
    sql = """
    WITH u AS (SELECT user_id, cart_id FROM shop_carts UNION ALL SELECT user_id, NULL FROM shop_cart_lines)
    SELECT user_id, CAST(count(DISTINCT cart_id) AS BIGINT) AS carts FROM u WHERE user_id IS NOT NULL GROUP BY user_id
    """
    got = marts.dim_user(spark, sf001).drop("user_sk")
    assert rows(got.collect()) == rows(duck(sf001).execute(sql).fetchall())
