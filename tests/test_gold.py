from decimal import Decimal

import pytest

from conftest import duck, rows
from hand import silver
from tierline.plans import gold


def test_hand_fixture_sales_by_category(spark):
    t = silver(spark)
    got = {r["category"]: r for r in gold.sales_by_category(t["silver_cart_items"], t["silver_products"]).collect()}
    assert set(got) == {"home", "office"}
    home, office = got["home"], got["office"]
    assert (home.nb_produits, home.nb_paniers, home.quantite_vendue) == (2, 2, 5)
    assert (home.ca_brut, home.ca_net) == (Decimal("39.00"), Decimal("35.00"))
    assert home.remise_moyenne_pct == Decimal("10.26")
    assert home.panier_moyen == Decimal("17.50")
    assert (office.ca_brut, office.ca_net, office.remise_moyenne_pct, office.panier_moyen) == (
        Decimal("10.00"), Decimal("9.00"), Decimal("10.00"), Decimal("9.00"))


def test_hand_fixture_top_products_breaks_ties_by_id(spark):
    t = silver(spark)
    got = [(r.rang, r.product_id, r.brand, r.quantite_vendue, r.ca_net, r.nb_paniers)
           for r in gold.top_products(t["silver_cart_items"], t["silver_products"]).orderBy("rang").collect()]
    assert got == [
        (1, 1, "Luma", 3, Decimal("26.00"), 1),
        (2, 2, None, 2, Decimal("9.00"), 2),
        (3, 3, "Inko", 5, Decimal("9.00"), 1),
    ]


def test_null_revenue_ranks_first_and_zero_gross_gives_null_discount(spark):
    products = spark.createDataFrame(
        [(1, "a", "c1", None), (2, "b", "c2", None)], "product_id bigint, title string, category string, brand string")
    lines = spark.createDataFrame(
        [(1, 1, 1, Decimal("0.00"), None), (2, 2, 1, Decimal("5.00"), Decimal("4.00"))],
        "cart_id bigint, product_id bigint, quantity int, line_total decimal(12,2), line_discounted_total decimal(12,2)")
    top = gold.top_products(lines, products).orderBy("rang").collect()
    assert [r.product_id for r in top] == [1, 2] and top[0].ca_net is None
    cat = {r.category: r for r in gold.sales_by_category(lines, products).collect()}
    assert cat["c1"].remise_moyenne_pct is None and cat["c2"].remise_moyenne_pct == Decimal("20.00")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (gold.gold_sales_by_category, gold.SALES_BY_CATEGORY_SQL),
    (gold.gold_top_products, gold.TOP_PRODUCTS_SQL),
    (gold.product_sales_job, gold.PRODUCT_SALES_SQL),
])
def test_marts_match_check_sql(spark, scale, job, sql):
    from conftest import data_dir

    base = data_dir(scale)
    assert rows(job(spark, base).collect()) == rows(duck(base).execute(sql).fetchall())


def test_top_products_plans_as_top_k(spark, sf001):
    plan = gold.gold_top_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
