"""Approximate dashboards, heavy hitters, pair mining and recommendations."""

import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tierline.plans import insights


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_estimates_within_five_percent(spark, scale):
    base = data_dir(scale)
    est = {r.category: r for r in insights.approx_carts_per_category(spark, base).collect()}
    exact = duckdb.sql(f"""
        SELECT p.category, count(DISTINCT l.cart_id) c, count(DISTINCT l.user_id) u
        FROM '{base}/shop_cart_lines.parquet' l JOIN '{base}/shop_products.parquet' p USING (product_id)
        GROUP BY p.category""").fetchall()
    assert set(est) == {c for c, _, _ in exact}
    for c, carts, users in exact:
        assert abs(est[c].approx_carts - carts) <= 0.05 * carts
        assert abs(est[c].approx_users - users) <= 0.05 * users


def test_quantiles_within_one_percent_rank(spark, sf001):
    values = sorted(float(r.net) for r in insights.basket_values(
        spark.read.parquet(f"{sf001}/shop_cart_lines.parquet")).collect())
    n = len(values)
    for r in insights.basket_value_quantiles(spark, sf001).collect():
        lo = values[max(0, int((r.q - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((r.q + 0.01) * n))]
        assert lo <= r.value <= hi


def test_heavy_hitters_are_exact_above_one_percent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/shop_cart_lines.parquet").select("product_id").collect()
    counts = Counter(r.product_id for r in lines)
    want = {p for p, c in counts.items() if c / len(lines) >= 0.01}
    got = {r.product_id: r.approx_share for r in insights.heavy_hitter_products(spark, sf001).collect()}
    assert set(got) == want
    for p, share in got.items():
        assert abs(share - counts[p] / len(lines)) < 1e-12


def test_pairs_match_brute_force(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/shop_cart_lines.parquet").select("cart_id", "product_id").collect()
    baskets: dict = {}
    for r in lines:
        baskets.setdefault(r.cart_id, set()).add(r.product_id)
    pairs = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    want = {p: c for p, c in pairs.items() if c >= 5}
    got = {(r.product_a, r.product_b): (r.carts, r.support) for r in insights.product_pairs(
        spark.read.parquet(f"{sf001}/shop_cart_lines.parquet"), 5).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    for k, (c, support) in got.items():
        assert abs(support - c / len(baskets)) < 1e-12


def test_recommendations_skip_owned_products_and_rank_top_k(spark, sf001):
    recs = insights.product_recommendations(spark, sf001, k=3)
    lines = spark.read.parquet(f"{sf001}/shop_cart_lines.parquet")
    owned = lines.select("user_id", "product_id").distinct()
    assert recs.join(owned, ["user_id", "product_id"]).count() == 0
    assert recs.groupBy("user_id").count().where("count > 3").count() == 0
    assert recs.where(F.col("rank") < 1).count() == 0 and recs.count() > 0


def test_recommendations_match_brute_force_with_long_lists(spark):
    made = random.Random(7)
    # A few products and users are in most of these invented carts.
    rows = {(cart, int(made.paretovariate(0.7)) % 200, int(made.paretovariate(0.6)) % 400)
            for cart in range(1500) for _ in range(made.randint(1, 8))}
    lines = spark.createDataFrame(sorted(rows), "cart_id long, user_id long, product_id long")
    model = insights.co_occurrence_model(lines, 2)
    linked, bought = defaultdict(list), defaultdict(set)
    for r in model.collect():
        linked[r.product_id].append((r.other_id, r.confidence))
    for _, user, product in rows:
        bought[user].add(product)
    assert max(map(len, linked.values())) > 40
    want = {}
    for user, products in bought.items():
        scores = defaultdict(list)
        for product in products:
            for other, confidence in linked[product]:
                if other not in products:
                    scores[other].append(confidence)
        best = sorted(scores, key=lambda p: (-round(sum(scores[p]), 12), p))[:2]
        want |= {(user, i): (p, len(scores[p]), pytest.approx(sum(scores[p]))) for i, p in enumerate(best, 1)}
    got = insights.recommend(lines, model, 2).collect()
    assert {(r.user_id, r["rank"]): (r.product_id, r.evidence, r.score) for r in got} == want


def test_a_product_bought_by_everyone_does_not_list_the_catalogue_for_each_user(spark):
    size = 15_000
    lines = spark.range(size).select(F.col("id").alias("user_id"), F.lit(0).cast("long").alias("product_id"))
    model = spark.range(1, size).select(
        F.lit(0).cast("long").alias("product_id"), F.col("id").alias("other_id"), (1 / (F.col("id") + 1)).alias("confidence"))
    start = time.monotonic()
    found = insights.recommend(lines, model, 3).groupBy("product_id", "rank").count().collect()
    # Users times products are 225 million rows, which take minutes.
    assert time.monotonic() - start < 60
    assert {tuple(r) for r in found} == {(i, i, size) for i in (1, 2, 3)}


@pytest.mark.parametrize("job,sql", [
    (insights.heavy_hitter_products, insights.HEAVY_HITTER_PRODUCTS_SQL),
    (insights.frequent_product_pairs, insights.FREQUENT_PRODUCT_PAIRS_SQL),
])
def test_exact_insights_match_check_sql(spark, sf001, job, sql):
    from conftest import duck, rows

    assert rows(job(spark, sf001).collect()) == rows(duck(sf001).execute(sql).fetchall())
