"""Dashboards and discovery over the cart line table.

Approximate distinct carts and users per category, basket value quantiles,
heavy-hitter products (skew), frequently co-bought product pairs and a
co-occurrence recommender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.sketches import approx_distinct, frequent_pairs, heavy_hitters, quantiles
from tierline.session import configure, ensure_checkpoint_dir
from tierline.sources.tables import TableSpec, dataset_warehouse, read_input


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "shop_cart_lines")


def carts_per_category_estimate(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated distinct carts and users per category of joined lines."""
    joined = lines.select("cart_id", "user_id", "product_id").join(
        products.select("product_id", "category"), "product_id", "inner"
    )
    return approx_distinct(joined, ["category"], {"approx_carts": "cart_id", "approx_users": "user_id"})


def approx_carts_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct carts and users per product category."""
    configure(spark)
    return carts_per_category_estimate(_lines(spark, base), read_input(spark, base, "shop_products"))


def basket_values(lines: DataFrame) -> DataFrame:
    """Net value per cart (NULLs ignored); carts with no known value are left out."""
    return lines.groupBy("cart_id").agg(F.sum("line_discounted_total").alias("net")).where(F.col("net").isNotNull())


def basket_value_quantiles(spark: SparkSession, base: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cart net value."""
    configure(spark)
    return quantiles(basket_values(_lines(spark, base)), "net", qs)


def heavy_hitter_products(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least 1% of all cart lines, with their share."""
    configure(spark)
    return heavy_hitters(_lines(spark, base).select("product_id"), "product_id", min_share)


def product_pairs(lines: DataFrame, min_carts: int) -> DataFrame:
    """Product pairs bought together in at least ``min_carts`` carts, with support."""
    carts = lines.agg(F.count_distinct("cart_id").alias("n")).collect()[0]["n"]
    pairs = frequent_pairs(lines, "cart_id", "product_id", min_carts)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("baskets").cast("bigint").alias("carts"),
        (F.col("baskets") / F.lit(float(max(carts, 1)))).alias("support"),
    )


def frequent_product_pairs(spark: SparkSession, base: str, min_carts: int = 20) -> DataFrame:
    """Pairs of products bought together in at least ``min_carts`` carts."""
    configure(spark)
    return product_pairs(_lines(spark, base), min_carts)


CO_OCCURRENCE = TableSpec(
    "product_co_occurrence",
    "product_id bigint, other_id bigint, carts bigint, confidence double",
)


def co_occurrence_model(lines: DataFrame, min_carts: int) -> DataFrame:
    """Item-to-item model: for each product, the products bought in the same carts.

    ``confidence`` is carts holding both ÷ carts holding the first product.
    Only pairs seen together in ``min_carts`` carts are kept.
    """
    distinct = lines.select("cart_id", "product_id").distinct()
    support = distinct.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_carts"))
    pairs = frequent_pairs(distinct, "cart_id", "product_id", min_carts)
    # Both directions of each pair from one pass over the pairs.
    both = pairs.select(
        F.explode(F.array(
            F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("other_id")),
            F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("other_id")),
        )).alias("d"), "baskets",
    ).select("d.product_id", "d.other_id", "baskets")
    return both.join(support, "product_id").select(
        "product_id", "other_id", F.col("baskets").cast("bigint").alias("carts"),
        (F.col("baskets") / F.col("product_carts")).alias("confidence"),
    )


def _offered(owned: DataFrame, ranked: DataFrame, k: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Recommendations from the first ``limit`` neighbours of each product, and the users with longer lists.

    The neighbour after the last one offered bounds what the rest of a list can add.  Users of
    such lists only get recommendations if no product left out can be among their best ``k``.
    """
    cut = ranked.where(F.col("place") == limit + 1).select("product_id", F.col("confidence").alias("rest"))
    long_lists = owned.join(cut, "product_id")
    unseen = long_lists.groupBy("user_id").agg(F.sum("rest").alias("unseen"))
    heads = ranked.where(F.col("place") <= limit).join(cut, "product_id", "left")
    # A candidate can still gain ``unseen``, less what it has from the lists that offered it.
    found = (
        owned.join(heads, "product_id")
        .groupBy("user_id", F.col("other_id").alias("product_id"))
        .agg(
            F.sum("confidence").alias("score"), F.count(F.lit(1)).alias("evidence"),
            F.sum(F.col("confidence") - F.coalesce("rest", F.lit(0.0))).alias("sure"),
        )
        .join(owned, ["user_id", "product_id"], "left_anti")
    )
    user = Window.partitionBy("user_id")
    best = found.withColumn("n", F.row_number().over(user.orderBy(F.desc("sure"), "product_id"))).where(F.col("n") <= limit)
    best = best.withColumn("by_score", F.row_number().over(user.orderBy(F.desc("score"), "product_id"))).select(
        "*",
        F.max(F.when(F.col("by_score") == k, F.col("score"))).over(user).alias("least"),
        F.max(F.when(F.col("n") == limit, F.col("sure"))).over(user).alias("next"),
    )
    # The margin covers rounding in sums of another order.
    least = F.col("least") * (1 - 1e-9)
    settled = F.col("unseen").isNull() | (least > F.col("unseen") + F.coalesce("next", F.lit(0.0)))
    able = F.col("least").isNull() | (F.col("sure") + F.coalesce("unseen", F.lit(0.0)) >= least)
    short = best.join(unseen, "user_id", "left").where(settled & able).select("user_id", "product_id", "score", "evidence")
    # What the rest of the long lists adds to the few candidates left.
    tails = ranked.where(F.col("place") > limit).select(F.col("product_id").alias("from_id"), F.col("other_id").alias("product_id"), "confidence")
    scored = (
        short.join(long_lists.select("user_id", F.col("product_id").alias("from_id")), "user_id", "left")
        .join(tails, ["from_id", "product_id"], "left")
        .groupBy("user_id", "product_id", "score", "evidence")
        .agg(F.coalesce(F.sum("confidence"), F.lit(0.0)).alias("more"), F.count("confidence").alias("times"))
        .select("user_id", "product_id", (F.col("score") + F.col("more")).alias("score"), (F.col("evidence") + F.col("times")).alias("evidence"))
    )
    rank = F.row_number().over(user.orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k), unseen.select("user_id")


def recommend(lines: DataFrame, model: DataFrame, k: int) -> DataFrame:
    """Top ``k`` products per user not yet bought, scored by summed confidence.

    A product that most users have bought is linked with most of the catalogue, far too much to
    list for each of them.  So every product first offers its most confident neighbours only;
    users whose best ``k`` are not certain from these are taken up again with longer lists.
    """
    spark = lines.sparkSession
    spark.sparkContext.setCheckpointDir(ensure_checkpoint_dir(spark))
    owned = lines.select("user_id", "product_id").where(F.col("user_id").isNotNull()).distinct()
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("confidence"), "other_id"))
    ranked = model.select("product_id", "other_id", "confidence", place.alias("place"))
    limit, open_lines, found = 4 * k, owned, None
    while True:
        settled, unsure = _offered(open_lines, ranked, k, limit)
        settled = settled.checkpoint()
        found = settled if found is None else found.unionByName(settled)
        users = unsure.join(settled, "user_id", "left_anti").checkpoint()
        if users.isEmpty():
            return found.select("user_id", "product_id", "score", "evidence", F.col("rank").cast("int"))
        open_lines = owned.join(users, "user_id", "left_semi")
        limit *= 8


def product_recommendations(spark: SparkSession, base: str, k: int = 10, min_carts: int = 2,
                            run_id: str = "recommendations") -> DataFrame:
    """Train the co-occurrence model on the line table, store it, and recommend."""
    configure(spark)
    lines = _lines(spark, base)
    known = read_input(spark, base, "shop_products").select("product_id").distinct()
    model = dataset_warehouse(spark, base).write(
        co_occurrence_model(lines, min_carts), CO_OCCURRENCE, run_id
    )
    model = model.join(known.withColumnRenamed("product_id", "other_id"), "other_id", "left_semi")
    return recommend(lines, model, k)


# Check SQL (DuckDB) for the exact insight queries, over the same tables.
HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM shop_cart_lines GROUP BY product_id),
t AS (SELECT count(*) AS total FROM shop_cart_lines)
SELECT product_id, n / total AS approx_share FROM c, t WHERE n * 100 >= total
"""

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT cart_id, product_id FROM shop_cart_lines
           WHERE cart_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT cart_id) AS carts FROM shop_cart_lines),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS carts
      FROM b x JOIN b y ON x.cart_id = y.cart_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, CAST(p.carts AS BIGINT) AS carts, p.carts / n.carts AS support FROM p, n
"""
