"""Gold marts: sales by category and the top products by net revenue.

Lines join the product table on ``product_id``; lines without a product drop
out.  The join is left to the planner: adaptive execution broadcasts the
product side when its measured size allows and otherwise splits the hot
product's partition (skew join), so no size is assumed here.  Per-product
figures are aggregated before they meet the product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.plans.model import (
    DEFAULT_AS_OF,
    GOLD_SALES_BY_CATEGORY,
    GOLD_TOP_PRODUCTS,
)
from tierline.session import configure
from tierline.sources.tables import read_input

# Gold revenue columns are decimal(14,2); a mart above 10^12 needs more.
REVENUE_TYPE = "decimal(14,2)"


def sold_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with their product's category; orphan lines drop out."""
    return lines.select(
        "cart_id", "product_id", "quantity", "line_total", "line_discounted_total"
    ).join(products.select("product_id", "category"), "product_id", "inner")


def sales_by_category(
    lines: DataFrame, products: DataFrame, as_of: str = DEFAULT_AS_OF,
    revenue_type: str = REVENUE_TYPE,
) -> DataFrame:
    """Per category: distinct products and carts, units, gross and net revenue,
    revenue-weighted discount and average basket."""
    agg = sold_lines(lines, products).groupBy("category").agg(
        F.count_distinct("product_id").alias("nb_produits"),
        F.count_distinct("cart_id").alias("nb_paniers"),
        F.sum("quantity").alias("quantite_vendue"),
        F.sum("line_total").cast(revenue_type).alias("ca_brut"),
        F.sum("line_discounted_total").cast(revenue_type).alias("ca_net"),
    )
    gross, net = F.col("ca_brut"), F.col("ca_net")
    discount = F.when(gross != 0, F.round(F.lit(100) * (F.lit(1) - net / gross), 2))
    basket = F.round(net / F.col("nb_paniers"), 2)
    return GOLD_SALES_BY_CATEGORY.conform(
        agg.select(
            "category",
            "nb_produits",
            "nb_paniers",
            "quantite_vendue",
            "ca_brut",
            "ca_net",
            discount.alias("remise_moyenne_pct"),
            basket.alias("panier_moyen"),
            F.lit(as_of).cast("timestamp").alias("computed_at"),
        )
    )


def product_sales(lines: DataFrame, products: DataFrame, revenue_type: str = REVENUE_TYPE) -> DataFrame:
    """Per sold product: title, category, brand, units, net revenue and distinct carts.

    Lines are aggregated per product first, so the join sees one row per
    product however skewed the line table is.
    """
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("quantite_vendue"),
        F.sum("line_discounted_total").cast(revenue_type).alias("ca_net"),
        F.count_distinct("cart_id").cast("int").alias("nb_paniers"),
    )
    return per_product.join(
        products.select("product_id", "title", "category", "brand"), "product_id", "inner"
    ).select(
        "product_id", "title", "category", "brand",
        F.col("quantite_vendue").cast("bigint").alias("quantite_vendue"),
        "ca_net", "nb_paniers",
    )


def top_products(
    lines: DataFrame, products: DataFrame, as_of: str = DEFAULT_AS_OF, n: int = 20
) -> DataFrame:
    """The ``n`` products with the highest net revenue, ranked 1..n.

    NULL revenue sorts first and ties go to the smaller product id.  The sort
    and limit plan as a top-k, so only ``n`` rows reach the ranking window.
    """
    order = [F.col("ca_net").desc_nulls_first(), F.col("product_id").asc()]
    top = product_sales(lines, products).orderBy(*order).limit(n)
    ranked = top.withColumn("rang", F.row_number().over(Window.orderBy(*order)))
    return GOLD_TOP_PRODUCTS.conform(
        ranked.withColumn("computed_at", F.lit(as_of).cast("timestamp"))
    )


# Jobs over the input tables -------------------------------------------------


def gold_sales_by_category(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Category sales mart over the silver line and product tables."""
    configure(spark)
    return sales_by_category(
        read_input(spark, base, "shop_cart_lines"), read_input(spark, base, "shop_products"), as_of
    )


def gold_top_products(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """Top products by net revenue over the silver line and product tables."""
    configure(spark)
    return top_products(
        read_input(spark, base, "shop_cart_lines"), read_input(spark, base, "shop_products"), as_of, n
    )


def product_sales_job(spark: SparkSession, base: str) -> DataFrame:
    """Sales of every sold product, not only the top ones."""
    configure(spark)
    return product_sales(
        read_input(spark, base, "shop_cart_lines"), read_input(spark, base, "shop_products")
    )


# Check SQL (DuckDB) for the marts above, over the same input tables.
# Ratios are computed on integer cents, rounding half away from zero, so the
# check does not depend on how an engine divides decimals.
SALES_BY_CATEGORY_SQL = """
WITH a AS (
  SELECT p.category,
         count(DISTINCT l.product_id) AS np,
         count(DISTINCT l.cart_id) AS nc,
         sum(l.quantity) AS q,
         CAST(sum(l.line_total) * 100 AS HUGEINT) AS g,
         CAST(sum(l.line_discounted_total) * 100 AS HUGEINT) AS n
  FROM shop_cart_lines l JOIN shop_products p ON l.product_id = p.product_id
  GROUP BY p.category
), r AS (
  SELECT *,
         CASE WHEN g <> 0 THEN sign(10000 * (g - n)) * sign(g)
              * ((2 * abs(10000 * (g - n)) + abs(g)) // (2 * abs(g))) END AS pct_c,
         sign(n) * ((2 * abs(n) + nc) // (2 * nc)) AS basket_c
  FROM a
)
SELECT category,
       CAST(np AS INTEGER) AS nb_produits,
       CAST(nc AS INTEGER) AS nb_paniers,
       CAST(q AS BIGINT) AS quantite_vendue,
       CAST(CAST(g AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS ca_brut,
       CAST(CAST(n AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS ca_net,
       CAST(CAST(pct_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS remise_moyenne_pct,
       CAST(CAST(basket_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS panier_moyen,
       TIMESTAMP '2026-03-06 05:00:00' AS computed_at
FROM r
"""

PRODUCT_SALES_SQL = """
SELECT l.product_id, p.title, p.category, p.brand,
       CAST(sum(l.quantity) AS BIGINT) AS quantite_vendue,
       CAST(sum(l.line_discounted_total) AS DECIMAL(14,2)) AS ca_net,
       CAST(count(DISTINCT l.cart_id) AS INTEGER) AS nb_paniers
FROM shop_cart_lines l JOIN shop_products p ON l.product_id = p.product_id
GROUP BY l.product_id, p.title, p.category, p.brand
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ca_net DESC NULLS FIRST, product_id) AS INTEGER) AS rang,
       product_id, title, category, brand, quantite_vendue, ca_net, nb_paniers,
       TIMESTAMP '2026-03-06 05:00:00' AS computed_at
FROM ({PRODUCT_SALES_SQL}) s
ORDER BY ca_net DESC NULLS FIRST, product_id
LIMIT 20
"""
