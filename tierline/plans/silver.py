"""Silver layer: typing bronze documents and merging them into silver tables.

Each document is parsed once, with every leaf read as text, then cast
strictly (see ``tierline.functions.json``).  Cart lines are exploded from the
cart's products array, merged per (cart, product) and upserted without ever
deleting a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.json import parse_strings, project, string_leaf_schema
from tierline.operators.merge import upsert
from tierline.plans.model import (
    CART_FIELDS,
    DEFAULT_AS_OF,
    DEFAULT_RUN_ID,
    LINE_FIELDS,
    PRODUCT_FIELDS,
    PRODUCT_REFRESHED,
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
)
from tierline.session import configure
from tierline.sources.tables import dataset_warehouse, read_documents, read_input, required_checked

PRODUCT_SCHEMA = string_leaf_schema(PRODUCT_FIELDS)
CART_SCHEMA = string_leaf_schema(CART_FIELDS)
CART_LINES_SCHEMA = string_leaf_schema(CART_FIELDS[:2], arrays={"products": LINE_FIELDS})

LINE_COLUMNS = [
    "cart_id", "product_id", "user_id", "quantity", "unit_price",
    "discount_percentage", "line_total", "line_discounted_total",
]


def as_timestamp(as_of: str) -> F.Column:
    return F.lit(as_of).cast("timestamp")


def project_products(docs: DataFrame, content: str = "content", strict: bool = True) -> DataFrame:
    """The 13 typed product columns of each document."""
    doc = parse_strings(F.col(content), PRODUCT_SCHEMA)
    return docs.select(doc.alias("d")).select(*project(F.col("d"), PRODUCT_FIELDS, strict))


def project_carts(docs: DataFrame, content: str = "content", strict: bool = True) -> DataFrame:
    """The six typed cart header columns of each document; totals are copied."""
    doc = parse_strings(F.col(content), CART_SCHEMA)
    return docs.select(doc.alias("d")).select(*project(F.col("d"), CART_FIELDS, strict))


def exploded_lines(docs: DataFrame, content: str = "content", strict: bool = True,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per element of each cart's products array, with its position.

    An empty, null or absent array gives no rows (``posexplode``, not the
    outer form).  ``carry`` names document columns passed through.
    """
    doc = parse_strings(F.col(content), CART_LINES_SCHEMA)
    header = project(F.col("d"), CART_FIELDS[:2], strict)
    rows = docs.select(*carry, doc.alias("d")).select(
        *carry, *header, F.posexplode(F.col("d.products")).alias("position", "e")
    )
    return rows.select(
        *carry,
        "cart_id",
        *project(F.col("e"), LINE_FIELDS[:1], strict),
        "user_id",
        *project(F.col("e"), LINE_FIELDS[1:], strict),
        F.col("position").cast("int").alias("position"),
    )


def merge_lines(lines: DataFrame, by: tuple[str, ...] = (), latest: tuple[str, ...] = ()) -> DataFrame:
    """Merge repeated lines of a product within a cart.

    Quantities and totals are summed; user, unit price and discount are each
    their own minimum.  Never keeps just one of the repeated rows.  ``by``
    adds grouping columns (e.g. to merge within each document separately);
    ``latest`` columns are carried as their largest value.
    """
    merged = lines.groupBy(*by, "cart_id", "product_id").agg(
        *[F.max(c).alias(c) for c in latest],
        F.min("user_id").alias("user_id"),
        F.sum("quantity").alias("quantity"),
        F.min("unit_price").alias("unit_price"),
        F.min("discount_percentage").alias("discount_percentage"),
        F.sum("line_total").alias("line_total"),
        F.sum("line_discounted_total").alias("line_discounted_total"),
    )
    return merged.select(
        *by, *latest, "cart_id", "product_id", "user_id",
        F.col("quantity").cast("int").alias("quantity"),
        "unit_price", "discount_percentage",
        F.col("line_total").cast("decimal(12,2)").alias("line_total"),
        F.col("line_discounted_total").cast("decimal(12,2)").alias("line_discounted_total"),
    )


def merge_products(current: DataFrame, docs: DataFrame, as_of: str) -> DataFrame:
    """Merge product documents into the product table (see ``merge_typed_products``)."""
    return merge_typed_products(current, project_products(docs), as_of)


def merge_typed_products(current: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Merge typed product rows into the product table.

    New products insert every column; existing ones refresh only title,
    price, stock and update time.  ``transformed_at`` marks touched rows.
    """
    typed = required_checked(
        products.withColumn("transformed_at", as_timestamp(as_of)), SILVER_PRODUCTS
    )
    merged = upsert(
        current, typed, ["product_id"], SILVER_PRODUCTS.columns,
        update=PRODUCT_REFRESHED, stamp_col="transformed_at", stamp=as_timestamp(as_of),
    )
    return SILVER_PRODUCTS.conform(merged)


def merge_carts(current: DataFrame, docs: DataFrame, as_of: str) -> DataFrame:
    """Upsert typed cart headers: a cart with a document takes all its columns."""
    typed = required_checked(
        project_carts(docs).withColumn("transformed_at", as_timestamp(as_of)), SILVER_CARTS
    )
    merged = upsert(
        current, typed, ["cart_id"], SILVER_CARTS.columns,
        stamp_col="transformed_at", stamp=as_timestamp(as_of),
    )
    return SILVER_CARTS.conform(merged)


def merge_cart_items(current: DataFrame, docs: DataFrame, as_of: str) -> DataFrame:
    """Explode, merge and upsert cart lines; lines absent from documents stay."""
    merged = required_checked(
        merge_lines(exploded_lines(docs)).withColumn("transformed_at", as_timestamp(as_of)),
        SILVER_CART_ITEMS,
    )
    out = upsert(
        current, merged, ["cart_id", "product_id"], SILVER_CART_ITEMS.columns,
        stamp_col="transformed_at", stamp=as_timestamp(as_of),
    )
    return SILVER_CART_ITEMS.conform(out)


# Jobs over the input tables -------------------------------------------------


def project_products_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed product columns of every bronze product document."""
    configure(spark)
    return project_products(read_documents(spark, base, "product_docs"))


def project_carts_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed cart header columns of every bronze cart document."""
    configure(spark)
    return project_carts(read_documents(spark, base, "cart_docs"))


def exploded_cart_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed cart lines, one per array element, before merging."""
    configure(spark)
    return exploded_lines(read_documents(spark, base, "cart_docs"))


def merge_cart_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Cart lines merged per (cart, product)."""
    configure(spark)
    return merge_lines(exploded_lines(read_documents(spark, base, "cart_docs")))


def _build(spark: SparkSession, base: str, merge, current: str, docs: str, spec, as_of: str, run_id: str) -> DataFrame:
    configure(spark)
    merged = merge(read_input(spark, base, current), read_documents(spark, base, docs), as_of)
    return dataset_warehouse(spark, base).write(merged, spec, run_id)


def build_silver_products(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                          run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Merge the bronze product documents into the product table and write it."""
    return _build(spark, base, merge_products, "shop_products", "product_docs", SILVER_PRODUCTS, as_of, run_id)


def build_silver_carts(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                       run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Upsert the bronze cart headers into the cart header table and write it."""
    return _build(spark, base, merge_carts, "shop_carts", "cart_docs", SILVER_CARTS, as_of, run_id)


def build_silver_cart_items(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                            run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Upsert merged cart lines from the bronze cart documents into the line table and write it."""
    return _build(spark, base, merge_cart_items, "shop_cart_lines", "cart_docs", SILVER_CART_ITEMS, as_of, run_id)


# Check SQL (DuckDB) for the typed projections, reading the same documents
# with DuckDB's own JSON functions.  Text leaves are cast the same way: decimals
# round half away from zero, instants honour their offsets.
PROJECT_PRODUCTS_SQL = """
SELECT CAST(json_extract_string(content, '$.id') AS BIGINT) AS product_id,
       json_extract_string(content, '$.title') AS title,
       json_extract_string(content, '$.category') AS category,
       json_extract_string(content, '$.brand') AS brand,
       json_extract_string(content, '$.sku') AS sku,
       CAST(json_extract_string(content, '$.price') AS DECIMAL(10,2)) AS price,
       CAST(json_extract_string(content, '$.discountPercentage') AS DECIMAL(5,2)) AS discount_percentage,
       CAST(json_extract_string(content, '$.rating') AS DECIMAL(3,2)) AS rating,
       CAST(json_extract_string(content, '$.stock') AS INTEGER) AS stock,
       json_extract_string(content, '$.availabilityStatus') AS availability_status,
       CAST(json_extract_string(content, '$.minimumOrderQuantity') AS INTEGER) AS minimum_order_quantity,
       CAST(CAST(json_extract_string(content, '$.meta.createdAt') AS TIMESTAMPTZ) AS TIMESTAMP) AS source_created_at,
       CAST(CAST(json_extract_string(content, '$.meta.updatedAt') AS TIMESTAMPTZ) AS TIMESTAMP) AS source_updated_at
FROM product_docs
"""

PROJECT_CARTS_SQL = """
SELECT CAST(json_extract_string(content, '$.id') AS BIGINT) AS cart_id,
       CAST(json_extract_string(content, '$.userId') AS BIGINT) AS user_id,
       CAST(json_extract_string(content, '$.total') AS DECIMAL(12,2)) AS total,
       CAST(json_extract_string(content, '$.discountedTotal') AS DECIMAL(12,2)) AS discounted_total,
       CAST(json_extract_string(content, '$.totalProducts') AS INTEGER) AS total_products,
       CAST(json_extract_string(content, '$.totalQuantity') AS INTEGER) AS total_quantity
FROM cart_docs
"""

EXPLODED_CART_LINES_SQL = """
SELECT CAST(json_extract_string(content, '$.id') AS BIGINT) AS cart_id,
       CAST(json_extract_string(u.e, '$.id') AS BIGINT) AS product_id,
       CAST(json_extract_string(content, '$.userId') AS BIGINT) AS user_id,
       CAST(json_extract_string(u.e, '$.quantity') AS INTEGER) AS quantity,
       CAST(json_extract_string(u.e, '$.price') AS DECIMAL(10,2)) AS unit_price,
       CAST(json_extract_string(u.e, '$.discountPercentage') AS DECIMAL(5,2)) AS discount_percentage,
       CAST(json_extract_string(u.e, '$.total') AS DECIMAL(12,2)) AS line_total,
       CAST(json_extract_string(u.e, '$.discountedTotal') AS DECIMAL(12,2)) AS line_discounted_total,
       CAST(u.pos - 1 AS INTEGER) AS position
FROM cart_docs,
     unnest(CAST(coalesce(json_extract(content, '$.products'), '[]') AS JSON[])) WITH ORDINALITY AS u(e, pos)
"""

MERGE_CART_LINES_SQL = f"""
SELECT cart_id, product_id, min(user_id) AS user_id, CAST(sum(quantity) AS INTEGER) AS quantity,
       min(unit_price) AS unit_price, min(discount_percentage) AS discount_percentage,
       CAST(sum(line_total) AS DECIMAL(12,2)) AS line_total,
       CAST(sum(line_discounted_total) AS DECIMAL(12,2)) AS line_discounted_total
FROM ({EXPLODED_CART_LINES_SQL}) x
GROUP BY cart_id, product_id
"""

BUILD_SILVER_CARTS_SQL = f"""
WITH d AS ({PROJECT_CARTS_SQL})
SELECT coalesce(d.cart_id, s.cart_id) AS cart_id,
       CASE WHEN d.cart_id IS NULL THEN s.user_id ELSE d.user_id END AS user_id,
       CASE WHEN d.cart_id IS NULL THEN s.total ELSE d.total END AS total,
       CASE WHEN d.cart_id IS NULL THEN s.discounted_total ELSE d.discounted_total END AS discounted_total,
       CASE WHEN d.cart_id IS NULL THEN s.total_products ELSE d.total_products END AS total_products,
       CASE WHEN d.cart_id IS NULL THEN s.total_quantity ELSE d.total_quantity END AS total_quantity,
       CASE WHEN d.cart_id IS NULL THEN CAST(s.transformed_at AS TIMESTAMP)
            ELSE TIMESTAMP '2026-03-06 05:00:00' END AS transformed_at
FROM shop_carts s FULL OUTER JOIN d ON s.cart_id = d.cart_id
"""

BUILD_SILVER_PRODUCTS_SQL = f"""
WITH d AS ({PROJECT_PRODUCTS_SQL})
SELECT coalesce(d.product_id, s.product_id) AS product_id,
       CASE WHEN d.product_id IS NULL THEN s.title ELSE d.title END AS title,
       CASE WHEN s.product_id IS NULL THEN d.category ELSE s.category END AS category,
       CASE WHEN s.product_id IS NULL THEN d.brand ELSE s.brand END AS brand,
       CASE WHEN s.product_id IS NULL THEN d.sku ELSE s.sku END AS sku,
       CASE WHEN d.product_id IS NULL THEN s.price ELSE d.price END AS price,
       CASE WHEN s.product_id IS NULL THEN d.discount_percentage ELSE s.discount_percentage END AS discount_percentage,
       CASE WHEN s.product_id IS NULL THEN d.rating ELSE s.rating END AS rating,
       CASE WHEN d.product_id IS NULL THEN s.stock ELSE d.stock END AS stock,
       CASE WHEN s.product_id IS NULL THEN d.availability_status ELSE s.availability_status END AS availability_status,
       CASE WHEN s.product_id IS NULL THEN d.minimum_order_quantity ELSE s.minimum_order_quantity END AS minimum_order_quantity,
       CASE WHEN s.product_id IS NULL THEN d.source_created_at ELSE CAST(s.source_created_at AS TIMESTAMP) END AS source_created_at,
       CASE WHEN d.product_id IS NULL THEN CAST(s.source_updated_at AS TIMESTAMP) ELSE d.source_updated_at END AS source_updated_at,
       CASE WHEN d.product_id IS NULL THEN CAST(s.transformed_at AS TIMESTAMP)
            ELSE TIMESTAMP '2026-03-06 05:00:00' END AS transformed_at
FROM shop_products s FULL OUTER JOIN d ON s.product_id = d.product_id
"""

BUILD_SILVER_CART_ITEMS_SQL = f"""
WITH d AS ({MERGE_CART_LINES_SQL})
SELECT coalesce(d.cart_id, s.cart_id) AS cart_id,
       coalesce(d.product_id, s.product_id) AS product_id,
       CASE WHEN d.cart_id IS NULL THEN s.user_id ELSE d.user_id END AS user_id,
       CASE WHEN d.cart_id IS NULL THEN s.quantity ELSE d.quantity END AS quantity,
       CASE WHEN d.cart_id IS NULL THEN s.unit_price ELSE d.unit_price END AS unit_price,
       CASE WHEN d.cart_id IS NULL THEN s.discount_percentage ELSE d.discount_percentage END AS discount_percentage,
       CASE WHEN d.cart_id IS NULL THEN s.line_total ELSE d.line_total END AS line_total,
       CASE WHEN d.cart_id IS NULL THEN s.line_discounted_total ELSE d.line_discounted_total END AS line_discounted_total,
       CASE WHEN d.cart_id IS NULL THEN CAST(s.transformed_at AS TIMESTAMP)
            ELSE TIMESTAMP '2026-03-06 05:00:00' END AS transformed_at
FROM shop_cart_lines s FULL OUTER JOIN d ON s.cart_id = d.cart_id AND s.product_id = d.product_id
"""
