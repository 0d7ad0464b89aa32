"""Analytical marts over the silver and bronze tables.

Revenue leakage (orphan lines), price drift against the product master,
per-user spend, a star schema (product, user and date dimensions and a cart
line fact linked to the product version in force), product history, strict
marts that leave quarantined rows out, and approximate dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.json import Field, cast_fails, leaf, parse_strings, project, string_leaf_schema
from tierline.operators.history import scd2, version_in_force
from tierline.operators.merge import facts_by_key, latest_per_key
from tierline.operators.quality import Context, RowRule
from tierline.plans import gold, rules
from tierline.plans.model import (
    CART_FIELDS,
    DEFAULT_AS_OF,
    LINE_FIELDS,
    PRODUCT_FIELDS,
    REVIEW_FIELDS,
    SILVER_PRODUCTS,
)
from tierline.plans.silver import (
    MERGE_CART_LINES_SQL,
    PRODUCT_SCHEMA,
    exploded_lines,
    merge_lines,
    merge_typed_products,
)
from tierline.session import configure
from tierline.sources.envelopes import ORDER_ACROSS_RUNS, landed_records
from tierline.sources.tables import TableSpec, dataset_warehouse, read_documents, read_input

MONEY = "decimal(22,2)"
CART_FULL_SCHEMA = string_leaf_schema(CART_FIELDS, arrays={"products": LINE_FIELDS})


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "shop_cart_lines")


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "shop_products")


# --- leakage and drift -------------------------------------------------------


def orphan_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row: what the marts drop because the product is unknown."""
    known = facts_by_key(products, "product_id", known=F.first(F.lit(True)))
    flagged = lines.join(known, "product_id", "left")
    orphan = F.col("known").isNull()
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("all_lines"),
        F.count_if(orphan).cast("bigint").alias("orphan_lines"),
        F.count_distinct(F.when(orphan, F.col("product_id"))).cast("bigint").alias("orphan_products"),
        F.coalesce(F.sum(F.when(orphan, F.col("quantity"))), F.lit(0)).cast("bigint").alias("orphan_quantity"),
        F.sum(F.when(orphan, F.col("line_total"))).cast(MONEY).alias("orphan_gross"),
        F.sum(F.when(orphan, F.col("line_discounted_total"))).cast(MONEY).alias("orphan_net"),
    )


def orphan_line_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and revenue of cart lines whose product is missing."""
    configure(spark)
    return orphan_revenue(_lines(spark, base), _products(spark, base))


def price_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold at a unit price different from the product's current price."""
    return (
        lines.select("cart_id", "product_id", "unit_price")
        .join(products.select("product_id", "price"), "product_id", "inner")
        .where(F.col("unit_price") != F.col("price"))
        .select(
            "cart_id", "product_id", "unit_price", "price",
            (F.col("unit_price") - F.col("price")).cast("decimal(11,2)").alias("price_gap"),
        )
    )


def line_price_vs_master(spark: SparkSession, base: str) -> DataFrame:
    """Cart lines whose unit price differs from the product master's price."""
    configure(spark)
    return price_drift(_lines(spark, base), _products(spark, base))


def spend_per_user(lines: DataFrame) -> DataFrame:
    """Per user of the line table: carts, lines, units, gross and net spend."""
    return lines.groupBy("user_id").agg(
        F.count_distinct("cart_id").cast("bigint").alias("carts"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast(MONEY).alias("gross"),
        F.sum("line_discounted_total").cast(MONEY).alias("net"),
    )


def user_spend(spark: SparkSession, base: str) -> DataFrame:
    """Carts, lines, units and spend per user, orphan lines included."""
    configure(spark)
    return spend_per_user(_lines(spark, base))


# --- star schema ---------------------------------------------------------------


def surrogate_key(*cols: str) -> F.Column:
    """Stable 64-bit surrogate key from natural key columns (and a copy ordinal)."""
    return F.xxhash64(*[F.col(c) for c in cols])


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per product row, with a stable surrogate key.

    Repeated product ids (which a clean table never has) get an ordinal so
    that every row keeps its own key.
    """
    attrs = ["product_id", "title", "category", "brand", "price"]
    w = Window.partitionBy("product_id").orderBy(*[F.col(c).asc_nulls_first() for c in attrs[1:]])
    return products.select(*attrs).withColumn("__copy", F.row_number().over(w)).select(
        surrogate_key("product_id", "__copy").alias("product_sk"), *attrs
    )


def dim_product(spark: SparkSession, base: str) -> DataFrame:
    """Star-schema product dimension."""
    configure(spark)
    return product_dimension(_products(spark, base))


def user_dimension(carts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per user seen in headers or lines, with carts counted in headers."""
    users = carts.select("user_id", "cart_id").unionByName(
        lines.select("user_id", F.lit(None).cast("bigint").alias("cart_id"))
    )
    agg = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("cart_id").cast("bigint").alias("carts")
    )
    return agg.select(surrogate_key("user_id").alias("user_sk"), "user_id", "carts")


def dim_user(spark: SparkSession, base: str) -> DataFrame:
    """Star-schema user dimension."""
    configure(spark)
    return user_dimension(read_input(spark, base, "shop_carts"), _lines(spark, base))


def date_key(col: F.Column) -> F.Column:
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def date_dimension(loaded_at: DataFrame, col: str = "loaded_at") -> DataFrame:
    """Every calendar day from the first to the last load date, gaps filled."""
    day = F.to_date(F.col(col).cast("timestamp"))
    span = loaded_at.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
        (((F.dayofweek(d) + 5) % 7) + 1).alias("iso_weekday"),
    )


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Star-schema date dimension over cart load days."""
    configure(spark)
    return date_dimension(read_documents(spark, base, "cart_docs"))


# --- product history ---------------------------------------------------------


def landed_products(landing: DataFrame) -> DataFrame:
    """Typed product records of passing landed files, with their ordering columns."""
    recs = landed_records(landing, "products", "record_id")
    doc = parse_strings(F.col("record"), PRODUCT_SCHEMA)
    return recs.select(
        "run_id", "landed_at", "file_name", "position", doc.alias("d")
    ).select("run_id", "landed_at", "file_name", "position", *project(F.col("d"), PRODUCT_FIELDS))


def product_history(landing: DataFrame) -> DataFrame:
    """Versions of each product: a new one when title, category, brand or price changes."""
    recs = landed_products(landing).where(F.col("product_id").isNotNull())
    hist = scd2(recs, "product_id", ORDER_ACROSS_RUNS, ["title", "category", "brand", "price"], "landed_at")
    return hist.select(
        F.monotonically_increasing_id().alias("product_sk"),
        "product_id", "version", "title", "category", "brand", "price",
        "valid_from", "valid_to", "is_current",
    )


def products_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 product history from the landed product records."""
    configure(spark)
    return product_history(read_documents(spark, base, "landing_files"))


def cart_item_facts(cart_docs: DataFrame, landing: DataFrame) -> DataFrame:
    """Merged cart lines dated by the cart's load time, with the product version then in force.

    The load time rides along the parse and the merge (one value per cart),
    so the documents are read once and never joined back.
    """
    exploded = exploded_lines(
        cart_docs.withColumn("at", F.col("loaded_at").cast("timestamp")), carry=("at",)
    )
    merged = merge_lines(exploded, latest=("at",))
    facts = version_in_force(merged, product_history(landing), "product_id", "at")
    return facts.select(
        "cart_id", "product_id", "user_id",
        date_key(F.col("at")).alias("date_key"),
        F.when(F.col("at").isNotNull(), F.col("__version")).alias("product_version"),
        "quantity", "line_total", "line_discounted_total",
    )


def fact_cart_items(spark: SparkSession, base: str) -> DataFrame:
    """Star-schema cart line fact."""
    configure(spark)
    return cart_item_facts(read_documents(spark, base, "cart_docs"), read_documents(spark, base, "landing_files"))


# --- incremental product load ------------------------------------------------

DEFAULT_HIGH_WATER = "2025-09-01 00:00:00"
PRODUCT_BUCKETS = 32  # of the incrementally kept product table
HIGH_WATER = TableSpec("product_high_water", "high_water timestamp")


def changed_products(landing: DataFrame, high_water: str) -> DataFrame:
    """Latest typed record per product among those updated after ``high_water``.

    Records without an integer id belong to no product and are left out.
    """
    recs = landed_products(landing).where(
        F.col("product_id").isNotNull()
        & (F.col("source_updated_at") > F.lit(high_water).cast("timestamp"))
    )
    cols = [f.name for f in PRODUCT_FIELDS]
    return latest_per_key(recs, ["product_id"], ORDER_ACROSS_RUNS, cols[1:]).select(*cols)


def incremental_products(spark: SparkSession, base: str, high_water: str = DEFAULT_HIGH_WATER,
                         as_of: str = DEFAULT_AS_OF, run_id: str = "changes") -> DataFrame:
    """Product records changed since the high-water mark, merged into the product table.

    The merged table is kept as version ``incremental``, which starts as the product table in
    ``base``; each load rewrites only the partitions of changed products.  Also writes the next high-water
    mark (the largest update time selected), and returns the selected records.
    """
    configure(spark)
    wh = dataset_warehouse(spark, base)
    changes = wh.write(
        changed_products(read_documents(spark, base, "landing_files"), high_water),
        TableSpec("product_changes", ", ".join(f"{f.name} {f.dtype}" for f in PRODUCT_FIELDS)),
        run_id,
    )
    wh.merge_touched(
        changes, SILVER_PRODUCTS, lambda old, new: merge_typed_products(old, new, as_of), "incremental",
        initial=_products(spark, base), buckets=PRODUCT_BUCKETS,
    )
    wh.write(changes.agg(F.max("source_updated_at").alias("high_water")), HIGH_WATER, run_id)
    return changes


# --- strict marts --------------------------------------------------------------


def _rejected(frame_name: str, rule_list: list, ctx: Context) -> F.Column:
    """True when any reject row rule of ``frame_name`` fires (NULL counts as no)."""
    cond = F.lit(False)
    for r in rule_list:
        if isinstance(r, RowRule) and r.severity == "reject" and r.frame == frame_name:
            cond = cond | F.coalesce(r.condition(ctx), F.lit(False))
    return cond


def accepted_lines(tables: dict, as_of: str) -> DataFrame:
    """Lines without reject violations, whose cart and product have none either.

    Reject conditions are evaluated as flags in the same frames the checks
    use; quarantined carts and products are removed with anti joins.
    """
    ctx = Context(as_of)
    f = rules.frames(tables, {"lines", "carts", "products"})
    lines = f["lines"].where(~_rejected("lines", rules.ITEM_RULES, ctx))
    bad_carts = f["carts"].where(_rejected("carts", rules.CART_RULES, ctx)).select("cart_id")
    products = f["products"]
    bad_rows = products.where(_rejected("products", rules.PRODUCT_RULES, ctx)).select("product_id")
    dup_skus = rules.duplicate_skus(tables, ctx).select(F.col("entity_key").alias("sku"))
    bad_sku = products.join(dup_skus, "sku", "left_semi").select("product_id")
    bad_products = bad_rows.unionByName(bad_sku)
    return (
        lines.join(bad_carts, "cart_id", "left_anti")
        .join(bad_products, "product_id", "left_anti")
        .select(*tables["silver_cart_items"].columns)
    )


def gold_sales_by_category_strict(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Category mart without quarantined lines, carts and products."""
    configure(spark)
    tables = rules.load_silver(spark, base)
    return gold.sales_by_category(accepted_lines(tables, as_of), tables["silver_products"], as_of)


def gold_top_products_strict(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """Top products without quarantined lines, carts and products."""
    configure(spark)
    tables = rules.load_silver(spark, base)
    return gold.top_products(accepted_lines(tables, as_of), tables["silver_products"], as_of, n)


# --- constraint report -------------------------------------------------------

PROBLEM = "struct<column_name: string, problem: string>"


def _problems(checks: list[tuple[str, F.Column]], kind: str) -> list[F.Column]:
    return [F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("problem")))
            for col, cond in checks]


def constraint_problems(product_docs: DataFrame, cart_docs: DataFrame) -> DataFrame:
    """Document values that would fail a silver load: required NULLs and failed casts.

    A value that can't be cast is listed as that alone.  Documents that aren't valid JSON lack all required values.
    """
    def report(target: str, df: DataFrame, key: F.Column, checks: list[F.Column]) -> DataFrame:
        fired = F.filter(F.array(*checks), lambda x: x.isNotNull())
        return df.select(F.lit(target).alias("target_table"), key.cast("string").alias("entity_key"),
                         F.explode(fired).alias("p")).select("target_table", "entity_key", "p.*")

    p = product_docs.select("product_id", parse_strings(F.col("content"), PRODUCT_SCHEMA, strict=False).alias("d"))
    p_key = F.coalesce(leaf(F.col("d"), "id").try_cast("bigint").cast("string"), F.col("product_id").cast("string"))
    p_checks = _problems([(f.name, cast_fails(leaf(F.col("d"), f.path), f.dtype)) for f in PRODUCT_FIELDS], "cast") + \
        _problems([(f.name, leaf(F.col("d"), f.path).isNull()) for f in PRODUCT_FIELDS if f.name in ("title", "category", "price")], "null")
    products = report("silver_products", p, p_key, p_checks)

    c = cart_docs.select("cart_id", parse_strings(F.col("content"), CART_FULL_SCHEMA, strict=False).alias("d"))
    c_key = F.coalesce(leaf(F.col("d"), "id").try_cast("bigint").cast("string"), F.col("cart_id").cast("string"))
    c_checks = _problems([(f.name, cast_fails(leaf(F.col("d"), f.path), f.dtype)) for f in CART_FIELDS], "cast") + \
        _problems([("user_id", leaf(F.col("d"), "userId").isNull())], "null")
    carts = report("silver_carts", c, c_key, c_checks)

    e = c.select(c_key.alias("ck"), F.col("d.userId").alias("user_raw"), F.explode("d.products").alias("e"))
    line_key = F.concat_ws("/", F.col("ck"), F.coalesce(F.col("e.id").try_cast("bigint").cast("string"), F.col("e.id")))
    cast_checks = [("user_id", cast_fails(F.col("user_raw"), "bigint"))] + [
        (f.name, cast_fails(leaf(F.col("e"), f.path), f.dtype)) for f in LINE_FIELDS]
    line_casts = report("silver_cart_items", e, line_key, _problems(cast_checks, "cast"))
    typed = e.select(
        line_key.alias("entity_key"), F.col("user_raw").try_cast("bigint").alias("user_id"),
        F.col("e.quantity").try_cast("int").alias("quantity"),
        F.col("e.price").try_cast("decimal(10,2)").alias("unit_price"),
    ).groupBy("entity_key").agg(F.min("user_id").alias("user_id"), F.sum("quantity").alias("quantity"),
                                F.min("unit_price").alias("unit_price"))
    line_nulls = report("silver_cart_items", typed, F.col("entity_key"), _problems(
        [(col, F.col(col).isNull()) for col in ("user_id", "quantity", "unit_price")], "null"))
    found = products.unionByName(carts).unionByName(line_casts).unionByName(line_nulls)
    # "cast" sorts before "null".
    return found.groupBy("target_table", "entity_key", "column_name").agg(F.min("problem").alias("problem"))


def silver_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Values in bronze documents that would make a silver load fail."""
    configure(spark)
    return constraint_problems(read_documents(spark, base, "product_docs"), read_documents(spark, base, "cart_docs"))


# --- reviews -------------------------------------------------------------------

REVIEWS_SCHEMA = string_leaf_schema([Field("id", "product_id", "bigint")], arrays={"reviews": REVIEW_FIELDS})


def reviews_of(product_docs: DataFrame) -> DataFrame:
    """One typed row per review nested in a product document."""
    d = product_docs.select(parse_strings(F.col("content"), REVIEWS_SCHEMA).alias("d"))
    return d.select(
        F.col("d.id").cast("bigint").alias("product_id"),
        F.posexplode("d.reviews").alias("position", "r"),
    ).select("product_id", F.col("position").cast("int").alias("position"), *project(F.col("r"), REVIEW_FIELDS))


def product_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews kept in bronze product documents, flattened and typed."""
    configure(spark)
    return reviews_of(read_documents(spark, base, "product_docs"))


# Check SQL (DuckDB) for the marts above, over the same input tables.
ORPHAN_LINE_REVENUE_SQL = """
WITH f AS (
  SELECT l.*, NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id) AS orphan
  FROM shop_cart_lines l
)
SELECT CAST(count(*) AS BIGINT) AS all_lines,
       CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_lines,
       CAST(count(DISTINCT product_id) FILTER (WHERE orphan) AS BIGINT) AS orphan_products,
       CAST(coalesce(sum(quantity) FILTER (WHERE orphan), 0) AS BIGINT) AS orphan_quantity,
       CAST(sum(line_total) FILTER (WHERE orphan) AS DECIMAL(22,2)) AS orphan_gross,
       CAST(sum(line_discounted_total) FILTER (WHERE orphan) AS DECIMAL(22,2)) AS orphan_net
FROM f
"""

LINE_PRICE_VS_MASTER_SQL = """
SELECT l.cart_id, l.product_id, l.unit_price, p.price,
       CAST(l.unit_price - p.price AS DECIMAL(11,2)) AS price_gap
FROM shop_cart_lines l JOIN shop_products p ON l.product_id = p.product_id
WHERE l.unit_price <> p.price
"""

USER_SPEND_SQL = """
SELECT user_id, CAST(count(DISTINCT cart_id) AS BIGINT) AS carts, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS gross, CAST(sum(line_discounted_total) AS DECIMAL(22,2)) AS net
FROM shop_cart_lines GROUP BY user_id
"""

DIM_DATE_SQL = """
WITH b AS (SELECT min(CAST(loaded_at AS DATE)) AS lo, max(CAST(loaded_at AS DATE)) AS hi FROM cart_docs),
d AS (SELECT CAST(g.generate_series AS DATE) AS calendar_date
      FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g
      WHERE b.lo IS NOT NULL)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month,
       CAST(day(calendar_date) AS INTEGER) AS day_of_month, CAST(isodow(calendar_date) AS INTEGER) AS iso_weekday
FROM d
"""


def _strict_lines_sql() -> str:
    from tierline.plans.rules import RULE_KEYS_SQL

    return RULE_KEYS_SQL + """
, bad_lines AS (SELECT entity_key FROM v WHERE severity = 'reject' AND rule_name LIKE 'items_%'),
bad_carts AS (SELECT CAST(entity_key AS BIGINT) AS cart_id FROM v WHERE severity = 'reject' AND rule_name LIKE 'carts_%'),
bad_products AS (
  SELECT CAST(entity_key AS BIGINT) AS product_id FROM v
  WHERE severity = 'reject' AND rule_name LIKE 'products_%' AND rule_name <> 'products_sku_unique'
  UNION ALL
  SELECT p.product_id FROM p JOIN v ON v.rule_name = 'products_sku_unique' AND p.sku = v.entity_key
),
kept AS (
  SELECT * FROM l
  WHERE (CAST(cart_id AS VARCHAR) || '/' || CAST(product_id AS VARCHAR)) NOT IN (SELECT entity_key FROM bad_lines)
    AND cart_id NOT IN (SELECT cart_id FROM bad_carts)
    AND product_id NOT IN (SELECT product_id FROM bad_products)
)
"""


def _on_kept(sql: str) -> str:
    return _strict_lines_sql() + sql.replace("FROM shop_cart_lines l", "FROM kept l")


GOLD_SALES_BY_CATEGORY_STRICT_SQL = _on_kept(gold.SALES_BY_CATEGORY_SQL.replace("WITH a AS (", ", a AS (", 1))
GOLD_TOP_PRODUCTS_STRICT_SQL = _on_kept(
    gold.TOP_PRODUCTS_SQL.replace("FROM (\nSELECT", "FROM (SELECT", 1)
)


PRODUCT_REVIEWS_SQL = """
SELECT CAST(json_extract_string(content, '$.id') AS BIGINT) AS product_id,
       CAST(u.pos - 1 AS INTEGER) AS position,
       CAST(json_extract_string(u.r, '$.rating') AS INTEGER) AS rating,
       json_extract_string(u.r, '$.comment') AS comment,
       json_extract_string(u.r, '$.reviewerName') AS reviewer_name,
       json_extract_string(u.r, '$.reviewerEmail') AS reviewer_email,
       CAST(CAST(json_extract_string(u.r, '$.date') AS TIMESTAMPTZ) AS TIMESTAMP) AS review_at
FROM product_docs,
     unnest(CAST(coalesce(json_extract(content, '$.reviews'), '[]') AS JSON[])) WITH ORDINALITY AS u(r, pos)
"""


def _landed_products_sql() -> str:
    from tierline.plans.bronze import LANDED_RECORDS_SQL

    return LANDED_RECORDS_SQL + """
, t AS (
  SELECT run_id, landed_at, file_name, position,
         CAST(json_extract_string(rec, '$.id') AS BIGINT) AS product_id,
         json_extract_string(rec, '$.title') AS title,
         json_extract_string(rec, '$.category') AS category,
         json_extract_string(rec, '$.brand') AS brand,
         json_extract_string(rec, '$.sku') AS sku,
         CAST(json_extract_string(rec, '$.price') AS DECIMAL(10,2)) AS price,
         CAST(json_extract_string(rec, '$.discountPercentage') AS DECIMAL(5,2)) AS discount_percentage,
         CAST(json_extract_string(rec, '$.rating') AS DECIMAL(3,2)) AS rating,
         CAST(json_extract_string(rec, '$.stock') AS INTEGER) AS stock,
         json_extract_string(rec, '$.availabilityStatus') AS availability_status,
         CAST(json_extract_string(rec, '$.minimumOrderQuantity') AS INTEGER) AS minimum_order_quantity,
         CAST(CAST(json_extract_string(rec, '$.meta.createdAt') AS TIMESTAMPTZ) AS TIMESTAMP) AS source_created_at,
         CAST(CAST(json_extract_string(rec, '$.meta.updatedAt') AS TIMESTAMPTZ) AS TIMESTAMP) AS source_updated_at
  FROM ids WHERE entity = 'products'
)
"""


# Product history without its free surrogate key (tests compare the rest).
PRODUCT_HISTORY_SQL = _landed_products_sql() + """
, f AS (
  SELECT *, row_number() OVER w AS rn, lag(title) OVER w AS pt, lag(category) OVER w AS pc,
         lag(brand) OVER w AS pb, lag(price) OVER w AS pp
  FROM t WHERE product_id IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY run_id, landed_at, file_name, position)
), versions AS (
  SELECT * FROM f
  WHERE rn = 1 OR title IS DISTINCT FROM pt OR category IS DISTINCT FROM pc
     OR brand IS DISTINCT FROM pb OR price IS DISTINCT FROM pp
)
SELECT product_id,
       CAST(row_number() OVER w AS INTEGER) AS version, title, category, brand, price,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY product_id ORDER BY run_id, landed_at, file_name, position)
"""

FACT_CART_ITEMS_SQL = f"""
WITH sc AS ({PRODUCT_HISTORY_SQL.replace("landed_at AS valid_from", "CAST(landed_at AS TIMESTAMP) AS valid_from").replace("lead(landed_at) OVER w AS valid_to", "CAST(lead(landed_at) OVER w AS TIMESTAMP) AS valid_to")}),
ml AS ({MERGE_CART_LINES_SQL}),
ld AS (SELECT CAST(json_extract_string(content, '$.id') AS BIGINT) AS cart_id, max(loaded_at) AS at
       FROM cart_docs GROUP BY 1)
SELECT ml.cart_id, ml.product_id, ml.user_id,
       CAST(strftime(ld.at, '%Y%m%d') AS INTEGER) AS date_key,
       (SELECT max(sc.version) FROM sc WHERE sc.product_id = ml.product_id AND sc.valid_from <= ld.at
          AND (sc.valid_to IS NULL OR ld.at < sc.valid_to)) AS product_version,
       ml.quantity, ml.line_total, ml.line_discounted_total
FROM ml LEFT JOIN ld ON ml.cart_id = ld.cart_id
"""

INCREMENTAL_PRODUCTS_SQL = _landed_products_sql() + """
SELECT product_id, title, category, brand, sku, price, discount_percentage, rating, stock,
       availability_status, minimum_order_quantity, source_created_at, source_updated_at
FROM t
WHERE source_updated_at > TIMESTAMP '2025-09-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY run_id DESC, landed_at DESC, file_name DESC, position DESC) = 1
"""
