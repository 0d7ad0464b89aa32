"""The retail data model: source field mappings, table specs and defaults."""

from __future__ import annotations

from tierline.functions.json import Field
from tierline.sources.tables import TableSpec

# The instant a run is evaluated at when the caller does not give one: the
# day after the last scheduled extraction of the sample data.
DEFAULT_AS_OF = "2026-03-06 05:00:00"
# Run id used when a job is started by hand rather than by the daily schedule.
DEFAULT_RUN_ID = "manual__2026-03-06T05:00:00+00:00"

# Product record fields read into silver_products (JSON path, column, type).
PRODUCT_FIELDS = [
    Field("id", "product_id", "bigint"),
    Field("title", "title", "string"),
    Field("category", "category", "string"),
    Field("brand", "brand", "string"),
    Field("sku", "sku", "string"),
    Field("price", "price", "decimal(10,2)"),
    Field("discountPercentage", "discount_percentage", "decimal(5,2)"),
    Field("rating", "rating", "decimal(3,2)"),
    Field("stock", "stock", "int"),
    Field("availabilityStatus", "availability_status", "string"),
    Field("minimumOrderQuantity", "minimum_order_quantity", "int"),
    Field("meta.createdAt", "source_created_at", "timestamp"),
    Field("meta.updatedAt", "source_updated_at", "timestamp"),
]
PRODUCT_REQUIRED = ("product_id", "title", "category", "price")
# Columns an existing product takes from a newer document; the rest keep
# their first-seen values.
PRODUCT_REFRESHED = ("title", "price", "stock", "source_updated_at")

# Cart header fields read into silver_carts.
CART_FIELDS = [
    Field("id", "cart_id", "bigint"),
    Field("userId", "user_id", "bigint"),
    Field("total", "total", "decimal(12,2)"),
    Field("discountedTotal", "discounted_total", "decimal(12,2)"),
    Field("totalProducts", "total_products", "int"),
    Field("totalQuantity", "total_quantity", "int"),
]
CART_REQUIRED = ("cart_id", "user_id")

# Fields of each element of a cart's products array, read into cart lines.
LINE_FIELDS = [
    Field("id", "product_id", "bigint"),
    Field("quantity", "quantity", "int"),
    Field("price", "unit_price", "decimal(10,2)"),
    Field("discountPercentage", "discount_percentage", "decimal(5,2)"),
    Field("total", "line_total", "decimal(12,2)"),
    Field("discountedTotal", "line_discounted_total", "decimal(12,2)"),
]
LINE_REQUIRED = ("cart_id", "product_id", "user_id", "quantity", "unit_price")

# Fields of each element of a product's reviews array.
REVIEW_FIELDS = [
    Field("rating", "rating", "int"),
    Field("comment", "comment", "string"),
    Field("reviewerName", "reviewer_name", "string"),
    Field("reviewerEmail", "reviewer_email", "string"),
    Field("date", "review_at", "timestamp"),
]

LANDING = TableSpec(
    "landing_files",
    "file_id bigint, entity string, run_id string, file_name string, "
    "landed_at timestamp, body string",
    keys=("file_id",),
)

BRONZE_PRODUCTS = TableSpec(
    "bronze_products",
    "product_id bigint, content string, loaded_at timestamp_ntz",
    keys=("product_id",),
    required=("product_id", "content"),
)
BRONZE_CARTS = TableSpec(
    "bronze_carts",
    "cart_id bigint, content string, loaded_at timestamp_ntz",
    keys=("cart_id",),
    required=("cart_id", "content"),
)

SILVER_PRODUCTS = TableSpec(
    "silver_products",
    "product_id bigint, title string, category string, brand string, sku string, "
    "price decimal(10,2), discount_percentage decimal(5,2), rating decimal(3,2), "
    "stock int, availability_status string, minimum_order_quantity int, "
    "source_created_at timestamp, source_updated_at timestamp, transformed_at timestamp",
    keys=("product_id",),
    required=PRODUCT_REQUIRED,
)
SILVER_CARTS = TableSpec(
    "silver_carts",
    "cart_id bigint, user_id bigint, total decimal(12,2), discounted_total decimal(12,2), "
    "total_products int, total_quantity int, transformed_at timestamp",
    keys=("cart_id",),
    required=CART_REQUIRED,
)
SILVER_CART_ITEMS = TableSpec(
    "silver_cart_items",
    "cart_id bigint, product_id bigint, user_id bigint, quantity int, "
    "unit_price decimal(10,2), discount_percentage decimal(5,2), "
    "line_total decimal(12,2), line_discounted_total decimal(12,2), transformed_at timestamp",
    keys=("cart_id", "product_id"),
    required=LINE_REQUIRED,
)

QUALITY_CHECK_LOG = TableSpec(
    "quality_check_log",
    "id bigint, run_id string, target_table string, rule_name string, severity string, "
    "entity_key string, details string, checked_at timestamp",
    required=("id", "run_id", "target_table", "rule_name", "severity"),
)
QUALITY_REJECTS = TableSpec(
    "quality_rejects",
    "id bigint, run_id string, target_table string, rule_name string, "
    "entity_key string, details string, rejected_at timestamp",
    required=("id", "run_id", "target_table", "rule_name"),
)
FILES_SET_ASIDE = TableSpec(
    "files_set_aside",
    "file_id bigint, entity string, run_id string, file_name string, landed_at timestamp, reason string, body string",
    keys=("file_id",),
    required=("file_id", "reason"),
)

GOLD_SALES_BY_CATEGORY = TableSpec(
    "gold_sales_by_category",
    "category string, nb_produits int, nb_paniers int, quantite_vendue bigint, "
    "ca_brut decimal(14,2), ca_net decimal(14,2), remise_moyenne_pct decimal(5,2), "
    "panier_moyen decimal(12,2), computed_at timestamp",
    keys=("category",),
    required=("category",),
)
GOLD_TOP_PRODUCTS = TableSpec(
    "gold_top_products",
    "rang int, product_id bigint, title string, category string, brand string, "
    "quantite_vendue bigint, ca_net decimal(14,2), nb_paniers int, computed_at timestamp",
    keys=("rang",),
    required=("rang", "product_id", "title", "category"),
)

# Input table names and the silver table each stands for.
SILVER_INPUTS = {
    "silver_products": "shop_products",
    "silver_carts": "shop_carts",
    "silver_cart_items": "shop_cart_lines",
}
BRONZE_INPUTS = {"products": "product_docs", "carts": "cart_docs"}
