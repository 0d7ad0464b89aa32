"""A small hand-made retail fixture (all rows made up for the tests).

It passes every quality rule and covers a repeated cart line, a missing
brand, an unsold product, an unknown field, a cart spanning two categories
and a revenue tie.
"""

from __future__ import annotations

import json

PRODUCTS = [
    {"id": 1, "title": "Lampe à poser", "category": "home", "brand": "Luma", "sku": "H-1", "price": 10.0,
     "discountPercentage": 10, "rating": 4.5, "stock": 5, "availabilityStatus": "In Stock",
     "minimumOrderQuantity": 1, "tags": ["light"],
     "meta": {"createdAt": "2024-01-01T00:00:00Z", "updatedAt": "2024-02-01T00:00:00Z"}},
    {"id": 2, "title": "Mug", "category": "home", "sku": "H-2", "price": 4.5, "discountPercentage": 0,
     "rating": 5, "stock": 20, "availabilityStatus": "In Stock", "minimumOrderQuantity": 1,
     "meta": {"createdAt": "2024-01-01T00:00:00Z", "updatedAt": "2024-01-01T00:00:00Z"}},
    {"id": 3, "title": "Pen", "category": "office", "brand": "Inko", "sku": "O-1", "price": 2.0,
     "discountPercentage": 10, "rating": 3.25, "stock": 0, "availabilityStatus": "Out of Stock",
     "minimumOrderQuantity": 5,
     "meta": {"createdAt": "2024-01-01T00:00:00Z", "updatedAt": "2024-03-01T10:00:00+02:00"}},
    {"id": 4, "title": "Desk", "category": "office", "brand": "Inko", "sku": "O-2", "price": 100.0,
     "discountPercentage": 5, "rating": 0, "stock": 3, "availabilityStatus": "Low Stock",
     "minimumOrderQuantity": 1},
]

CARTS = [
    {"id": 10, "userId": 7, "total": 34.5, "discountedTotal": 30.5, "totalProducts": 3, "totalQuantity": 4,
     "products": [
         {"id": 1, "quantity": 2, "price": 10.0, "discountPercentage": 10, "total": 20.0, "discountedTotal": 18.0},
         {"id": 2, "quantity": 1, "price": 4.5, "discountPercentage": 0, "total": 4.5, "discountedTotal": 4.5},
         {"id": 1, "quantity": 1, "price": 10.0, "discountPercentage": 20, "total": 10.0, "discountedTotal": 8.0}]},
    {"id": 11, "userId": 8, "total": 14.5, "discountedTotal": 13.5, "totalProducts": 2, "totalQuantity": 6,
     "products": [
         {"id": 3, "quantity": 5, "price": 2.0, "discountPercentage": 10, "total": 10.0, "discountedTotal": 9.0},
         {"id": 2, "quantity": 1, "price": 4.5, "discountPercentage": 0, "total": 4.5, "discountedTotal": 4.5}]},
]


def docs(spark, records, key):
    """A bronze-like table (key, content, loaded_at) from records."""
    rows = [(r["id"], json.dumps(r, ensure_ascii=False)) for r in records]
    return spark.createDataFrame(rows, f"{key} bigint, content string").selectExpr(
        key, "content", "CAST('2025-01-01 00:00:00' AS TIMESTAMP_NTZ) AS loaded_at"
    )


def silver(spark, as_of="2025-01-01 00:00:00"):
    """The three silver tables built from the fixture with the library."""
    from tierline.plans import model, silver as s

    products = s.merge_products(model.SILVER_PRODUCTS.empty(spark), docs(spark, PRODUCTS, "product_id"), as_of)
    carts = s.merge_carts(model.SILVER_CARTS.empty(spark), docs(spark, CARTS, "cart_id"), as_of)
    items = s.merge_cart_items(model.SILVER_CART_ITEMS.empty(spark), docs(spark, CARTS, "cart_id"), as_of)
    return {"silver_products": products.cache(), "silver_carts": carts.cache(), "silver_cart_items": items.cache()}
