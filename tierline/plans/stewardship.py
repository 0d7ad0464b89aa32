"""Reports for data stewards on silver products.

The quality rules compare text exactly, as the marts do; these reports show
where near-identical spellings split a category or hide a repeated SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import strip_spaces
from tierline.operators.quality import spelling_variants
from tierline.session import configure
from tierline.sources.tables import read_input


def category_variants(spark: SparkSession, base: str) -> DataFrame:
    """Category spellings that differ only by case or surrounding white space.

    Each spelling is its own row in the category mart; this report lists the
    spellings that a steward would most likely merge.
    """
    configure(spark)
    return spelling_variants(read_input(spark, base, "shop_products"), "category")


def sku_variants(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank SKUs that differ only by case or surrounding white space.

    The SKU uniqueness rule compares SKUs exactly; these near-duplicates
    escape it.
    """
    configure(spark)
    products = read_input(spark, base, "shop_products")
    return spelling_variants(products.where(strip_spaces(F.col("sku")) != ""), "sku").where(
        F.col("normalized") != ""
    )


# Check SQL (DuckDB) for the two reports.
CATEGORY_VARIANTS_SQL = """
WITH c AS (
  SELECT category AS variant, count(*) AS rows,
         lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalized
  FROM shop_products WHERE category IS NOT NULL GROUP BY category
)
SELECT normalized, variant, CAST(rows AS BIGINT) AS rows,
       CAST(count(*) OVER (PARTITION BY normalized) AS BIGINT) AS spellings
FROM c QUALIFY count(*) OVER (PARTITION BY normalized) > 1
"""

SKU_VARIANTS_SQL = """
WITH c AS (
  SELECT sku AS variant, count(*) AS rows,
         lower(regexp_replace(sku, '^\\s+|\\s+$', '', 'g')) AS normalized
  FROM shop_products WHERE sku IS NOT NULL AND trim(sku, ' ') <> '' GROUP BY sku
)
SELECT normalized, variant, CAST(rows AS BIGINT) AS rows,
       CAST(count(*) OVER (PARTITION BY normalized) AS BIGINT) AS spellings
FROM c WHERE normalized <> '' QUALIFY count(*) OVER (PARTITION BY normalized) > 1
"""
