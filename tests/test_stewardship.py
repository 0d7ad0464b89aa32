import pytest

from conftest import data_dir, duck, rows
from tierline.operators.quality import spelling_variants
from tierline.plans import stewardship


def test_variants_group_case_and_space_spellings(spark):
    df = spark.createDataFrame([("Home",), ("home ",), ("home ",), ("garden",), ("\tHOME",), (None,)], "category string")
    got = rows(spelling_variants(df, "category").collect())
    assert got == rows([("home", "Home", 1, 3), ("home", "home ", 2, 3), ("home", "\tHOME", 1, 3)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (stewardship.category_variants, stewardship.CATEGORY_VARIANTS_SQL),
    (stewardship.sku_variants, stewardship.SKU_VARIANTS_SQL),
])
def test_reports_match_check_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert rows(job(spark, base).collect()) == rows(duck(base).execute(sql).fetchall())
