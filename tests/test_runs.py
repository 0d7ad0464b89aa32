"""Daily runs, replays and streams."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import rows
from hand import CARTS, PRODUCTS
from tierline.plans import bronze, pipeline
from tierline.plans.model import (
    BRONZE_CARTS, BRONZE_PRODUCTS, GOLD_SALES_BY_CATEGORY, LANDING, SILVER_CART_ITEMS, SILVER_CARTS,
    SILVER_PRODUCTS,
)
from tierline.sources.tables import Warehouse, dataset_warehouse

RUN = "scheduled__2024-12-31T05:00:00+00:00"
AS_OF = "2025-01-01 00:00:00"


def hand_folder(spark) -> str:
    """An input folder with the hand fixture landed as one run and empty tables."""
    base = tempfile.mkdtemp(prefix="tierline-hand-")
    files = [
        (1, "products", RUN, "products/1.json", datetime(2024, 12, 31, 5, 1), json.dumps({"products": PRODUCTS})),
        (2, "carts", RUN, "carts/1.json", datetime(2024, 12, 31, 5, 2), json.dumps({"carts": CARTS})),
    ]
    spark.createDataFrame(files, LANDING.schema).write.parquet(os.path.join(base, "landing_files.parquet"))
    for name, spec in [("product_docs", BRONZE_PRODUCTS), ("cart_docs", BRONZE_CARTS), ("shop_products", SILVER_PRODUCTS),
                       ("shop_carts", SILVER_CARTS), ("shop_cart_lines", SILVER_CART_ITEMS)]:
        spec.empty(spark).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def snapshot(wh: Warehouse, run: str) -> dict:
    out = {}
    for spec in (BRONZE_PRODUCTS, BRONZE_CARTS, SILVER_PRODUCTS, SILVER_CARTS, SILVER_CART_ITEMS, GOLD_SALES_BY_CATEGORY):
        out[spec.name] = rows(wh.read(spec, run).collect())
    return out


def test_clean_day_passes_every_gate_and_publishes_gold(spark):
    base = hand_folder(spark)
    outcome = {r.target_table: r for r in pipeline.daily_run(spark, base, RUN, AS_OF).collect()}
    assert all(r.passed for r in outcome.values()) and outcome["silver_cart_items"].blocking_rules == []
    wh = dataset_warehouse(spark, base)
    gold = {r.category: r.ca_net for r in wh.read(GOLD_SALES_BY_CATEGORY, RUN).collect()}
    assert {k: str(v) for k, v in gold.items()} == {"home": "35.00", "office": "9.00"}
    assert rows(wh.read(GOLD_SALES_BY_CATEGORY, pipeline.CURRENT).collect()) == rows(wh.read(GOLD_SALES_BY_CATEGORY, RUN).collect())
    first = snapshot(wh, RUN)
    again = pipeline.replay_run(spark, base, RUN, AS_OF).collect()
    assert rows(again) == rows(outcome.values())
    assert snapshot(wh, RUN) == first


def test_sample_day_blocks_gold(spark, sf001):
    out = {r.target_table: r for r in pipeline.daily_run(spark, sf001, as_of="2026-03-06 05:00:00").collect()}
    assert set(out) == {"silver_products", "silver_carts", "silver_cart_items"}
    assert not out["silver_cart_items"].passed and "items_reconciliation" in out["silver_cart_items"].blocking_rules
    assert not dataset_warehouse(spark, sf001).exists(GOLD_SALES_BY_CATEGORY.name, pipeline.CURRENT)


def test_resuming_a_stopped_day_ends_as_one_clean_run(spark, tmp_path):
    from tierline.plans.model import QUALITY_CHECK_LOG

    base = hand_folder(spark)
    landing_df = spark.read.parquet(os.path.join(base, "landing_files.parquet"))
    state = pipeline.initial_state(spark, base)
    clean = Warehouse(spark, str(tmp_path / "clean"))
    resumed = Warehouse(spark, str(tmp_path / "resumed"))
    want = rows(pipeline.run_day(spark, landing_df, state, RUN, AS_OF, clean).collect())
    # The second warehouse stops after bronze, then resumes from its archive.
    pipeline.load_bronze(spark, landing_df, state, RUN, AS_OF, resumed)
    got = rows(pipeline.run_day(spark, pipeline.archived_landing(resumed, RUN), state, RUN, AS_OF, resumed,
                                archive=()).collect())
    assert got == want
    assert snapshot(resumed, RUN) == snapshot(clean, RUN)
    log_cols = ["target_table", "rule_name", "severity", "entity_key", "details"]
    assert rows(resumed.read_all(QUALITY_CHECK_LOG, 2).select(log_cols).collect()) == rows(
        clean.read_all(QUALITY_CHECK_LOG, 2).select(log_cols).collect())


def test_replay_after_a_bad_file_was_sent_again(spark):
    # Made up: the carts arrive truncated, then whole.
    base = hand_folder(spark)
    path = os.path.join(base, "landing_files.parquet")
    good = spark.createDataFrame(spark.read.parquet(path).collect(), LANDING.schema)
    cut = good.withColumn("body", F.when(F.col("entity") == "carts", F.expr("left(body, 50)")).otherwise(F.col("body")))
    spark.createDataFrame(cut.collect(), LANDING.schema).write.mode("overwrite").parquet(path)
    for _ in range(2):
        with pytest.raises(bronze.BronzeLoadFailed):
            pipeline.replay_run(spark, base, RUN, AS_OF)
    good.write.mode("overwrite").parquet(path)
    assert all(r.passed for r in pipeline.replay_run(spark, base, RUN, AS_OF).collect())


def test_backfill_goes_on_after_a_bad_day(spark, tmp_path):
    # Made up: four days; the second has truncated carts and a new product, the third can't be typed, the last one breaks a blocking rule.
    def day(n):
        return f"scheduled__2025-01-0{n}T05:00:00+00:00"

    def landed(n, entity, records, end=None):
        return (10 * n + len(entity), entity, day(n), f"{entity}/{n}", datetime(2025, 1, n, 6), json.dumps({entity: records})[:end])

    extra = PRODUCTS[3] | {"id": 50, "sku": "H-9"}
    files = [
        landed(1, "products", PRODUCTS), landed(1, "carts", CARTS),
        landed(2, "products", [extra]), landed(2, "carts", CARTS, 40),
        landed(3, "carts", [CARTS[0] | {"id": 77, "total": "a lot"}]),
        landed(4, "carts", [CARTS[0] | {"id": 77}]),
        landed(5, "carts", [CARTS[0] | {"id": 77, "total": 1}]),
        (99, "carts", "manual", "carts/x", datetime(2025, 1, 9), "{}"),
    ]
    landing_df = spark.createDataFrame(files, LANDING.schema)
    empty = {name: spec.empty(spark) for name, (_, spec) in pipeline.STATE_INPUTS.items()}
    wh = Warehouse(spark, str(tmp_path))
    report = pipeline.backfill(spark, landing_df, empty, wh)
    got = {(r.run_id, r.target_table): tuple(r)[2:] for r in report.collect()}
    lines = wh.read(SILVER_CART_ITEMS, day(1)).count()
    assert len(got) == 15
    assert got[day(1), "silver_cart_items"] == (lines, 0, 0, [], True, day(1))
    for n in (2, 3):
        assert got[day(n), "silver_products"] == (len(PRODUCTS), None, None, None, False, day(1))
        assert got[day(n), "silver_cart_items"] == (lines, None, None, None, False, day(1))
    # The product of the second day reaches silver with the next good day.
    assert got[day(4), "silver_products"] == (len(PRODUCTS) + 1, 0, 0, [], True, day(4))
    assert got[day(5), "silver_cart_items"][3:] == (["items_reconciliation"], False, day(4))
    assert got[day(5), "silver_carts"] == (3, 1, 0, [], False, day(4))
    current = rows(wh.read(GOLD_SALES_BY_CATEGORY, pipeline.CURRENT).collect())
    assert current == rows(wh.read(GOLD_SALES_BY_CATEGORY, day(4)).collect()) != []
    assert rows(pipeline.backfill(spark, landing_df, empty, wh).collect()) == rows(report.collect())


def test_command_line_runs_a_day(spark):
    from tierline.__main__ import main

    base = hand_folder(spark)
    assert main(["daily", "--input", base, "--run-id", RUN, "--as-of", AS_OF]) == 0
    assert main(["backfill", "--input", base]) == 0
    assert main(["check", "--input", base, "--table", "silver_carts"]) == 0
    assert main(["stream", "--input", base, "--table", "run_volumes"]) == 0
