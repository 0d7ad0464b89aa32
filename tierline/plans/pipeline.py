"""One day end to end: bronze, silver, checks and gates, then gold.

Every table a run writes goes to its own version folder named by the run id,
so a rerun of the same run replaces exactly what the run wrote and nothing
else: replaying a day is idempotent.  A run starts from the previous run's
versions, or from the given input tables for the first run.  Only small
per-table verdicts ever reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.operators.quality import gate, summarize
from tierline.plans import rules
from tierline.plans.bronze import ARCHIVE, ENTITIES, BronzeLoadFailed, ingest_run, newest_clean_run, scheduled_at
from tierline.plans.gold import sales_by_category, top_products
from tierline.plans.model import (
    BRONZE_CARTS,
    BRONZE_PRODUCTS,
    DEFAULT_AS_OF,
    GOLD_SALES_BY_CATEGORY,
    GOLD_TOP_PRODUCTS,
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
)
from tierline.plans.silver import merge_cart_items, merge_carts, merge_products
from tierline.session import configure
from tierline.sources.tables import Warehouse, dataset_warehouse, read_documents, read_input

LOG = logging.getLogger(__name__)

CURRENT = "current"  # the version of a gold mart that reports read

STATE_INPUTS = {
    "bronze_products": ("product_docs", BRONZE_PRODUCTS),
    "bronze_carts": ("cart_docs", BRONZE_CARTS),
    "silver_products": ("shop_products", SILVER_PRODUCTS),
    "silver_carts": ("shop_carts", SILVER_CARTS),
    "silver_cart_items": ("shop_cart_lines", SILVER_CART_ITEMS),
}


def together(*jobs: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run jobs that don't depend on each other side by side, so that one's last tasks leave no cores idle.

    All end before this returns or raises the first error.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [run.result() for run in [pool.submit(job) for job in jobs]]


def initial_state(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Bronze and silver tables as given in an input folder."""
    return {name: spec.conform(read_input(spark, base, src)) for name, (src, spec) in STATE_INPUTS.items()}


def state_after(warehouse: Warehouse, run_id: str) -> dict[str, DataFrame]:
    """Bronze and silver tables as written by an earlier run."""
    return {name: warehouse.read(spec, run_id) for name, (_, spec) in STATE_INPUTS.items()}


def latest_clean_run_all(landing: DataFrame) -> str | None:
    """The newest run id whose files of every entity pass."""
    return newest_clean_run(landing, tuple(ENTITIES))


def run_outcome(logs: Mapping[str, DataFrame], tables: Mapping[str, DataFrame], threshold: str) -> DataFrame:
    """Per checked table: rejects, warnings, blocking rules, rate and pass flag."""
    log = None
    for target in rules.TARGETS:
        log = logs[target] if log is None else log.unionByName(logs[target])
    counts = rules.row_counts(tables)
    verdict = gate(summarize(log, counts, rules.TARGETS), threshold)
    return verdict.select(
        "target_table", "rejects", "warnings", "blocking_rules", "reject_rate",
        (F.col("verdict") == "pass").alias("passed"), "total_rows",
    )


def load_bronze(
    spark: SparkSession, landing: DataFrame, state: Mapping[str, DataFrame], run_id: str, as_of: str,
    warehouse: Warehouse, archive: Collection[str] = tuple(ENTITIES),
) -> dict[str, DataFrame]:
    """Validate, archive, split and upsert one run's files for both entities.

    ``archive`` names the entities whose files are to be kept for a replay.
    Raises ``BronzeLoadFailed`` on a bad run, before anything downstream.
    """
    names = [f"bronze_{entity}" for entity in ENTITIES]
    tables = together(*[
        lambda name=name, entity=entity: ingest_run(
            spark, landing, state[name], entity, run_id, as_of, warehouse, entity in archive)
        for name, entity in zip(names, ENTITIES)
    ])
    return dict(zip(names, tables))


def load_silver(
    bronze: Mapping[str, DataFrame], state: Mapping[str, DataFrame], run_id: str, as_of: str, warehouse: Warehouse,
) -> dict[str, DataFrame]:
    """Build and write the three silver tables from the new bronze tables."""
    tables = together(
        lambda: warehouse.write(
            merge_products(state["silver_products"], bronze["bronze_products"], as_of), SILVER_PRODUCTS, run_id),
        lambda: warehouse.write(
            merge_carts(state["silver_carts"], bronze["bronze_carts"], as_of), SILVER_CARTS, run_id),
        lambda: warehouse.write(
            merge_cart_items(state["silver_cart_items"], bronze["bronze_carts"], as_of), SILVER_CART_ITEMS, run_id),
    )
    return dict(zip(rules.TARGETS, tables))


def check_silver(silver: Mapping[str, DataFrame], run_id: str, as_of: str, warehouse: Warehouse,
                 threshold: str = rules.REJECT_THRESHOLD) -> DataFrame:
    """Write each table's check log and rejects, then return the per-table outcome."""
    logs = together(*[lambda t=t: rules.record_checks(warehouse, silver, t, run_id, as_of) for t in rules.TARGETS])
    return run_outcome(dict(zip(rules.TARGETS, logs)), silver, threshold)


def load_gold(silver: Mapping[str, DataFrame], run_id: str, as_of: str, warehouse: Warehouse) -> None:
    """Write both gold marts for this run, then replace the current ones by them."""
    items, products = silver[rules.ITEMS], silver[rules.PRODUCTS]
    specs = [GOLD_SALES_BY_CATEGORY, GOLD_TOP_PRODUCTS]
    marts = together(
        lambda: warehouse.write(sales_by_category(items, products, as_of), specs[0], run_id),
        lambda: warehouse.write(top_products(items, products, as_of), specs[1], run_id),
    )
    for mart, spec in zip(marts, specs):
        warehouse.write(mart, spec, CURRENT)


def run_day(
    spark: SparkSession,
    landing: DataFrame,
    state: Mapping[str, DataFrame],
    run_id: str,
    as_of: str,
    warehouse: Warehouse,
    threshold: str = rules.REJECT_THRESHOLD,
    archive: Collection[str] = tuple(ENTITIES),
) -> DataFrame:
    """Load one run through every layer and return its per-table outcome.

    A bad bronze run raises before silver.  Check logs and rejects are
    written before the gates are read; the current gold marts are replaced only
    when all three tables pass.
    """
    bronze = load_bronze(spark, landing, state, run_id, as_of, warehouse, archive)
    silver = load_silver(bronze, state, run_id, as_of, warehouse)
    outcome = check_silver(silver, run_id, as_of, warehouse, threshold)
    publish(silver, outcome.collect(), run_id, as_of, warehouse)
    return outcome.drop("total_rows")


def publish(silver: Mapping[str, DataFrame], verdicts: list[Row], run_id: str, as_of: str, warehouse: Warehouse) -> bool:
    """Refresh the gold marts if every table passed its gate; say whether they were."""
    if all(r["passed"] for r in verdicts):
        load_gold(silver, run_id, as_of, warehouse)
        LOG.info("run %s: gold refreshed", run_id)
        return True
    LOG.warning("run %s: gates failed %s; gold left as it was", run_id,
                [r["target_table"] for r in verdicts if not r["passed"]])
    return False


def daily_run(spark: SparkSession, base: str, run_id: str | None = None, as_of: str = DEFAULT_AS_OF,
              previous_run_id: str | None = None) -> DataFrame:
    """Run one day end to end over the landed files in ``base``.

    The starting state is the previous run's tables when ``previous_run_id``
    is given, else the bronze and silver tables in ``base``.  Without a run
    id, the newest run whose files all pass is loaded.
    """
    configure(spark)
    warehouse = dataset_warehouse(spark, base)
    landing = read_documents(spark, base, "landing_files")
    run_id = run_id or latest_clean_run_all(landing)
    if run_id is None:
        raise ValueError("no landed run has only valid files; name one with run_id")
    state = state_after(warehouse, previous_run_id) if previous_run_id else initial_state(spark, base)
    return run_day(spark, landing, state, run_id, as_of, warehouse)


def archived_landing(warehouse: Warehouse, run_id: str) -> DataFrame:
    """The landed files a run archived, for every entity."""
    out = None
    for entity in ENTITIES:
        part = warehouse.read(ARCHIVE, entity, run_id)
        out = part if out is None else out.unionByName(part)
    return out


def replay_run(spark: SparkSession, base: str, run_id: str | None = None, as_of: str = DEFAULT_AS_OF,
               previous_run_id: str | None = None) -> DataFrame:
    """Rerun a day from its archived payloads so every layer ends as after one success.

    An entity that the run didn't archive is loaded from the landed files, which are
    archived once they pass, so that a file that was bad can be sent again.  Every step
    replaces the run's own versions, so the outcome and all tables equal those of a
    single successful run.
    """
    configure(spark)
    warehouse = dataset_warehouse(spark, base)
    landing = read_documents(spark, base, "landing_files")
    run_id = run_id or latest_clean_run_all(landing)
    if run_id is None:
        raise ValueError("no landed run has only valid files; name one with run_id")
    missing = [entity for entity in ENTITIES if not warehouse.exists(ARCHIVE.name, entity, run_id)]
    files = archived_landing(warehouse, run_id).unionByName(landing.where(F.col("entity").isin(missing)))
    state = state_after(warehouse, previous_run_id) if previous_run_id else initial_state(spark, base)
    return run_day(spark, files, state, run_id, as_of, warehouse, archive=missing)


BACKFILL_SCHEMA = (
    "run_id string, target_table string, total_rows bigint, rejects bigint, warnings bigint, "
    "blocking_rules array<string>, passed boolean, gold_run_id string"
)


def backfill(spark: SparkSession, landing: DataFrame, state: Mapping[str, DataFrame], warehouse: Warehouse,
             threshold: str = rules.REJECT_THRESHOLD) -> DataFrame:
    """Run every scheduled day of the landed files in order, each from the tables the day before left.

    A day runs as of its scheduled instant.  An entity whose files fail keeps its bronze table, and
    the other one is still loaded.  If any load of a day fails, all silver tables stay as they were, nothing is checked or
    published, and the next day goes on.  Silver changes stay when a gate fails; the
    current gold marts then stay those of the last day that passed.

    Returns a row for each run and silver table: its rows after the run, the figures of its checks (NULL if
    none ran), whether it passed, and the run whose gold marts are current, if any.
    """
    days = landing.select("run_id", scheduled_at("run_id").alias("as_of")).where("as_of IS NOT NULL").distinct()
    state, report, gold_run = dict(state), [], None
    counts = {r.target_table: r.total_rows for r in rules.row_counts({t: state[t] for t in rules.TARGETS}).collect()}
    # One row for each day.
    for run_id, as_of in sorted((r.run_id, f"{r.as_of:%Y-%m-%d %H:%M:%S.%f}") for r in days.select("run_id", F.col("as_of").cast("timestamp_ntz").alias("as_of")).collect()):
        verdicts = {}
        try:
            failures = _advance_bronze(spark, landing, state, run_id, as_of, warehouse)
            if failures:
                raise failures[0]
            state |= load_silver(state, state, run_id, as_of, warehouse)
        except (BronzeLoadFailed, PySparkException) as error:
            LOG.warning("run %s: load failed, silver left as it was: %s", run_id, str(error).split("\n")[0])
        else:
            outcome = check_silver(state, run_id, as_of, warehouse, threshold).collect()
            verdicts = {r.target_table: r for r in outcome}
            counts = {t: r.total_rows for t, r in verdicts.items()}
            if publish(state, outcome, run_id, as_of, warehouse):
                gold_run = run_id
        for table in rules.TARGETS:
            found = verdicts.get(table)
            figures = (found.rejects, found.warnings, found.blocking_rules, found.passed) if found else (None, None, None, False)
            report.append((run_id, table, counts[table], *figures, gold_run))
    return spark.createDataFrame(report, BACKFILL_SCHEMA)


def _advance_bronze(spark: SparkSession, landing: DataFrame, state: dict[str, DataFrame], run_id: str, as_of: str,
                    warehouse: Warehouse) -> list[Exception]:
    """Replace the bronze tables whose files of a run load, and return the errors of the others."""
    def load(entity: str) -> DataFrame | Exception:
        try:
            return ingest_run(spark, landing, state[f"bronze_{entity}"], entity, run_id, as_of, warehouse)
        except (BronzeLoadFailed, PySparkException) as error:
            return error

    results = dict(zip(ENTITIES, together(*[lambda e=e: load(e) for e in ENTITIES])))
    state |= {f"bronze_{e}": table for e, table in results.items() if not isinstance(table, Exception)}
    return [error for error in results.values() if isinstance(error, Exception)]


def backfill_runs(spark: SparkSession, base: str) -> DataFrame:
    """Catch up on every landed day, starting from the tables in ``base``, and report what each day did."""
    configure(spark)
    landing = read_documents(spark, base, "landing_files")
    return backfill(spark, landing, initial_state(spark, base), dataset_warehouse(spark, f"{base}/backfill"))
