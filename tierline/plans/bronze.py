"""Bronze layer: landed envelopes to replayable JSON documents.

A run's files are parsed once and staged as one row per record (plus one row
per file that yields none), tagged with the file's verdict.  Validation,
record counts and the merge all read that staged table, so bodies are never
parsed twice and nothing passes through the driver but a few counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.merge import latest_per_key, upsert
from tierline.plans.model import BRONZE_CARTS, BRONZE_PRODUCTS, DEFAULT_AS_OF, FILES_SET_ASIDE, LANDING
from tierline.session import configure
from tierline.sources.envelopes import (
    ORDER_ACROSS_RUNS,
    ORDER_IN_RUN,
    classify,
    envelope_violations,
    file_rows,
    judge,
    read_landing_folder,
    run_counts,
    split_records,
)
from tierline.sources.tables import TableSpec, Warehouse, dataset_warehouse, read_documents, read_input

LOG = logging.getLogger(__name__)

ENTITIES = {
    "products": ("product_id", BRONZE_PRODUCTS, "product_docs"),
    "carts": ("cart_id", BRONZE_CARTS, "cart_docs"),
}

STAGED = TableSpec(
    "bronze_staging",
    "file_id bigint, entity string, run_id string, file_name string, landed_at timestamp, "
    "reason string, position int, record_id bigint, record string",
)
ARCHIVE = TableSpec("landing_archive", LANDING.ddl)
LOADED_RECORDS = TableSpec(
    "loaded_records", "entity string, record_id bigint, file_id bigint, position int, content string",
    keys=("entity", "record_id"), required=("entity", "record_id", "content"),
)
SKIPPED_RUNS = TableSpec(
    "skipped_runs", "entity string, run_id string, bad_files bigint, bad_ids bigint"
)


class BronzeLoadFailed(RuntimeError):
    """A run has a bad envelope or a record without an integer id."""


def _docs_table(docs: DataFrame, key: str) -> DataFrame:
    return docs.select(key, "content", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))


def merge_documents(current: DataFrame, records: DataFrame, key: str, order: list[str], as_of: str) -> DataFrame:
    """Upsert the last record per id into a bronze table.

    A known id takes the new content and keeps its first-load time; a new id
    is loaded at ``as_of``.
    """
    last = latest_per_key(records, [key], order, ["record"])
    source = last.select(
        key, F.col("record").alias("content"), F.lit(as_of).cast("timestamp_ntz").alias("loaded_at")
    )
    return upsert(_docs_table(current, key), source, [key], [key, "content", "loaded_at"], update=["content"])


def run_problems(staged: DataFrame) -> DataFrame:
    """Per (entity, run): bad files and records whose id is not an integer."""
    return staged.groupBy("entity", "run_id").agg(
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("bad_files"),
        F.count_if(F.col("position").isNotNull() & F.col("record_id").isNull()).cast("bigint").alias("bad_ids"),
    )


def ingest_run(
    spark: SparkSession,
    landing: DataFrame,
    current: DataFrame,
    entity: str,
    run_id: str,
    as_of: str,
    warehouse: Warehouse,
    archive: bool = True,
) -> DataFrame:
    """Load one run's landed files of an entity into its bronze table.

    The run's files are parsed once and staged; every envelope and id is
    validated from the staged rows.  A bad run raises ``BronzeLoadFailed``
    and leaves nothing behind: the staging folder this call wrote is removed, no
    bronze version is written and an earlier archive of the run stays as it is.  The
    bodies of a good run are archived for replay (unless they are read from the archive), the staged
    record count is reported, and the new
    bronze table is written as version ``run_id`` and returned.
    """
    key, spec, _ = ENTITIES[entity]
    files = landing.where((F.col("entity") == entity) & (F.col("run_id") == run_id))
    staged = warehouse.write(file_rows(classify(files)), STAGED, entity, run_id)
    stats = staged.agg(
        F.count_if(F.col("reason").isNotNull()).alias("bad_files"),
        F.count_if(F.col("position").isNotNull() & F.col("record_id").isNull()).alias("bad_ids"),
        F.count("position").alias("records"),
    ).collect()[0]
    if stats["bad_files"] or stats["bad_ids"]:
        warehouse.remove(STAGED.name, entity, run_id)
        raise BronzeLoadFailed(
            f"{entity} run {run_id}: {stats['bad_files']} bad files, {stats['bad_ids']} records without integer id"
        )
    if archive:
        warehouse.write(files, ARCHIVE, entity, run_id)
    LOG.info("%s run %s: %d records split", entity, run_id, stats["records"])
    records = staged.where(F.col("position").isNotNull()).withColumnRenamed("record_id", key)
    merged = merge_documents(current, records, key, ORDER_IN_RUN, as_of)
    return warehouse.write(merged, spec, run_id)


def rebuild(landing: DataFrame, current: DataFrame, entity: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Replay every passing run of an entity in run order onto its bronze table.

    Returns the rebuilt table and the skipped runs.  Runs with a bad file or
    a record without an integer id change nothing.
    """
    key, _, _ = ENTITIES[entity]
    rows = file_rows(classify(landing.where(F.col("entity") == entity)))
    problems = run_problems(rows)
    skipped = problems.where((F.col("bad_files") > 0) | (F.col("bad_ids") > 0))
    good = rows.join(skipped.select("run_id"), "run_id", "left_anti")
    records = good.where(F.col("position").isNotNull()).withColumnRenamed("record_id", key)
    return merge_documents(current, records, key, ORDER_ACROSS_RUNS, as_of), skipped


def set_aside(warehouse: Warehouse, judged: DataFrame, landing: DataFrame, *version: str) -> DataFrame:
    """Keep the files that can't be applied, with reason and body, each once however often they are loaded.

    ``judged`` comes from ``judge(landing)``.
    """
    bad = judged.where(F.col("reason").isNotNull()).select("file_id", "reason")
    return warehouse.add_new(landing.join(bad, "file_id"), FILES_SET_ASIDE, *version)


def load_folder(spark: SparkSession, folder: str, warehouse: Warehouse, as_of: str) -> DataFrame:
    """Load a folder of landed JSON files into both bronze tables, which start empty.

    See ``read_landing_folder`` for the layout.  A file that fails the envelope check, or that
    holds a record without an integer id, is set aside with its reason and applies nothing; the
    other files of its run still apply.  The last record of an id wins, by run id, file id and
    position.  Both tables and the list of files set aside are written as version ``folder``.

    Returns entity, record_id, file_id, position and content for each record in the tables.
    """
    landing = read_landing_folder(spark, folder)
    # Judged and split once, so that every body is parsed once.
    staged = warehouse.write(file_rows(judge(landing)), STAGED, "folder", folder)
    files = staged.where("position IS NULL OR position = 0")
    bad = warehouse.write(landing.join(files.where("reason IS NOT NULL").select("file_id", "reason"), "file_id"), FILES_SET_ASIDE, folder)
    LOG.info("%s: %d files set aside", folder, bad.count())
    good = staged.where("reason IS NULL AND position IS NOT NULL")
    last = latest_per_key(good, ["entity", "record_id"], ["run_id", "file_id", "position"], ["file_id", "position", "record"])
    loaded = warehouse.write(last.withColumnRenamed("record", "content"), LOADED_RECORDS, folder)
    for entity, (key, spec, _) in ENTITIES.items():
        table = loaded.where(F.col("entity") == entity).withColumnRenamed("record_id", key)
        warehouse.write(table.withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz")), spec, folder)
    return loaded


def newest_clean_run(landing: DataFrame, entities: tuple[str, ...]) -> str | None:
    """The newest run id whose files of the given entities all pass.

    Run ids are listed from one pruned column; runs are then validated
    newest first, each job reading only that run's files, so the usual case
    (the newest run is clean) parses one run rather than the whole history.
    """
    scoped = landing.where(F.col("entity").isin(*entities))
    runs = [r["run_id"] for r in scoped.select("run_id").distinct().orderBy(F.desc("run_id")).collect()]
    for run in runs:
        problems = run_problems(file_rows(classify(scoped.where(F.col("run_id") == run))))
        if not problems.where((F.col("bad_files") > 0) | (F.col("bad_ids") > 0)).limit(1).collect():
            return run
    return None


def latest_clean_run(landing: DataFrame, entity: str) -> str | None:
    """The newest run of an entity whose files and ids all pass."""
    return newest_clean_run(landing, (entity,))


# Jobs over the input tables -------------------------------------------------


def _ingest_job(spark: SparkSession, base: str, entity: str, run_id: str | None, as_of: str) -> DataFrame:
    configure(spark)
    landing = read_documents(spark, base, "landing_files")
    current = read_input(spark, base, ENTITIES[entity][2])
    run_id = run_id or latest_clean_run(landing, entity)
    if run_id is None:
        return _docs_table(current, ENTITIES[entity][0])
    return ingest_run(spark, landing, current, entity, run_id, as_of, dataset_warehouse(spark, base))


def ingest_product_payloads(spark: SparkSession, base: str, run_id: str | None = None,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load one run's landed product files into bronze (default: newest clean run)."""
    return _ingest_job(spark, base, "products", run_id, as_of)


def ingest_cart_payloads(spark: SparkSession, base: str, run_id: str | None = None,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load one run's landed cart files into bronze (default: newest clean run)."""
    return _ingest_job(spark, base, "carts", run_id, as_of)


def _rebuild_job(spark: SparkSession, base: str, entity: str, as_of: str) -> DataFrame:
    configure(spark)
    key, spec, docs = ENTITIES[entity]
    table, skipped = rebuild(read_documents(spark, base, "landing_files"), read_input(spark, base, docs), entity, as_of)
    warehouse = dataset_warehouse(spark, base)
    warehouse.write(skipped.withColumn("entity", F.lit(entity)), SKIPPED_RUNS, entity, "rebuild")
    return warehouse.write(table, spec, "rebuild")


def rebuild_bronze_products(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bronze products after replaying every passing landed run in run order."""
    return _rebuild_job(spark, base, "products", as_of)


def rebuild_bronze_carts(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bronze carts after replaying every passing landed run in run order."""
    return _rebuild_job(spark, base, "carts", as_of)


def envelope_violations_job(spark: SparkSession, base: str) -> DataFrame:
    """Every landed file that fails the envelope check, with its reason."""
    configure(spark)
    return envelope_violations(read_documents(spark, base, "landing_files"))


def envelope_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The landed files that a bronze load sets aside, with reason and body, as a table to check and repair."""
    configure(spark)
    landing = read_documents(spark, base, "landing_files").where(F.col("entity").isin(*ENTITIES))
    found = set_aside(dataset_warehouse(spark, base), judge(landing), landing, "landing_files")
    return found.select("file_id", "entity", "run_id", "file_name", "landed_at", "reason", "body")


def split_product_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every passing landed products file."""
    configure(spark)
    return split_records(read_documents(spark, base, "landing_files"), "products", "product_id")


def split_cart_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every passing landed carts file."""
    configure(spark)
    return split_records(read_documents(spark, base, "landing_files"), "carts", "cart_id")


def run_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per run and entity: files, bad files, records and distinct ids."""
    configure(spark)
    return run_counts(file_rows(classify(read_documents(spark, base, "landing_files"))))


def volume_gate(counts: DataFrame, max_drift: float) -> DataFrame:
    """Runs whose distinct record volume is empty or drifts from the previous run.

    The previous run is the nearest earlier run id of the same entity; the
    window is partitioned by entity over one row per run, so it stays small.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("entity").orderBy("run_id")
    prev = F.lag("distinct_ids").over(w)
    v = counts.select(
        "run_id", "entity", F.col("distinct_ids").alias("volume"), prev.alias("previous_volume")
    )
    drift = F.when(
        F.col("previous_volume") > 0,
        F.abs(F.col("volume") - F.col("previous_volume")).cast("double") / F.col("previous_volume"),
    )
    v = v.withColumn("drift", drift)
    reason = F.when(F.col("volume") == 0, F.lit("empty")).when(F.col("drift") > F.lit(max_drift), F.lit("drift"))
    return v.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "run_id", "entity", "volume", "previous_volume", "drift", "reason"
    )


def bronze_volume_gate(spark: SparkSession, base: str, max_drift: float = 0.5) -> DataFrame:
    """Flag empty extractions and volume drift between consecutive runs."""
    configure(spark)
    counts = run_counts(file_rows(classify(read_documents(spark, base, "landing_files"))))
    return volume_gate(counts, max_drift)


def scheduled_at(run_id: str) -> F.Column:
    """The instant a run was scheduled for, from its id; NULL for runs started otherwise."""
    stamp = F.regexp_extract(F.col(run_id), r"scheduled__(.+)$", 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp))


def late_files_of(landing: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Files landed more than ``max_delay_seconds`` after their run's scheduled instant."""
    micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(scheduled_at("run_id"))
    late = landing.select("file_id", "entity", "run_id", "landed_at", micros.alias("micros"))
    return late.where(F.col("micros") > F.lit(max_delay_seconds * 1_000_000)).select(
        "file_id", "entity", "run_id", "landed_at",
        F.floor(F.col("micros") / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def late_files(spark: SparkSession, base: str, max_delay_seconds: int = 86_400) -> DataFrame:
    """Landed files that arrived more than a day (by default) after their run."""
    configure(spark)
    return late_files_of(read_documents(spark, base, "landing_files"), max_delay_seconds)


# Check SQL (DuckDB) for the landing reports above, over the same input
# tables.  DuckDB's JSON reader is independent of Spark's, which makes it a
# useful second opinion on the envelope verdicts.
ENVELOPE_VERDICTS_SQL = """
WITH v AS (
  SELECT file_id, entity, run_id, file_name, landed_at, body,
         CASE
           WHEN regexp_full_match(body, '\\s*') THEN 'blank'
           WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
           WHEN json_type(body) <> 'OBJECT'
             OR coalesce(json_type(json_extract(body, '$."' || entity || '"')), 'ABSENT') NOT IN ('ARRAY', 'NULL')
             THEN 'missing_key'
         END AS reason
  FROM landing_files
)
"""

ENVELOPE_VIOLATIONS_SQL = ENVELOPE_VERDICTS_SQL + """
SELECT file_id, entity, run_id, reason FROM v WHERE reason IS NOT NULL
"""

LANDED_RECORDS_SQL = ENVELOPE_VERDICTS_SQL + """
, r AS (
  SELECT v.file_id, v.entity, v.run_id, v.landed_at, v.file_name,
         CAST(u.pos - 1 AS INTEGER) AS position, u.rec
  FROM v, unnest(CAST(json_extract(v.body, '$."' || v.entity || '"') AS JSON[])) WITH ORDINALITY AS u(rec, pos)
  WHERE v.reason IS NULL AND json_type(json_extract(v.body, '$."' || v.entity || '"')) = 'ARRAY'
), ids AS (
  SELECT *, CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) END AS record_id
  FROM r
)
"""

ENVELOPE_QUARANTINE_SQL = LANDED_RECORDS_SQL + """
SELECT file_id, entity, run_id, file_name, CAST(landed_at AS TIMESTAMP) AS landed_at, coalesce(reason, 'bad_id') AS reason, body
FROM v WHERE entity IN ('products', 'carts')
  AND (reason IS NOT NULL OR file_id IN (SELECT file_id FROM ids WHERE record_id IS NULL))
"""

RUN_RECORD_COUNTS_SQL = LANDED_RECORDS_SQL + """
, f AS (
  SELECT run_id, entity, count(*) AS files, count(*) FILTER (WHERE reason IS NOT NULL) AS bad_files
  FROM v GROUP BY run_id, entity
), k AS (
  SELECT run_id, entity, count(*) AS records, count(DISTINCT record_id) AS distinct_ids
  FROM ids GROUP BY run_id, entity
)
SELECT f.run_id, f.entity, CAST(f.files AS BIGINT) AS files, CAST(f.bad_files AS BIGINT) AS bad_files,
       CAST(coalesce(k.records, 0) AS BIGINT) AS records, CAST(coalesce(k.distinct_ids, 0) AS BIGINT) AS distinct_ids
FROM f LEFT JOIN k ON f.run_id = k.run_id AND f.entity = k.entity
"""

LATE_FILES_SQL = """
WITH s AS (
  SELECT *, TRY_CAST(regexp_extract(run_id, 'scheduled__(.+)$', 1) AS TIMESTAMPTZ) AS scheduled
  FROM landing_files
)
SELECT file_id, entity, run_id, CAST(landed_at AS TIMESTAMP) AS landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(scheduled)) / 1000000) AS BIGINT) AS delay_seconds
FROM s
WHERE scheduled IS NOT NULL AND epoch_us(landed_at) - epoch_us(scheduled) > CAST(86400 AS BIGINT) * 1000000
"""

BRONZE_VOLUME_GATE_SQL = """
WITH rc AS (""" + RUN_RECORD_COUNTS_SQL + """),
g AS (
  SELECT run_id, entity, distinct_ids AS volume,
         lag(distinct_ids) OVER (PARTITION BY entity ORDER BY run_id) AS previous_volume
  FROM rc
), d AS (
  SELECT *, CASE WHEN previous_volume > 0 THEN abs(volume - previous_volume) / previous_volume END AS drift
  FROM g
), r AS (
  SELECT *, CASE WHEN volume = 0 THEN 'empty' WHEN drift > 0.5 THEN 'drift' END AS reason FROM d
)
SELECT run_id, entity, volume, previous_volume, drift, reason FROM r WHERE reason IS NOT NULL
"""
