"""Prepare a training corpus: from raw documents to sampled token sequences.

Each stage takes the documents that the one before it kept.  Stages are written
as Parquet and read again, so a lost executor or a failed stage repeats no earlier work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import decontamination, jobs, line_dedup, near_duplicates, quality_rules
from tierline.llm.common import durable
from tierline.session import ensure_checkpoint_dir
from tierline.sources.tables import read_input

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or a learned quality rule."""
    content = F.xxhash64("text")
    stats = durable(quality_rules.measure(docs.select("doc_id", "text", content.alias("content"))).drop("text"))
    rejected = quality_rules.base_failed() | jobs.learned_quality_rules(spark, sf_dir, stats).rejects()
    bad = stats.where(rejected).select(F.col("doc_id").alias("bad_id"), F.col("content").alias("bad_content")).distinct()
    # By id and content, so that rows without an id, or that share one, are judged by their own text.
    same = F.col("doc_id").eqNullSafe(F.col("bad_id")) & (content == F.col("bad_content"))
    return docs.join(bad, same, "left_anti").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that many documents share, and documents of which nothing is left."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of several equal rows."""
    # Rows are told apart by id and content, as ids may be missing or shared.
    mark = F.xxhash64("doc_id", "text")
    marked = docs.select("doc_id", "text", mark.alias("mark"))
    groups = near_duplicates.group_documents(marked.select("mark", "text"), key="mark").select("mark", "component_id")
    # The lowest id of a group stays.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark"))
    kept = groups.join(marked.select("mark", "doc_id"), "mark").groupBy("component_id").agg(first.alias("first"))
    dropped = groups.select("mark").distinct().join(kept.select("first.mark"), "mark", "left_anti")
    return docs.withColumn("mark", mark).join(dropped, "mark", "left_anti").dropDuplicates(["mark"]).select(COLUMNS)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    content = F.xxhash64("text")
    # By id and content, so that rows without an id, or that share one, are judged by their own text.
    rows = docs.select(F.struct("doc_id", content.alias("content")).alias("doc"), "text")
    found = decontamination.find_items(rows, read_input(spark, sf_dir, "benchmark"), key="doc")
    leaked = found.select(F.col("doc.doc_id").alias("bad_id"), F.col("doc.content").alias("bad_content")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("bad_id")) & (content == F.col("bad_content"))
    return docs.join(leaked, same, "left_anti").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled token sequences for each document, with a digest of the text they decode to."""
    return jobs.encoded_and_decoded(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_documents),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, by way of the shared folder."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
