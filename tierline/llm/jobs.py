"""Jobs that run one operator over a whole input table, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import (
    class_lm,
    decontamination,
    html_extraction,
    line_dedup,
    near_duplicates,
    phrases,
    quality_rules,
    ranked_search,
    repeated_passages,
    subword_sampling,
    toxicity,
    warc_archive,
)
from tierline.llm.common import durable, held_out
from tierline.session import ensure_checkpoint_dir
from tierline.sources.tables import read_input

TOXICITY_FOLDS = 4
LABELLED_SAMPLE = 15_000
LANGUAGE_FOLDS = 7
SUBWORD_MODEL = "piece_bpe_32k.model"


def labels_of(spark: SparkSession, sf_dir: str, label: str) -> DataFrame:
    """One label per document: 1 if any of its rows says so."""
    return (
        read_input(spark, sf_dir, "labels")
        .where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias(label))
    )


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxic language, to keep it out of training data.

    Documents of one fold in four are held out from learning, so that the
    scores can be judged on them.  At most ``LABELLED_SAMPLE`` of the others are
    learned from, chosen by a hash of their id.
    """
    docs = read_input(spark, sf_dir, "documents")
    learnable = labels_of(spark, sf_dir, "toxic").where(~held_out(F.col("doc_id"), TOXICITY_FOLDS))
    # Chosen before the join, so that only these documents' texts are looked up.
    chosen = learnable.orderBy(F.xxhash64("doc_id")).limit(LABELLED_SAMPLE)
    # At most LABELLED_SAMPLE small rows, so every task can have them all.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = toxicity.train(labelled)
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses to line dedup, with a digest of what stays."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def learned_quality_rules(spark: SparkSession, sf_dir: str, stats: DataFrame) -> quality_rules.DecisionList:
    """Rules learned from the labelled documents among those measured."""
    labelled = stats.where(~quality_rules.base_failed()).join(labels_of(spark, sf_dir, "quality"), "doc_id")
    return quality_rules.learn(labelled)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    stats = durable(quality_rules.measure(docs).drop("text"))
    rejected = learned_quality_rules(spark, sf_dir, stats).rejects()
    failed = quality_rules.base_failed()
    return stats.withColumns({"base_failed": failed, "kept": ~failed & ~rejected})


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_extraction.extract_text(read_input(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every web page in the shared folder and list the records read back from there."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    warc_archive.write_archive(read_input(spark, sf_dir, "pages"), folder)
    return warc_archive.read_archive(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, which would spoil an evaluation."""
    return decontamination.find_items(
        read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a class-based language model of the corpus.

    One fold in seven is held out from learning.
    """
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    unseen = held_out(F.col("doc_id"), LANGUAGE_FOLDS)
    model = class_lm.train(docs.where(~unseen))
    return class_lm.score(docs, model).select(
        "doc_id",
        unseen.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one to keep."""
    docs = read_input(spark, sf_dir, "documents")
    return near_duplicates.group_documents(docs, near_duplicates.Sketch(words=3, percent=85))


def subword_model(folder: str | None = None) -> bytes:
    """The tokenizer's file from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], SUBWORD_MODEL), "rb") as file:
        return file.read()


def encoded_and_decoded(docs: DataFrame) -> DataFrame:
    """Two sampled segmentations of every document, each with a digest of the text it decodes to."""
    return subword_sampling.sample_texts(docs, subword_model(), decoded=True)


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two different subword segmentations of every document, for training with subword regularisation."""
    return encoded_and_decoded(read_input(spark, sf_dir, "documents"))


def phrase_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, to extend a vocabulary or find boilerplate."""
    return phrases.collocations(read_input(spark, sf_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, with a digest of what stays."""
    found = repeated_passages.drop_repeated_passages(read_input(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by shared words, to see what a model may have read about it."""
    return ranked_search.search(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))
