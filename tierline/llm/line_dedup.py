"""Remove lines that many documents repeat.

A line is compared by its key: white space stripped at both ends, A-Z in lower
case.  The keys of all documents are hashed to 128 bits and counted; a long key
that enough documents hold is kept only in the document with the largest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import durable, fold, free_names, strip


def line_hashes(text: Column, min_chars: int) -> Column:
    """One 128-bit hash per line, NULL for lines whose key is short."""

    def hashed(line: Column) -> Column:
        key = strip(line)
        return F.when(
            F.length(key) >= min_chars,
            F.struct(
                F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b")
            ),
        )

    return F.transform(F.split(fold(text), "\n", -1), hashed)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 5,
    min_chars: int = 40,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Documents without the long lines that at least ``min_docs`` of them hold.

    ``text`` gets the remaining lines in their order; ``n_lines`` (before) and
    ``n_dropped`` are added, replacing columns of those names.  The document
    with the largest id keeps all its copies of a line.  NULL text counts as
    one empty line and comes back as empty text.  Rows that share an id count as
    one document and are treated alike, as are rows without an id; a NULL id is
    smaller than any other, and a line held by NULL ids alone stays.
    """
    owner, hashed, repeats, lines, kept = free_names(docs, "owner", "line", "repeats", "lines", "kept")
    body = F.coalesce(F.col(text), F.lit(""))
    held = (
        docs.select(
            F.col(key).alias(owner),
            F.explode(F.array_distinct(F.array_compact(line_hashes(body, min_chars)))).alias(hashed),
        )
        .select(owner, f"{hashed}.a", f"{hashed}.b")
    )
    # Read back from files, so that the joins below can split a very common line.
    repeated = durable(
        held.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.max(owner).alias("last"))
        .where((F.col("n") >= min_docs) & F.col("last").isNotNull())
        .select("a", "b", "last")
    )
    holders = durable(held.join(repeated, ["a", "b"]))
    # Few lines are left, so documents rather than rows can be counted.
    documents = F.count_distinct(owner) + F.max(F.col(owner).isNull().cast("int"))
    frequent = durable(
        holders.groupBy("a", "b").agg(documents.alias("n")).where(F.col("n") >= min_docs).select("a", "b")
    )
    drops = (
        holders.join(frequent, ["a", "b"])
        .where(~F.col(owner).eqNullSafe(F.col("last")))
        .groupBy(owner)
        .agg(F.collect_set(F.struct("a", "b")).alias(repeats))
    )
    joined = docs.join(drops, docs[key].eqNullSafe(drops[owner]), "left").drop(drops[owner])
    with_lines = joined.withColumn(lines, F.split(body, "\n", -1))
    stays = F.filter(
        F.arrays_zip(F.col(lines).alias("line"), line_hashes(body, min_chars).alias("hash")),
        lambda x: x["hash"].isNull() | ~F.array_contains(F.col(repeats), x["hash"]),
    )
    marked = with_lines.withColumn(
        kept, F.when(F.col(repeats).isNull(), F.col(lines)).otherwise(stays["line"])
    )
    return marked.withColumns(
        {
            text: F.array_join(kept, "\n"),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": (F.size(lines) - F.size(kept)).cast("long"),
        }
    ).drop(repeats, lines, kept)
