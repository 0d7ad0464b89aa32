"""Text rules and helpers that several operators share.

A word is a run of characters other than ASCII white space; case folding only
touches A-Z.  Python code gets both from ``bytes.split`` and ``bytes.lower``,
SQL expressions from the functions below.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def strip(text: Column) -> Column:
    """Text without ASCII white space at either end."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column) -> Column:
    """Text with A-Z in lower case; plain ASCII text takes the faster function."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of a text as an array; none for NULL or blank text."""
    body = strip(F.coalesce(text, F.lit("")))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, "[ \\t-\\r]+")
    )


def held_out(key: Column, folds: int) -> Column:
    """True for the fold of rows that no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 2, F.lit(False))


def durable(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder.

    Later stages read those files, so losing an executor costs no recomputation.
    """
    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def free_names(df: DataFrame, *bases: str) -> list[str]:
    """Column names that the table doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    found = []
    for base in bases:
        name = base
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        found.append(name)
    return found


def map_batches(
    df: DataFrame, schema: str, work: Callable[[pa.RecordBatch], dict[str, list] | None]
) -> DataFrame:
    """Apply ``work`` to each Arrow batch; it returns the output columns, or None for no rows."""
    arrow = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work(batch)
            if out is not None:
                yield pa.RecordBatch.from_arrays(
                    [
                        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                        for c, f in ((out[f.name], f) for f in arrow)
                    ],
                    schema=arrow,
                )

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))
