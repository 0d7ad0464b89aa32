"""Landed extraction files: envelope checks and record splitting.

A landed body should be one JSON object ``{"<entity>": [record, ...], ...}``.
The same parse yields the file's verdict and its records, each a VARIANT, whatever
the file's size.

Verdicts, first that applies:
- ``blank``: empty or only white space;
- ``invalid_json``: not one complete JSON value (truncated text included);
- ``missing_key``: valid JSON but not an object holding the entity's key with
  a list (a JSON null under the key passes and yields no records).

A record's id counts only when it is a JSON integer within 64 bits; a string,
a fraction or an absent id gives a NULL key.  The record itself is kept whole
as JSON text, unknown fields and non-ASCII text included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITIES = ("products", "carts")
BLANK, INVALID, MISSING, BAD_ID = "blank", "invalid_json", "missing_key", "bad_id"
LANDING_PATH = rf"^({'|'.join(ENTITIES)})/([^/]+)/(\d{{1,18}})\.json$"
ORDER_IN_RUN = ["landed_at", "file_name", "position"]
ORDER_ACROSS_RUNS = ["run_id", "landed_at", "file_name", "position"]


def _parse(body: Column, kind: str) -> Column:
    """The one JSON value that a body holds, as the first of two elements; NULL if there is more or less.

    A parser stops after the first complete value, so the body is read as an element of a
    list whose last element marks the end.  A body that closes the list itself loses the mark,
    which it can't bring along, as the mark depends on the whole body.
    Unlike a whole file parsed into one VARIANT, records parsed one by one
    have no limit on the file's size.
    """
    mark = F.concat(F.lit('{"end":"'), F.xxhash64(body).cast("string"), F.lit('"}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), f"array<{kind}>", strict)
    last = F.get(parsed, F.lit(1))
    found = last if kind == "string" else F.concat(F.lit('{"end":"'), last["end"], F.lit('"}'))
    return F.when((F.size(parsed) == 2) & (found == mark), parsed)


def classify(landing: DataFrame, body: str = "body", entity: str = "entity") -> DataFrame:
    """Add ``reason`` (NULL when the file passes) and ``records`` (array of VARIANT).

    A body is parsed once, in its own projection, as Catalyst doesn't copy a costly
    expression that is used several times.  Only files without a record list are read
    again, to tell why they have none.
    """
    others = [c for c in landing.columns if c != body]
    lists = ", ".join(f"{name}: array<variant>" for name in ENTITIES)
    parsed = landing.select(*others, F.col(body).alias("__body"), _parse(F.col(body), f"struct<{lists}, end: string>")[0].alias("__top"))
    records = F.coalesce(*[F.when(F.col(entity) == name, F.col("__top")[name]) for name in ENTITIES])
    listed = parsed.select(*others, "__body", records.alias("__list"))
    keys = _parse(F.col("__body"), "map<string, string>")[0]
    null_list = F.map_contains_key(keys, F.col(entity)) & F.element_at(keys, F.col(entity)).isNull()
    reason = (
        F.when(F.col("__list").isNotNull(), F.lit(None))
        .when(F.col("__body").rlike(r"^\s*$"), F.lit(BLANK))
        .when(_parse(F.col("__body"), "string").isNull(), F.lit(INVALID))
        .when(~F.coalesce(null_list, F.lit(False)), F.lit(MISSING))
    )
    return listed.select(*others, reason.alias("reason"), F.col("__list").alias("records"))


def envelope_violations(landing: DataFrame) -> DataFrame:
    """One row per failing file: file_id, entity, run_id and the reason."""
    return (
        classify(landing)
        .where(F.col("reason").isNotNull())
        .select("file_id", "entity", "run_id", "reason")
    )


def integer_id(record: Column, path: str = "$.id") -> Column:
    """The record's id when it is a JSON integer that fits in 64 bits, else NULL."""
    node = F.try_variant_get(record, path, "variant")
    return F.when(
        F.schema_of_variant(node) == "BIGINT", F.try_variant_get(record, path, "bigint")
    )


def judge(landing: DataFrame) -> DataFrame:
    """As ``classify``, with the reason ``bad_id`` for files that hold a record without an integer id."""
    bad = F.exists(F.coalesce("records", F.array()), lambda record: integer_id(record).isNull())
    reason = F.coalesce("reason", F.when(bad, F.lit(BAD_ID)))
    return classify(landing).withColumn("reason", reason)


def file_rows(classified: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record of a passing file, plus one row per file without records.

    Rows with a NULL ``position`` stand for the file itself (bad files and
    empty or null lists), so one written table answers both "which files
    failed" and "which records arrived".
    """
    exploded = classified.select(
        "file_id", "entity", "run_id", "file_name", "landed_at", "reason",
        F.posexplode_outer("records").alias("position", "rec"),
    )
    return exploded.select(
        "file_id", "entity", "run_id", "file_name", "landed_at", "reason",
        F.col("position").cast("int").alias("position"),
        integer_id(F.col("rec")).alias(key),
        F.to_json(F.col("rec")).alias("record"),
    )


def landed_records(landing: DataFrame, entity: str, key: str) -> DataFrame:
    """Records of every passing ``entity`` file with their ordering columns
    (run id, landed time, file name, array position)."""
    rows = file_rows(classify(landing.where(F.col("entity") == entity)), key)
    return rows.where(F.col("position").isNotNull()).select(
        "file_id", "position", "run_id", "landed_at", "file_name", key, "record"
    )


def split_records(landing: DataFrame, entity: str, key: str) -> DataFrame:
    """Records of every passing ``entity`` file, one row per array element."""
    return landed_records(landing, entity, key).drop("file_name")


def run_counts(rows: DataFrame, key: str = "record_id") -> DataFrame:
    """Per (run_id, entity): files, bad files, records and distinct integer ids.

    ``rows`` comes from ``file_rows``.  One aggregation with a single distinct
    count: a file is counted on its first row (position NULL or 0).
    """
    first = F.col("position").isNull() | (F.col("position") == 0)
    return rows.groupBy("run_id", "entity").agg(
        F.count_if(first).cast("bigint").alias("files"),
        F.count_if(first & F.col("reason").isNotNull()).cast("bigint").alias("bad_files"),
        F.count("position").cast("bigint").alias("records"),
        F.count_distinct(key).cast("bigint").alias("distinct_ids"),
    )


def list_files(spark, folder: str, pattern: str = "*.json") -> list[tuple[str, str, int, int]]:
    """(path, path relative to ``folder``, length, modification millis) of every
    file under ``folder`` whose name matches ``pattern``.

    File listings always live on the driver in Spark (the file index); only
    names and sizes are listed here, never contents.
    """
    import fnmatch

    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    out: list[tuple[str, str, int, int]] = []
    if not fs.exists(root):
        return out
    prefix = fs.makeQualified(root).toString().rstrip("/") + "/"
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        path = st.getPath().toString()
        if fnmatch.fnmatch(st.getPath().getName(), pattern):
            rel = path[len(prefix):] if path.startswith(prefix) else st.getPath().getName()
            out.append((path, rel, int(st.getLen()), int(st.getModificationTime())))
    return out


def read_envelopes(spark, folder: str, entity: str, run_id: str, pattern: str = "*.json") -> DataFrame:
    """Landed JSON files of one entity and run, as rows shaped like the landing table.

    See ``_read_files`` for how empty files are kept.
    """
    return _read_files(spark, folder, pattern).select(
        F.xxhash64("path").alias("file_id"), F.lit(entity).alias("entity"), F.lit(run_id).alias("run_id"),
        "file_name", "landed_at", "body",
    )


def read_landing_folder(spark, folder: str) -> DataFrame:
    """All landed JSON files of a folder, as rows shaped like the landing table.

    Files stand at ``<entity>/<run id>/<file id>.json`` below the folder, with the run id
    URL-encoded, as it may hold characters that file systems reserve.  Files elsewhere are ignored.
    """
    parts = F.regexp_extract("file_name", LANDING_PATH, 0) != ""
    part = [F.regexp_extract("file_name", LANDING_PATH, i) for i in (1, 2, 3)]
    return _read_files(spark, folder, "*.json").where(parts).select(
        part[2].cast("bigint").alias("file_id"), part[0].alias("entity"), F.url_decode(part[1]).alias("run_id"),
        "file_name", "landed_at", "body",
    )


def _read_files(spark, folder: str, pattern: str) -> DataFrame:
    """Path, name below the folder, landing time and whole text of each file.

    Bodies are read by Spark as whole files (``binaryFile``), one row per
    file.  Spark skips zero-byte files when it reads, so the folder listing
    is joined back: a listed file without content gets an empty body and is
    reported as blank by ``classify``.
    """
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    listing = spark.createDataFrame(
        list_files(spark, folder, pattern),
        StructType([StructField("path", StringType()), StructField("file_name", StringType()),
                    StructField("length", LongType()), StructField("mtime", LongType())]),
    )
    content = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.decode("content", "UTF-8").alias("body"))
    )
    return listing.join(content, "path", "left").select(
        "path",
        "file_name",
        F.timestamp_millis(F.col("mtime")).alias("landed_at"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
    )
