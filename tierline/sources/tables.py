"""Table specs, input readers and a versioned Parquet table store.

Parquet has no MERGE, and overwriting a folder that the same job reads fails
half-way.  Each write therefore lands in its own version folder
``<root>/<table>/<version>/``; an upsert reads one version and writes the
next.  Required columns and keys are enforced at write time, when every column
is evaluated, because Parquet does not enforce NOT NULL or primary keys.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Partition columns of tables that are rewritten in part.
BUCKETS, BUCKET = "key_buckets", "key_bucket"


class ConstraintViolation(RuntimeError):
    """A write would break a table's required columns or key."""


@dataclass(frozen=True)
class TableSpec:
    """Name, column types, key and required columns of a table."""

    name: str
    ddl: str
    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns in order, cast to the spec's types."""
        return df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema)


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a named input table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before costly per-row work.

    A table stored as a few large row groups scans into a few tasks; JSON
    parsing then runs on a handful of cores.  Large inputs already scan into
    many partitions and pass through unchanged.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        scanned = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df if scanned >= cores else df.repartition(cores)


def read_documents(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read an input table of JSON text (documents or landed bodies), spread over the cores."""
    return spread(read_input(spark, base, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def safe_name(value: str) -> str:
    """A folder name for any run id: readable, path-safe and collision-free."""
    slug = re.sub(r"[^A-Za-z0-9_.-]+", "-", value).strip("-.") or "run"
    digest = hashlib.sha1(value.encode("utf-8")).hexdigest()[:10]
    return f"{slug}-{digest}"


def required_checked(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Make the job fail on a NULL in a required column.

    Written as a filter that raises, so the columns keep their identity and
    any partitioning by them stays visible to the operators above.
    """
    required = [c for c in spec.required if c in df.columns]
    if not required:
        return df
    ok = None
    for name in required:
        err = F.raise_error(F.lit(f"{spec.name}: NULL in required column {name}"))
        ok = F.when(F.col(name).isNull(), err) if ok is None else ok.when(F.col(name).isNull(), err)
    return df.where(ok.otherwise(F.lit(True)))


def unique_checked(df: DataFrame, keys, label: str) -> DataFrame:
    """One row per key: exact copies collapse, conflicting rows fail the job.

    Computed over a window partitioned by the key.  Placed right below a join
    or aggregation on the same key, the window's hash partitioning and sort
    are the ones that operator needs anyway, so the check adds no shuffle.
    """
    from pyspark.sql import Window

    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    # One partitioning and ordering for all three, so one window operator.
    w = Window.partitionBy(*keys).orderBy(*[F.col(k) for k in keys])
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct(*[F.col(c) for c in values]) if values else F.lit(0)
    marked = df.select(
        "*",
        F.row_number().over(w).alias("__copy"),
        (~F.min(row).over(whole).eqNullSafe(F.max(row).over(whole))).alias("__conflict"),
    )
    ok = F.when(
        F.col("__conflict"), F.raise_error(F.lit(f"{label}: key {keys} holds different rows"))
    ).otherwise(F.col("__copy") == 1)
    # A filter keeps the key columns as they are, so the partitioning by key
    # stays visible to the join above.
    return marked.where(ok).drop("__copy", "__conflict")


def assert_unique_keys(df: DataFrame, spec: TableSpec) -> None:
    """Fail when two rows share a key.  One shuffle on the key columns."""
    if not spec.keys:
        return
    dup = (
        df.groupBy(*spec.keys).count().where(F.col("count") > 1).limit(1).collect()
    )
    if dup:
        raise ConstraintViolation(
            f"{spec.name}: key {spec.keys} repeated, e.g. {dup[0].asDict()}"
        )


def dataset_warehouse(spark: SparkSession, base: str) -> "Warehouse":
    """The warehouse for tables derived from one input folder.

    Outputs of different inputs never share a folder, so the same job run
    over two datasets in one session keeps both results.
    """
    from tierline.session import warehouse_root

    return Warehouse(spark, f"{warehouse_root(spark)}/{safe_name(base.rstrip('/'))}")


class Warehouse:
    """Versioned Parquet tables under one root folder.

    A version is any string (usually a run id); it is mapped to a safe folder
    name.  Writing a version replaces that version only, so a replayed run
    replaces its own output and never touches another run's.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, *parts: str) -> str:
        tail = "/".join(safe_name(p) for p in parts)
        return f"{self.root}/{table}" + (f"/{tail}" if tail else "")

    def exists(self, table: str, *parts: str) -> bool:
        """Whether a version was written to its end; Spark marks such folders."""
        return path_exists(self.spark, self.path(table, *parts) + "/_SUCCESS")

    def read(self, spec: TableSpec, *parts: str) -> DataFrame:
        """Read a version, or an empty table with the spec's schema if it is absent."""
        path = self.path(spec.name, *parts)
        if not self.exists(spec.name, *parts):
            return spec.empty(self.spark)
        return self.spark.read.schema(spec.schema).parquet(path)

    def read_all(self, spec: TableSpec, depth: int = 1) -> DataFrame:
        """Read every version of a table (e.g. all runs of an audit log)."""
        base = f"{self.root}/{spec.name}"
        if not path_exists(self.spark, base):
            return spec.empty(self.spark)
        glob = base + "/*" * depth
        return self.spark.read.schema(spec.schema).parquet(glob)

    def write(
        self,
        df: DataFrame,
        spec: TableSpec,
        *parts: str,
        check_keys: bool = False,
    ) -> DataFrame:
        """Enforce constraints, replace one version, and return it read back.

        Required columns are checked while writing.  ``check_keys`` also
        checks the key on the written files (one shuffle of the key columns
        only); tables built by ``upsert`` are already checked inside the merge.
        """
        out = required_checked(spec.conform(df), spec)
        path = self.path(spec.name, *parts)
        out.write.mode("overwrite").parquet(path)
        written = self.spark.read.schema(spec.schema).parquet(path)
        if check_keys:
            assert_unique_keys(written.select(*spec.keys), spec)
        return written

    def merge_touched(
        self, source: DataFrame, spec: TableSpec, merge: Callable[[DataFrame, DataFrame], DataFrame], *parts: str,
        initial: DataFrame | None = None, buckets: int = 256,
    ) -> DataFrame:
        """Merge changed rows into a version and rewrite only the parts of it that hold their keys.

        The version is partitioned by a hash of its key.  ``merge`` takes the rows of the touched
        partitions and ``source``, and gives what they shall hold; Spark's dynamic partition overwrite then replaces
        just these.  ``initial`` fills the version if it doesn't exist yet, with ``buckets`` partitions; choose
        so many that each takes one task.  Merges must give the same when they are repeated, as
        one that was stopped while Spark exchanged the partitions is to be run again from its source.
        """
        path = self.path(spec.name, *parts)

        def bucketed(df: DataFrame, count: int) -> DataFrame:
            number = F.pmod(F.xxhash64(*spec.keys), F.lit(count)).cast("int")
            return df.withColumns({BUCKETS: F.lit(count), BUCKET: number})

        def write(df: DataFrame, count: int, mode: str) -> None:
            rows = bucketed(required_checked(spec.conform(df), spec), count).repartition(BUCKET)
            rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(BUCKETS, BUCKET).parquet(path)

        if not self.exists(spec.name, *parts):
            write(spec.empty(self.spark) if initial is None else initial, buckets, "static")
        held = self.spark.read.schema(f"{spec.ddl}, {BUCKETS} int, {BUCKET} int").parquet(path)
        found = held.select(BUCKETS).first()
        count = found[0] if found else buckets
        # At most one number for each partition.
        touched = [r[0] for r in bucketed(source, count).select(BUCKET).distinct().collect()]
        if touched:
            write(merge(held.where(F.col(BUCKET).isin(touched)).select(*spec.columns), source), count, "dynamic")
        return self.spark.read.schema(spec.schema).parquet(path).select(*spec.columns)

    def add_new(self, df: DataFrame, spec: TableSpec, *parts: str) -> DataFrame:
        """Add the rows whose key a version doesn't hold yet, and return the whole version.

        Spark adds the files of a write together at its end, so repeating a write that
        succeeded or stopped half-way adds no row twice.
        """
        path = self.path(spec.name, *parts)
        new = required_checked(spec.conform(df), spec)
        if self.exists(spec.name, *parts):
            known = self.spark.read.schema(spec.schema).parquet(path).select(*spec.keys)
            new = new.join(known, list(spec.keys), "left_anti").select(*spec.columns)
        new.write.mode("append").parquet(path)
        return self.spark.read.schema(spec.schema).parquet(path)

    def remove(self, table: str, *parts: str) -> None:
        """Delete one version folder.  Only for folders the caller wrote itself
        in the same job (e.g. staging of a run that then failed validation)."""
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(table, *parts))
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if fs.exists(jpath):
            fs.delete(jpath, True)

    def write_text(self, df: DataFrame, table: str, *parts: str) -> str:
        """Replace one version of a single-column text table (archived payloads)."""
        path = self.path(table, *parts)
        df.write.mode("overwrite").parquet(path)
        return path
