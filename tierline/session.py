"""Session settings the library relies on, and where it may write tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job needs: exact decimal and integer casts that fail instead
# of silently truncating, instants read and printed in UTC, and JSON objects
# whose repeated keys keep the last value instead of being rejected.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at scale but that the user may override.
ADVISED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

WAREHOUSE_CONF = "spark.tierline.warehouse"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session supplied by the caller."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in ADVISED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def warehouse_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables.

    ``spark.tierline.warehouse`` wins; otherwise a ``tierline`` folder under
    the shared checkpoint directory.  Only a local-mode session without either
    setting gets a fresh scratch folder of its own.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        root = shared.rstrip("/") + "/tierline"
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tierline-")
    else:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder"
        )
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    shared = checkpoint_dir(spark)
    if shared:
        return shared
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    path = os.path.join(warehouse_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path
