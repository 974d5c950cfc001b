"""Session settings and the shared storage locations jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Bumped whenever the on-disk layout of job outputs changes, so that state
# written by an older layout is never read back as current.
LAYOUT_VERSION = "v2"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "larder") -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and state.

    ``larder.output.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir``; otherwise the SQL warehouse folder.
    """
    conf = spark.sparkContext.getConf()
    for key in ("larder.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder owned by the jobs that read one input folder.

    Outputs of different input folders never mix: the name carries the input
    folder's base name and a hash of its full path.
    """
    full = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    tag = os.path.basename(full.rstrip("/")) or "tables"
    digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:10]
    return f"{shared_root(spark)}/larder-{LAYOUT_VERSION}/{tag}-{digest}"
