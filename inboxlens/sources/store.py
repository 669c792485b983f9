"""Storing results as named tables and cutting lineage.

A stored result is a Parquet folder ``<root>/<name>/<version>``. Each run writes
a new version, which counts once Spark's ``_SUCCESS`` marker is there, the last
thing written: a stopped run leaves the earlier version in place, and results
read before a rerun stay readable. Old versions are left for the owner of the
folder to remove. ``root`` defaults to the session's warehouse folder, which a
cluster points at shared storage.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which named results are written."""
    if root:
        return root.rstrip("/")
    context, key = spark.sparkContext, "spark.sql.warehouse.dir"
    if not context.master.startswith("local") and not context.getConf().contains(key):
        raise RuntimeError(f"set {key} to a shared folder for this cluster, or name a folder")
    return spark.conf.get(key).rstrip("/")


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions of a stored result, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath().getParent().toString()) for f in found or ())


def materialize(df: DataFrame, name: str, root: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the named table and return the stored copy (also
    registered as a temporary view called ``name``)."""
    spark = df.sparkSession
    path = f"{store_root(spark, root)}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def read_result(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Reread the latest complete version of a result stored by :func:`materialize`."""
    versions = _versions(spark, f"{store_root(spark, root)}/{name}")
    if not versions:
        raise FileNotFoundError(f"no stored result {name!r}")
    return spark.read.parquet(versions[-1])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The session setting wins. Only a local session without one gets a fresh
    private folder; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="inboxlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and
    return the stored copy.

    Later reads see the same rows whatever happens to executors, and being
    columnar they read only the columns a query needs (a size check of two
    columns does not deserialise whole rows, as an RDD checkpoint would). Each
    call writes a new folder, never one that exists.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/inboxlens-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored_place(stored: DataFrame) -> Column:
    """Place of each row in a stored copy, as (part, file, row), in the order in which the
    rows were written. Spark numbers the files by partition, and again where it cuts one
    partition's rows into several files; it reads them back in any order."""
    at = stored.metadataColumn("_metadata")
    number = lambda pattern: F.regexp_extract(at["file_name"], pattern, 1).cast("int")
    return F.struct(number(r"^part-(\d+)").alias("part"), number(r"[-.]c(\d+)").alias("file"), at["row_index"].alias("row"))
