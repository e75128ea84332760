"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from audiencekit.sources.paths import file_system

# Settings every job assumes: UTC timestamps, adaptive execution with skew-join
# splitting (one buyer address or one gift-card product can hold a large share of
# all rows), and Arrow for the few pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass the cluster's master and a shuffle partition count sized so a
    partition fits an executor's memory; `spark.checkpoint.dir` should name a shared
    folder (it is where jobs write their outboxes and registry snapshots).
    """
    builder = SparkSession.builder.master(master).appName("audiencekit")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors can write to (`spark.checkpoint.dir`).

    On a cluster it must be set. A local session without one gets a temporary folder, which
    the setting then names.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="audiencekit-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output."""
    return os.path.join(shared_folder(spark), "audiencekit")


def output_dir(spark: SparkSession, out_dir: str | None, *parts: str) -> str:
    """The folder a job writes under: `out_dir` if given, else one below `work_root`."""
    return os.path.join(out_dir or work_root(spark), *parts)


def job_folder(spark: SparkSession, job: str, source: str, out_dir: str | None = None) -> str:
    """The folder job `job` writes its output for the store at `source` under: one per
    job and store, so a rerun over the same store overwrites or resumes its own output."""
    tag = os.path.basename(os.path.normpath(source)) or "store"
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10]
    return output_dir(spark, out_dir, job, f"{tag}-{digest}")


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Compute `df` once for a job that reads it several times.

    With `by`, each value of that column gets its own files, and a join that leaves few of
    them does not open the others.

    The frame is written to the shared folder as a parquet table and read back: one
    computation, a cut lineage, and a copy that survives the loss of executors. The table is
    removed when the session's process ends.
    """
    spark = df.sparkSession
    path = os.path.join(shared_folder(spark), "audiencekit-frames", uuid.uuid4().hex)
    writer = df.write if by is None else df.hint("rebalance", by).write.partitionBy(by)
    writer.parquet(path)
    files, table = file_system(spark, path)
    files.deleteOnExit(table)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
