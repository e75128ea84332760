"""The order status feed: ingest, routing and validity intervals.

The feed delivers some events twice and some late. Each event has a unique `event_id`
(copies are identical), so de-duplication keys on it; late events are kept whatever
their time, and ordering inside an order uses (ts, event_id), never arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit import schemas
from audiencekit.session import materialize
from audiencekit.sources import paths

SUBSCRIBE = "subscribe"
UNSUBSCRIBE = "unsubscribe"
SUBSCRIBE_STATUSES = ["processing", "completed"]
UNSUBSCRIBE_STATUSES = ["refunded", "cancelled"]

# A micro-batch uploads only what it changed in the state.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None, folder: str | None = None) -> DataFrame:
    """A feed table as a stream with a declared schema. `path` is a folder of parquet files
    (sub-folders included), or one parquet file (streamed from its folder, filtered to its
    name).

    A file stream knows files by name and would pass over one that was replaced. With `folder`,
    where the job keeps its progress, the events of replaced files come again; the job has to
    drop those that it knows."""

    def reader():
        stream = spark.readStream.schema(schema)
        return stream.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else stream

    if paths.is_file(spark, path):
        parent, name = paths.parent_and_name(path)
        events = reader().option("pathGlobFilter", name).parquet(parent)
    else:
        # New files may land in sub-folders (one per delivery); all of them are the feed.
        events = reader().option("recursiveFileLookup", "true").parquet(path)
    return events if folder is None else events.unionByName(reader().parquet(redeliver_replaced(spark, path, schema, folder)))


def redeliver_replaced(spark: SparkSession, path: str, schema, folder: str) -> str:
    """Write the events of feed files that changed since the last call into a folder of their
    own, and return that folder.

    The versions of all files seen (name, time, size) are kept under `folder`. They are noted
    after the events are written, so a call that is stopped is made good by the next."""
    versions, again = os.path.join(folder, "feed", "versions"), os.path.join(folder, "feed", "replaced")
    paths.make_folder(spark, again)
    columns = [F.col(f"_metadata.{name}").alias(name) for name in ("file_path", "file_modification_time", "file_size")]
    # Only the names, times and sizes are read here, no content.
    files = materialize(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(*columns))
    if paths.exists(spark, versions):
        known = spark.read.schema(files.schema).parquet(versions)
        files = materialize(files.join(known, files.columns, "left_anti"))
        replaced = files.join(known, "file_path", "left_semi")
        since = replaced.agg(F.min("file_modification_time")).first()[0]
        if since is not None:
            # Files older than the first replaced one are not opened.
            events = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
            events = events.select("*", "_metadata.file_path", F.col("_metadata.file_modification_time").alias("changed"))
            events = events.where(F.col("changed") >= F.lit(since)).join(replaced, "file_path", "left_semi")
            events.select(*schema.fieldNames()).write.mode("append").parquet(again)
    files.write.mode("append").parquet(versions)
    return again


def read_status_feed(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """The order status feed as a stream; `folder` as for `read_feed`."""
    return read_feed(spark, path, schemas.STATUS_EVENTS, folder=folder)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (copies are identical). Works on batch and streaming frames; on
    a stream the seen ids are kept in the state store, so copies arriving much later are
    still dropped."""
    return events.dropDuplicates(["event_id"])


def route_status_events(events: DataFrame) -> DataFrame:
    """(event_id, ts, order_id, new_status, action): subscribe for a new status of
    processing or completed, unsubscribe for refunded or cancelled; others give no row.
    The old status is not consulted."""
    action = (
        F.when(F.col("new_status").isin(*SUBSCRIBE_STATUSES), F.lit(SUBSCRIBE))
        .when(F.col("new_status").isin(*UNSUBSCRIBE_STATUSES), F.lit(UNSUBSCRIBE))
    )
    return (
        distinct_events(events)
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .select("event_id", "ts", "order_id", "new_status", "action")
    )


def order_status_intervals(events: DataFrame) -> DataFrame:
    """(event_id, order_id, status, valid_from, valid_to): each event's new status holds
    from its ts until the ts of the order's next event by (ts, event_id); null for the last.

    The window is partitioned by order, so each group is one order's history.
    """
    order = Window.partitionBy("order_id").orderBy("ts", "event_id")
    return distinct_events(events).select(
        "event_id",
        "order_id",
        F.col("new_status").alias("status"),
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(order).alias("valid_to"),
    )


def run_to_completion(writer, checkpoint: str):
    """Start a stream writer that processes everything available now, and wait for it.

    Its state, such as the ids of all events seen, is kept in files and not in memory."""
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return query


def ingest_status_feed(spark: SparkSession, feed_path: str, log_dir: str) -> DataFrame:
    """Append the distinct events of the feed to the status log under `log_dir`.

    The file sink and the checkpoint make the log exactly-once: a stopped job resumes
    where it left off, and no event is written twice. Returns the log.
    """
    events = distinct_events(read_status_feed(spark, feed_path, log_dir))
    writer = events.writeStream.format("parquet").option("path", os.path.join(log_dir, "log")).outputMode("append")
    run_to_completion(writer, os.path.join(log_dir, "checkpoint"))
    return spark.read.schema(schemas.STATUS_EVENTS).parquet(os.path.join(log_dir, "log"))


def stream_routed_events(spark: SparkSession, feed_path: str, out_dir: str) -> DataFrame:
    """Route the feed as a stream into `out_dir`; returns the routed events written."""
    routed = route_status_events(read_status_feed(spark, feed_path, out_dir))
    writer = routed.writeStream.format("parquet").option("path", os.path.join(out_dir, "routed")).outputMode("append")
    run_to_completion(writer, os.path.join(out_dir, "checkpoint"))
    return spark.read.parquet(os.path.join(out_dir, "routed"))
