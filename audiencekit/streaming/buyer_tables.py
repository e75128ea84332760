"""Tables about buyers that the order feed keeps up to date.

Addresses are dealt over buckets. A micro-batch adds its events to those known of the buckets
it touches, works these buckets out anew and leaves all others alone. Late and repeated events
therefore give the table that one pass over the whole feed gives.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit import schemas
from audiencekit.operators import history
from audiencekit.operators import orders as ord_ops
from audiencekit.operators.subscribe import bought_entities
from audiencekit.plans.context import StoreContext
from audiencekit.session import job_folder, materialize
from audiencekit.streaming import status_feed as feed
from audiencekit.streaming.bucket_table import BUCKETS, BucketTable


def buyer_orders(ctx: StoreContext, buckets: int = BUCKETS) -> DataFrame:
    """Every order with an address: (order_id, email_key, bucket, start_status, since, contents, bought).

    `contents` holds the products and variations of all its lines; `bought` those of
    unbundled lines, and their categories."""
    lines = materialize(ctx.lines.select("order_id", "product_id", "variation_id", "chained"))
    emails = ctx.emails.select("order_id", "email_key")
    sides = {"contents": ord_ops.order_contents(lines, emails), "bought": bought_entities(lines.where("not chained"), ctx.categories)}
    # An order's lines bound these lists.
    contents, bought = (items.groupBy("order_id").agg(F.collect_list(F.struct("kind", "entity_id")).alias(side)) for side, items in sides.items())
    starts = ctx.store.order_starts.select("order_id", F.col("status").alias("start_status"), "since")
    none = F.array().cast("array<struct<kind:string,entity_id:bigint>>")
    return emails.join(starts, "order_id", "left").join(contents, "order_id", "left").join(bought, "order_id", "left").select(
        "order_id", "email_key", F.pmod(F.xxhash64("email_key"), F.lit(buckets)).cast("int").alias("bucket"), "start_status", "since",
        F.coalesce("contents", none).alias("contents"), F.coalesce("bought", none).alias("bought"),
    )


def keep_buyer_table(
    spark: SparkSession, store_dir: str, job: str, compute: Callable[[DataFrame, DataFrame, DataFrame], DataFrame], schema: str,
    out_dir: str | None = None, max_files_per_trigger: int | None = None, buckets: int = BUCKETS,
) -> DataFrame:
    """Bring the table of `job` up to date with the status feed; returns all of it.

    `compute(orders, events, categories)` gives the rows of some addresses. The store's orders
    are read once for each start of the job."""
    ctx = StoreContext.open(spark, store_dir)
    folder = job_folder(spark, job, store_dir, out_dir)
    table, log = BucketTable(spark, os.path.join(folder, "table"), schema), BucketTable(
        spark, os.path.join(folder, "log"), "event_id bigint, ts timestamp, order_id bigint, new_status string"
    )
    orders, categories = materialize(buyer_orders(ctx, buckets), by="bucket"), materialize(ctx.categories)

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("event_id", "ts", "order_id", "new_status").join(orders.select("order_id", "bucket"), "order_id")
        fresh = materialize(fresh.select("event_id", "ts", "order_id", "new_status", "bucket"))
        # The first batch works out every bucket: orders without events count as well.
        touched = fresh.select("bucket").distinct() if table.exists(batch_id) else spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
        touched = materialize(touched)
        known = materialize(log.read(batch_id, touched).unionByName(fresh).dropDuplicates(["event_id"]))
        log.replace(batch_id, touched, known)
        own = orders.join(F.broadcast(touched), "bucket", "left_semi")
        rows = compute(own, known.drop("bucket"), categories)
        table.replace(batch_id, touched, rows.withColumn("bucket", F.pmod(F.xxhash64("email_key"), F.lit(buckets)).cast("int")))

    source = feed.read_feed(spark, ctx.store.table_path("status_events"), schemas.STATUS_EVENTS, max_files_per_trigger, folder)
    feed.run_to_completion(source.writeStream.foreachBatch(update), os.path.join(folder, "checkpoint"))
    if not table.exists():
        update(spark.createDataFrame([], schemas.STATUS_EVENTS), 0)
    return table.read().drop("bucket")


def product_access(spark: SparkSession, store_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Who has access to which product or variation now, through how many paid orders, and since when."""
    return keep_buyer_table(spark, store_dir, "product_access", history.product_access, history.ACCESS_SCHEMA, out_dir, max_files_per_trigger)


def membership_history(spark: SparkSession, store_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """When each buyer joined and left each list, by the order feed."""
    return keep_buyer_table(spark, store_dir, "membership_history", history.membership_history, history.HISTORY_SCHEMA, out_dir, max_files_per_trigger)
