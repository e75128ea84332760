"""Jobs over whole audiences: set up a brand's lists with their members, and audit them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit import schemas
from audiencekit.operators import audit, subscribe
from audiencekit.plans.context import ListOptions, StoreContext
from audiencekit.plans.exports import backfill_rows
from audiencekit.session import job_folder, materialize
from audiencekit.sinks import outbox as box
from audiencekit.sources import registry as reg
from audiencekit.sources import replies as rep
from audiencekit.streaming import order_sync
from audiencekit.streaming.catalog_sync import acknowledging_service

NEW_BRAND = "7"


def brand_onboarding(
    spark: SparkSession,
    store_dir: str,
    out_dir: str | None = None,
    service: box.Transport | None = None,
    brand_id: str = NEW_BRAND,
    options: ListOptions | None = None,
) -> DataFrame:
    """Create the lists of a brand that has none yet, record the ids the service assigns, and
    subscribe every past buyer to them. By default products and categories get lists.

    Returns (kind, entity_id, list_name, members): each list with its distinct addresses, and
    the brand's master list if it has one. A run that stopped goes on where it was: messages
    with a good reply are not sent again. Without a `service` to call, every message is
    accepted.
    """
    service = service or acknowledging_service()
    opened = StoreContext.open(spark, store_dir, brand_id, opts=options or ListOptions(variations=False))
    folder = job_folder(spark, "brand_onboarding", store_dir, out_dir)
    lists = opened.shared_lists

    definitions = box.export_list_definitions(lists, opened.main_list_id, brand_id)
    replies = _send(spark, definitions, service, os.path.join(folder, "lists"))
    empty = spark.createDataFrame([], schemas.REGISTRY)
    registry_dir = os.path.join(folder, "registry")
    reg.registry_upsert(empty, lists, rep.ingest_acks(replies), brand_id).write.mode("overwrite").parquet(registry_dir)

    ctx = opened.with_registry(spark.read.parquet(registry_dir))
    docs = materialize(backfill_rows(ctx))
    _send(spark, box.export_subscriptions(docs, ctx.main_list_id, brand_id), service, os.path.join(folder, "subscriptions"))

    named = lists.join(ctx.list_ids, ["kind", "entity_id"], "left")
    rows = named.select("kind", "entity_id", "list_name", "list_id")
    if ctx.main_list_id is not None:
        master = [(audit.MASTER, None, None, ctx.main_list_id)]
        rows = rows.unionByName(spark.createDataFrame(master, rows.schema))
    members = subscribe.list_member_counts(docs, ctx.main_list_id)
    return rows.join(members, "list_id", "left").select(
        "kind", "entity_id", "list_name", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")
    )


def _send(spark: SparkSession, messages: DataFrame, service: box.Transport, folder: str) -> DataFrame:
    """Write the messages under `folder`, deliver them from there and return the replies."""
    outbox = os.path.join(folder, "outbox")
    box.write_outbox(messages, outbox)
    return box.deliver_until_answered(spark.read.parquet(outbox), service, os.path.join(folder, "replies"))


def audience_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Addresses that today's orders put on a list but the status feed did not (`missing`), and
    those it left there without such an order (`surplus`)."""
    ctx = StoreContext.open(spark, store_dir)
    expected = audit.expected_members(ctx.contactable, subscribe.bought_entities(ctx.bought_lines, ctx.categories))
    events = ctx.store.status_events
    actual = order_sync.list_membership(order_sync.order_sync_actions(events, events, ctx))
    return audit.membership_differences(expected, actual, ctx.list_ids, ctx.main_list_id)
