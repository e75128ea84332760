"""What the order feed says about buyers over time: who has access to what, and who was on which list.

Both work on the events and orders of any set of addresses, so they serve a whole store as
well as the addresses that a few new events touch. An order's events are ordered by (ts,
event_id), never by arrival. Before its first event an order has the status it started with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.intervals import merged_intervals
from audiencekit.operators.audit import MASTER
from audiencekit.operators.orders import REVOKING_STATUSES, VALID_STATUSES
from audiencekit.session import materialize

ITEM = ["email_key", "kind", "entity_id"]
NEVER = dt.datetime(9999, 12, 30)
ACCESS_SCHEMA = "email_key string, kind string, entity_id bigint, orders bigint, since timestamp"
HISTORY_SCHEMA = (
    "kind string, entity_id bigint, email_key string, joined_event bigint, joined_at timestamp, left_event bigint, left_at timestamp"
)


def _moment() -> Column:
    """When something happened: moments sort by time, then by event."""
    return F.struct("ts", "event_id")


def paid_periods(orders: DataFrame, events: DataFrame) -> DataFrame:
    """(order_id, email_key, valid_from, valid_to): when each order was paid, as moments; until NEVER if it still is."""
    start = orders.where("since is not null").select("order_id", "since", F.lit(-(1 << 63)).alias("event_id"), F.col("start_status").alias("status"))
    steps = events.select("order_id", "ts", "event_id", F.col("new_status").alias("status"))
    # A start counts only before the order's first event.
    first = steps.groupBy("order_id").agg(F.min("ts").alias("first"))
    start = start.join(first, "order_id", "left").where("first is null or since < first").select("order_id", F.col("since").alias("ts"), "event_id", "status")
    moment, end = _moment(), F.struct(F.lit(NEVER).alias("ts"), F.lit(0).cast("bigint").alias("event_id"))
    following = F.lead(moment).over(Window.partitionBy("order_id").orderBy("ts", "event_id"))
    periods = steps.union(start).select("order_id", "status", moment.alias("valid_from"), F.coalesce(following, end).alias("valid_to"))
    return periods.where(F.col("status").isin(*VALID_STATUSES)).join(orders.select("order_id", "email_key"), "order_id").drop("status")


def product_access(orders: DataFrame, events: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """(email_key, kind, entity_id, orders, since): what each buyer has access to in the end.

    `orders` counts the paid orders that give it; `since` is when unbroken access began,
    through whichever orders. Periods that touch leave no break."""
    periods = paid_periods(orders, events).select("order_id", F.col("valid_from.ts").alias("valid_from"), F.col("valid_to.ts").alias("valid_to"))
    items = orders.select("order_id", "email_key", F.explode("contents").alias("item")).select("order_id", "email_key", "item.*")
    given = periods.join(items, "order_id")
    still = given.where(F.col("valid_to") == F.lit(NEVER)).groupBy(*ITEM).agg(F.countDistinct("order_id").alias("orders"))
    # Periods of items that nobody gives any more need no merging.
    merged = merged_intervals(given.where("valid_from < valid_to").join(still, ITEM, "left_semi"), ITEM, "order_id")
    current = merged.where(F.col("valid_to") == F.lit(NEVER)).select(*ITEM, F.col("valid_from").alias("since"))
    return still.join(current, ITEM).select(*ITEM, "orders", "since")


def _turns(moves: DataFrame, *keys: Column | str) -> DataFrame:
    """The moves that differ from the one before them among those with equal `keys`."""
    before = F.lag("joins").over(Window.partitionBy(*keys).orderBy("ts", "event_id"))
    return moves.withColumn("before", before).where(~F.col("joins").eqNullSafe(F.col("before"))).drop("before")


def membership_history(orders: DataFrame, events: DataFrame, categories: DataFrame) -> DataFrame:
    """One row for each stay of an address on a list, with the events that began and ended it.

    A paid order puts its buyer on the lists of what it bought and on the master list. A
    refund takes the buyer off the lists of those items that no other paid order of the
    address holds at that moment, of these products' categories, and off the master list if
    no other order is paid. `categories` holds (product_id, category_id)."""
    moments = events.join(orders.select("order_id", "email_key"), "order_id").select("order_id", "email_key", "ts", "event_id", "new_status")
    before = F.lag("new_status").over(Window.partitionBy("order_id").orderBy("ts", "event_id"))
    moments = moments.withColumn("paid_before", F.coalesce(before.isin(*VALID_STATUSES), F.lit(False)))
    master = F.array(F.struct(F.lit(MASTER).alias("kind"), F.lit(None).cast("bigint").alias("entity_id")))
    bought = orders.select("order_id", F.explode(F.concat("bought", master)).alias("item"))
    joins = moments.where(F.col("new_status").isin(*VALID_STATUSES)).join(bought, "order_id")
    # While an order stays paid, no refund takes its items away; only their categories can be left and joined again.
    joins = joins.where((F.col("item.kind") == "category") | ~F.col("paid_before"))

    refunds = moments.where(F.col("new_status").isin(*REVOKING_STATUSES)).drop("new_status", "paid_before").withColumn("moment", _moment())
    paid = paid_periods(orders, events)
    contents = orders.select("order_id", F.explode("contents").alias("item")).select("order_id", "item.*")
    refunded = materialize(refunds.join(contents, "order_id"))
    # Periods of items that nobody gives back need no merging. Written out, so that those of one address can be spread.
    given = materialize(paid.join(contents, "order_id").join(refunded.select(*ITEM).distinct(), ITEM, "left_semi"))
    revoked = _uncovered(refunded, merged_intervals(given, ITEM, "order_id"), ITEM)
    below = revoked.where("kind = 'product'").join(categories, revoked.entity_id == categories.product_id)
    below = below.select("email_key", "ts", "event_id", F.lit("category").alias("kind"), F.col("category_id").alias("entity_id"))
    left = refunds.join(revoked.select("event_id").distinct(), "event_id", "left_semi")
    left = _uncovered(left, merged_intervals(paid, ["email_key"], "order_id"), ["email_key"])
    left = left.select("email_key", "ts", "event_id", F.lit(MASTER).alias("kind"), F.lit(None).cast("bigint").alias("entity_id"))
    leaves = revoked.select("email_key", "ts", "event_id", "kind", "entity_id").union(below).union(left)

    columns = [*ITEM, "ts", "event_id", "joins"]
    moves = joins.select("email_key", "ts", "event_id", "item.*").withColumn("joins", F.lit(True)).select(*columns)
    # An item that an event names twice gives equal moves, of which only the first is a turn.
    moves = moves.union(leaves.withColumn("joins", F.lit(False)).select(*columns))
    # First month by month: a buyer with very many orders leaves few turns for one task.
    turns = _turns(_turns(moves, *ITEM, F.trunc("ts", "month")), *ITEM)
    order = Window.partitionBy(*ITEM).orderBy("ts", "event_id")
    ended = turns.withColumns({"left_event": F.lead("event_id").over(order), "left_at": F.lead("ts").over(order)})
    return ended.where("joins").select(
        "kind", "entity_id", "email_key", F.col("event_id").alias("joined_event"), F.col("ts").alias("joined_at"), "left_event", "left_at"
    )


def _uncovered(rows: DataFrame, periods: DataFrame, keys: list[str]) -> DataFrame:
    """The `rows` whose moment lies in none of the periods of their keys."""
    # Written out, so that the join can be split where one address has many refunds.
    periods = materialize(periods).select(*(F.col(key).alias(f"_{key}") for key in keys), "valid_from", "valid_to")
    inside = (F.col("valid_from") <= F.col("moment")) & (F.col("moment") < F.col("valid_to"))
    for key in keys:
        inside &= F.col(key) == F.col(f"_{key}")
    return rows.join(periods, inside, "left_anti")
