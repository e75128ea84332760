"""Access and membership tables kept from the order feed, against a replay event by event."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from audiencekit import schemas
from audiencekit.plans.context import StoreContext
from audiencekit.streaming import buyer_tables
from tests.conftest import data_dir

PAID, GONE = ("processing", "completed"), ("refunded", "cancelled")


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory):
    """A small store whose feed comes in three parts; the last is added by the test."""
    source, folder = data_dir("sf0.001"), tmp_path_factory.mktemp("store")
    for name in os.listdir(source):
        if name != "status_events.parquet":
            os.symlink(os.path.join(source, name), folder / name)
    return str(folder)


def feed_parts(spark) -> list[list]:
    """The feed in an order of its own, so that late events come in every part, and some twice."""
    events = sorted(map(tuple, spark.read.parquet(data_dir("sf0.001") + "/status_events.parquet").collect()), key=lambda e: e[0] * 7919 % 1009)
    # Two orders that change at one moment, made up for the test.
    events += [(10**6 + i, dt.datetime(2024, 5, 5), event[2], "", status) for i, (event, status) in enumerate(zip(events, ["refunded", "completed"] * 20))]
    return [events[i::3] + events[:5] for i in range(3)]


def write_part(spark, store_dir: str, part: list) -> None:
    spark.createDataFrame(part, schemas.STATUS_EVENTS).coalesce(1).write.mode("append").parquet(os.path.join(store_dir, "status_events.parquet"))


def replay(orders: list, events: set, categories: dict) -> tuple[set, set]:
    """What membership_history and product_access return, found by going through the events in order."""
    facts = {o.order_id: o for o in orders}
    by_email: dict = {}
    for o in orders:
        by_email.setdefault(o.email_key, []).append(o)
    status, members, stays = {}, {}, set()

    def paid(order, now) -> bool:
        known = status.get(order.order_id) or (order.start_status if order.since and order.since <= now else None)
        return known in PAID

    for event_id, ts, order_id, _, new in sorted(events, key=lambda e: (e[1], e[0])):
        status[order_id] = new
        if not (order := facts.get(order_id)):
            continue
        others = [o for o in by_email[order.email_key] if o is not order and paid(o, ts)]
        if new in PAID:
            for item in [*map(tuple, order.bought), ("master", None)]:
                members.setdefault((*item, order.email_key), (event_id, ts))
        elif new in GONE:
            revoked = {tuple(x) for x in order.contents} - {tuple(x) for o in others for x in o.contents}
            leaves = revoked | {("category", c) for kind, i in revoked if kind == "product" for c in categories.get(i, ())}
            for item in leaves | ({("master", None)} if revoked and not others else set()):
                if begun := members.pop((*item, order.email_key), None):
                    stays.add((*item, order.email_key, *begun, event_id, ts))
    stays |= {(*key, *begun, None, None) for key, begun in members.items()}
    end = dt.datetime(9999, 1, 1)
    access: dict = {}
    for order in orders:
        if paid(order, end):
            for item in order.contents:
                access[(order.email_key, *item)] = access.get((order.email_key, *item), 0) + 1
    return stays, {(*key, count) for key, count in access.items()}


def test_tables_equal_a_replay_after_late_events_and_a_restart(spark, store_dir, tmp_path):
    parts = feed_parts(spark)
    write_part(spark, store_dir, parts[0])
    write_part(spark, store_dir, parts[1])
    ctx = StoreContext.open(spark, store_dir)
    orders = buyer_tables.buyer_orders(ctx).collect()
    categories: dict = {}
    for row in ctx.categories.collect():
        categories.setdefault(row.product_id, []).append(row.category_id)
    for count in (2, 3):
        if count == 3:
            write_part(spark, store_dir, parts[2])
        stays, access = replay(orders, {event for part in parts[:count] for event in part}, categories)
        found = buyer_tables.membership_history(spark, store_dir, str(tmp_path), max_files_per_trigger=1).collect()
        assert {tuple(r) for r in found} == stays and len(found) == len(stays) > 500
        found = buyer_tables.product_access(spark, store_dir, str(tmp_path)).collect()
        assert {tuple(r)[:4] for r in found} == access and len(found) == len(access) > 200
