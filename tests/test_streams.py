"""Feed streams equal their batch versions, survive restarts, and judge refunds as of the event."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from audiencekit import schemas
from audiencekit.plans.context import StoreContext
from audiencekit.streaming import status_feed as feed
from tests import golden


def t(hour: int) -> dt.datetime:
    return dt.datetime(2024, 2, 1, hour)


# Made-up feed rows: (event_id, ts, order_id, old_status, new_status).
EVENTS = [
    (1, t(1), 100, "pending", "completed"),
    (2, t(2), 101, "pending", "completed"),
    (3, t(3), 101, "completed", "refunded"),
    (4, t(4), 100, "completed", "refunded"),
    (6, t(6), 105, "pending", "cancelled"),
    (9, t(0), 104, "pending", "completed"),
    (10, t(5), 107, "pending", "on-hold"),
]


def write_feed(spark, folder, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schemas.STATUS_EVENTS).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part-{i}")
        )


def test_route_stream_equals_batch_after_restart(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    first, second = EVENTS[:4] + [EVENTS[0]], EVENTS[4:] + [EVENTS[2]]
    write_feed(spark, os.path.join(feed_dir, "a"), [first])
    out = str(tmp_path / "out")
    routed = feed.route_status_events(feed.read_status_feed(spark, feed_dir))
    checkpoint = os.path.join(out, "checkpoint")

    def run():
        writer = routed.writeStream.format("parquet").option("path", os.path.join(out, "data"))
        feed.run_to_completion(writer, checkpoint)

    run()
    write_feed(spark, os.path.join(feed_dir, "b"), [second])
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "data")).collect())
    batch = feed.route_status_events(spark.createDataFrame(EVENTS, schemas.STATUS_EVENTS))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert {r[0] for r in got} == {1, 2, 3, 4, 6, 9}


def test_status_log_keeps_each_event_once(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    write_feed(spark, feed_dir, [EVENTS[:3], EVENTS[2:5], EVENTS])
    log = feed.ingest_status_feed(spark, feed_dir, str(tmp_path / "log"))
    assert sorted(r.event_id for r in log.collect()) == sorted(e[0] for e in EVENTS)
    again = feed.ingest_status_feed(spark, feed_dir, str(tmp_path / "log"))
    assert again.count() == len(EVENTS)


def test_events_of_a_replaced_file_are_read(spark, tmp_path):
    feed_dir, out = str(tmp_path / "feed"), str(tmp_path / "out")
    spark.createDataFrame(EVENTS[:2], schemas.STATUS_EVENTS).coalesce(1).write.parquet(os.path.join(feed_dir, "first"))
    assert feed.ingest_status_feed(spark, feed_dir, out).count() == 2
    spark.createDataFrame(EVENTS[1:5], schemas.STATUS_EVENTS).coalesce(1).write.parquet(str(tmp_path / "new"))
    (old,), (new,) = ((tmp_path / name).glob("*.parquet") for name in ("feed/first", "new"))
    old.write_bytes(new.read_bytes())
    old.with_name(f".{old.name}.crc").unlink()
    for _ in range(2):
        assert sorted(r.event_id for r in feed.ingest_status_feed(spark, feed_dir, out).collect()) == [e[0] for e in EVENTS[:5]]


def test_intervals_follow_event_time_not_arrival(spark):
    events = spark.createDataFrame(EVENTS, schemas.STATUS_EVENTS)
    rows = {r.event_id: (r.valid_from, r.valid_to) for r in feed.order_status_intervals(events).collect()}
    assert rows[2] == (t(2), t(3)) and rows[3] == (t(3), None) and rows[9] == (t(0), None)


@pytest.fixture(scope="module")
def ctx(spark, tmp_path_factory):
    folder = golden.build(spark, str(tmp_path_factory.mktemp("golden")))
    spark.createDataFrame(EVENTS, schemas.STATUS_EVENTS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "status_events.parquet")
    )
    return StoreContext.open(spark, folder)


CATALOG_FEED = [
    # Made-up catalog feed rows: (event_id, ts, type, entity id); one arrives twice.
    (1, t(1), "product_saved", 20),
    (2, t(2), "category_edited", 1),
    (3, t(3), "category_added", 4),
    (1, t(1), "product_saved", 20),
]
