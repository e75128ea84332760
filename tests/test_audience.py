"""Onboarding a brand and auditing its audiences, on the hand-made store."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from audiencekit import schemas
from audiencekit.plans import audience
from tests import golden


@pytest.fixture()
def store_dir(spark, tmp_path):
    return golden.build(spark, str(tmp_path / "store"))


def test_unanswered_messages_stop_the_onboarding(spark, store_dir, tmp_path):
    def silent(messages: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"message_id": messages["message_id"], "body": None, "error": "timeout"})

    with pytest.raises(RuntimeError, match="1 messages got no good reply"):
        audience.brand_onboarding(spark, store_dir, str(tmp_path / "out"), silent)


def test_audit_finds_missing_and_surplus_members(spark, store_dir):
    ts = dt.datetime(2024, 2, 1)
    values = [
        {"event_id": 1, "ts": ts, "order_id": 100, "old_status": "processing", "new_status": "completed"},
        # Refunded since, without an event that says so.
        {"event_id": 2, "ts": ts, "order_id": 106, "old_status": "processing", "new_status": "completed"},
    ]
    rows = [tuple(v[name] for name in schemas.STATUS_EVENTS.fieldNames()) for v in values]
    path = os.path.join(store_dir, "status_events.parquet")
    spark.createDataFrame(rows, schemas.STATUS_EVENTS).write.mode("overwrite").parquet(path)
    b, c, d, e = (f"{name}@example.com" for name in "bcde")
    found = [tuple(r) for r in audience.audience_audit(spark, store_dir).collect()]
    assert sorted(found, key=str) == sorted([
        ("product", 20, b, "L20", "missing"), ("variation", 21, b, "L21", "missing"), ("variation", 22, b, None, "missing"),
        ("category", 4, b, "L4", "missing"), ("master", None, b, "LM", "missing"),
        ("product", 12, c, "L12", "missing"), ("category", 3, c, "L3", "missing"), ("master", None, c, "LM", "missing"),
        ("product", 13, e, None, "missing"), ("master", None, e, "LM", "missing"),
        ("product", 20, d, "L20", "surplus"), ("variation", 21, d, "L21", "surplus"), ("category", 4, d, "L4", "surplus"),
        ("master", None, d, "LM", "surplus"),
    ], key=str)
