"""One registry for several jobs, messages sent once, and catching up after an outage."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from audiencekit import schemas
from audiencekit.plans.context import StoreContext
from audiencekit.sources.shared_registry import SharedRegistry
from tests import golden

TS = dt.datetime(2024, 2, 1)


@pytest.fixture()
def store_dir(spark, tmp_path):
    folder = golden.build(spark, str(tmp_path / "store"))
    tables = {
        "status_events": [(1, TS, 102, "pending", "processing"), (2, TS, 108, "pending", "completed"), (3, TS, 108, "pending", "completed")],
        "catalog_events": [(1, TS, "product_saved", 20), (2, TS, "category_edited", 1)],
        # The drills are in the store's registry no more, and the blue tee never was.
        "saved_lists": [row for row in StoreContext.open(spark, folder).store.saved_lists.collect() if row.id != 3],
    }
    for name, rows in tables.items():
        path = os.path.join(folder, f"{name}.parquet")
        spark.createDataFrame(rows, getattr(schemas, name.upper())).coalesce(1).write.mode("overwrite").parquet(path)
    return folder


def calls_in(folder: str) -> list[int]:
    return [len(open(os.path.join(folder, name)).readlines()) for name in sorted(os.listdir(folder))]


def test_two_writers_lose_nothing(spark, tmp_path):
    row = lambda list_id: (list_id, "1", "product", 5, "[Product] A", ["fname"], 1)
    first = spark.createDataFrame([row("L1")], schemas.REGISTRY)
    mine, other = (SharedRegistry(spark, str(tmp_path / "registry"), first) for _ in range(2))
    turns = []

    def change(rows):
        # The other job is faster once.
        if not turns:
            turns.append(other.update("other", lambda r: r.union(spark.createDataFrame([row("L2")], schemas.REGISTRY))))
        return rows.union(spark.createDataFrame([row("L3")], schemas.REGISTRY))

    mine.update("mine", change)
    assert {(r.list_id, r.job) for r in other.with_jobs().collect()} == {("L1", "saved"), ("L2", "other"), ("L3", "mine")}
    assert other.number() == 3 and other.latest().columns == schemas.REGISTRY.fieldNames()
