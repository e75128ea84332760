"""Each problem of a store is found, and nothing else."""

from __future__ import annotations

import os

from audiencekit import schemas
from audiencekit.plans import checks
from audiencekit.sources import scan_store
from tests import golden


def test_every_problem_is_named_once(spark, tmp_path):
    folder = golden.build(spark, str(tmp_path))
    post = lambda i, parent, kind, status, date=golden.DATE: (i, parent, f"Post {i}", kind, status, golden.DATE, date, golden.MODIFIED, golden.MODIFIED)
    # Rows made up to have one problem each; order 109 also bought nothing.
    added = {
        "posts": [post(30, 999, "product_variation", "publish"), post(31, 999, "product_variation", "trash"), post(109, 0, "shop_order", "wc-completed", None)],
        "postmeta": [(1, 12, "_product_attributes", 'a:1:{s:8:"pa_col'), (2, 11, "_product_attributes", ""), (3, 109, "_billing_email", "f@example.com")],
        "term_taxonomy": [(50, 5, "product_cat", 5)],
        "saved_lists": [
            (10, "[Product] Hand Saw", "L09", "1", ""), (13, "[Product] Prototype", "L13", "1", ""), (999, "News", "X1", "1", ""), (999, "News", "X2", "2", ""),
        ],
    }
    store = scan_store(spark, folder)
    for name, rows in added.items():
        rows = [*map(tuple, getattr(store, name).collect()), *rows]
        spark.createDataFrame(rows, getattr(schemas, name.upper())).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    found = [tuple(r) for r in checks.store_check(spark, folder).collect()]
    assert sorted(found) == [
        ("bad_attributes", "12"), ("dead_list", "L13"), ("lost_category", "50"), ("lost_variation", "30"), ("no_date", "109"), ("no_email", "103"),
        ("no_list", "109"), ("spare_list", "L09"), ("unknown_list", "X1"),
    ]
