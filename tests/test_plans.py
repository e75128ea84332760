"""Plan shapes that matter at scale: no pairing of all rows, Python only where needed."""

from __future__ import annotations

import pytest

from audiencekit.operators.orders import line_details
from audiencekit.plans import  orders
from audiencekit.plans.context import StoreContext
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metadata_scans_push_key_filters(spark):
    df = orders.order_lines(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_item_type), EqualTo(order_item_type,line_item)" in text
    assert "In(meta_key" in text


def test_registry_is_joined_as_a_plain_table(spark):
    # An aggregate on the join key would keep its partitions, and a hot product could not be split.
    ctx = StoreContext.open(spark, data_dir("sf0.001"))
    for lists in (ctx.brand_registry, ctx.list_ids):
        text = plan_text(lists)
        assert "Exchange" not in text and "Aggregate" not in text


def test_line_details_skip_bookkeeping_rows(spark):
    text = plan_text(line_details(StoreContext.open(spark, data_dir("sf0.001")).store))
    assert "Or(In(meta_key" in text
