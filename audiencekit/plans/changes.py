"""Catalog change jobs over a store folder (brand `1`, all catalog events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencekit.operators import catalog, changes
from audiencekit.plans.context import StoreContext
from audiencekit.session import materialize


def product_list_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """List creates and updates caused by product saves."""
    ctx = StoreContext.open(spark, store_dir)
    events = ctx.store.catalog_events
    lists = catalog.list_catalog(ctx.store, categories=False, product_ids=materialize(changes.saved_products(events)))
    return changes.product_list_changes(events, ctx.store, ctx.brand_registry, lists)


def category_list_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """List creates and path updates caused by category additions and renames."""
    ctx = StoreContext.open(spark, store_dir)
    found = changes.category_list_changes(ctx.store.catalog_events, ctx.store, ctx.brand_registry, ctx.lists)
    return found.select("kind", "entity_id", "change", "list_id", "list_name")
