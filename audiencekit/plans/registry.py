"""Registry jobs over a store folder (brand `1`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencekit.plans.context import StoreContext
from audiencekit.sources import registry as reg


def import_registry(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored registry rows, typed, with decoded field lists."""
    return StoreContext.open(spark, store_dir).registry


def registry_lookup(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each entity's current list id for brand `1`."""
    ctx = StoreContext.open(spark, store_dir)
    return reg.registry_lookup(ctx.registry, ctx.brand_id)


def registry_update(spark: SparkSession, store_dir: str) -> DataFrame:
    """The registry with brand `1`'s names and fields brought in line with the catalog."""
    ctx = StoreContext.open(spark, store_dir)
    return reg.registry_update(ctx.registry, ctx.lists, ctx.brand_id)
