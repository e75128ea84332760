"""What in a store would keep a list or a buyer from syncing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.operators import catalog
from audiencekit.operators import orders as ord_ops
from audiencekit.plans.context import StoreContext


def store_check(spark: SparkSession, store_dir: str) -> DataFrame:
    """(problem, id) for everything to mend before the first sync, one id once for each problem.

    - `lost_category`, `lost_variation`: entities without a list definition, for a broken
      category path or a missing parent.
    - `bad_attributes`: products whose stored attributes cannot be read.
    - `no_email`, `no_date`, `no_list`: paid orders whose buyer no backfill can subscribe.
    - `unknown_list`, `spare_list`, `dead_list`: saved lists of unknown kind, those that
      another list of the same entity replaces, and those whose entity has no list any more.
    """
    ctx = StoreContext.open(spark, store_dir)
    store, lists, entity = ctx.store, ctx.shared_lists, ["kind", "entity_id"]

    def without_list(ids: DataFrame, kind: str) -> DataFrame:
        return ids.join(lists.where(F.col("kind") == kind).select(F.col("entity_id").alias("id")), "id", "left_anti")

    categories = store.term_taxonomy.where(F.col("taxonomy") == "product_cat").select(F.col("term_taxonomy_id").alias("id"))
    variations = store.posts.where((F.col("post_type") == "product_variation") & F.col("post_status").isin(*catalog.VISIBLE_STATUSES)).select("id")
    unreadable = catalog.product_attribute_keys(store).where("names is null and value <> ''").select(F.col("product_id").alias("entity_id"))
    unreadable = lists.where("kind = 'product'").join(unreadable, "entity_id", "left_semi")

    contactable = ctx.contactable.select("order_id", "order_date")
    nameless = ord_ops.all_valid_orders(store).join(contactable, "order_id", "left_anti")
    listless = contactable.join(ctx.entries().select("order_id"), "order_id", "left_anti")

    saved = store.saved_lists.where(F.col("brand_id") == ctx.brand_id).select("list_id")
    known = ctx.registry.where(F.col("brand_id") == ctx.brand_id).select("list_id", *entity)
    current = ctx.list_ids.select(*entity, F.col("list_id").alias("current_id"))
    spare = known.join(current, entity).where("list_id <> current_id")
    found = {
        "lost_category": (without_list(categories, "category"), "id"),
        "lost_variation": (without_list(variations, "variation"), "id"),
        "bad_attributes": (unreadable, "entity_id"),
        "no_email": (nameless, "order_id"),
        "no_date": (contactable.where("order_date is null"), "order_id"),
        "no_list": (listless, "order_id"),
        "unknown_list": (saved.join(known, "list_id", "left_anti"), "list_id"),
        "spare_list": (spare, "list_id"),
        "dead_list": (known.join(lists, entity, "left_anti"), "list_id"),
    }
    parts = [rows.select(F.lit(problem).alias("problem"), F.col(column).cast("string").alias("id")) for problem, (rows, column) in found.items()]
    return reduce(DataFrame.union, parts).distinct()
