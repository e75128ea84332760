"""The list registry: which remote list id holds each catalog entity, per brand.

Stored rows carry a bare entity id; the entity's kind is read from the bracketed name
prefix (`[... Product]`, `[... Variation]`, `[Category]`) or, for bare names, from the
table that holds the id. Field lists arrive in either stored encoding and are decoded
into arrays once, on import.

The registry is never updated in place: every change produces a new snapshot frame,
which callers write to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import registry_fields
from audiencekit.sources.store import Store

REGISTRY_COLUMNS = ["list_id", "brand_id", "kind", "entity_id", "list_name", "custom_fields", "version"]
IMPORTED_VERSION = 1
ASSIGNED_VERSION = 2

# Name prefixes that tell the kind of a stored list.
PRODUCT_PREFIX = r"^\[[^\]]*Product\]"
VARIATION_PREFIX = r"^\[[^\]]*Variation\]"
CATEGORY_PREFIX = "[Category]"


def _kind_by_id(store: Store) -> DataFrame:
    """(id, id_kind): product and variation post ids, then category term_taxonomy_ids.

    A number that is both a post and a category resolves to the post.
    """
    posts = store.posts.filter(F.col("post_type").isin("product", "product_variation")).select(
        "id", F.when(F.col("post_type") == "product", "product").otherwise("variation").alias("post_kind")
    )
    cats = store.term_taxonomy.filter(F.col("taxonomy") == "product_cat").select(
        F.col("term_taxonomy_id").alias("id"), F.lit("category").alias("cat_kind")
    )
    return posts.join(cats, "id", "full").select("id", F.coalesce("post_kind", "cat_kind").alias("id_kind"))


def import_registry(raw: DataFrame, store: Store) -> DataFrame:
    """Typed registry rows from stored ones; rows whose kind cannot be told are dropped."""
    name = F.col("list_name")
    by_name = (
        F.when(name.rlike(PRODUCT_PREFIX), F.lit("product"))
        .when(name.rlike(VARIATION_PREFIX), F.lit("variation"))
        .when(name.startswith(CATEGORY_PREFIX), F.lit("category"))
    )
    named = raw.withColumn("name_kind", by_name)
    # Only rows without a decorated name need the id lookup.
    resolved = named.join(_kind_by_id(store), "id", "left")
    return resolved.select(
        "list_id",
        "brand_id",
        F.coalesce("name_kind", "id_kind").alias("kind"),
        F.col("id").alias("entity_id"),
        "list_name",
        registry_fields(F.col("custom_attributes")).alias("custom_fields"),
        F.lit(IMPORTED_VERSION).cast("bigint").alias("version"),
    ).filter(F.col("kind").isNotNull())


def registry_for_brand(registry: DataFrame, brand_id: str) -> DataFrame:
    """Each entity's current list for one brand: per (kind, entity_id) the greatest list_id.

    Output: kind, entity_id, list_id, list_name, custom_fields.
    """
    rows = registry.filter(F.col("brand_id") == F.lit(brand_id))
    # Separate aggregates, so a job that needs only list ids never decodes field lists.
    return rows.groupBy("kind", "entity_id").agg(
        F.max("list_id").alias("list_id"),
        F.max_by("list_name", "list_id").alias("list_name"),
        F.max_by("custom_fields", "list_id").alias("custom_fields"),
    )


def registry_lookup(registry: DataFrame, brand_id: str, entities: DataFrame | None = None) -> DataFrame:
    """(kind, entity_id, list_id, list_name) per entity of `brand_id`, optionally scoped to
    the (kind, entity_id) pairs of `entities`."""
    out = registry_for_brand(registry, brand_id)
    if entities is not None:
        out = out.join(entities.select("kind", "entity_id"), ["kind", "entity_id"], "left_semi")
    return out.select("kind", "entity_id", "list_id", "list_name")


def assigned_rows(acks: DataFrame, lists: DataFrame, brand_id: str) -> DataFrame:
    """Registry rows for newly assigned list ids of `brand_id`, with their definitions.

    Acks without a definition are dropped; a list id acked for several entities keeps
    the smallest (kind, entity_id).
    """
    acked = acks.filter((F.col("brand_id") == F.lit(brand_id)) & (F.col("kind") != "master")).select(
        "list_id", "kind", "entity_id"
    )
    defined = acked.join(lists.select("kind", "entity_id", "list_name", "custom_fields"), ["kind", "entity_id"])
    first = F.min_by(F.struct("kind", "entity_id", "list_name", "custom_fields"), F.struct("kind", "entity_id"))
    return defined.groupBy("list_id").agg(first.alias("d")).select(
        "list_id",
        F.lit(brand_id).alias("brand_id"),
        "d.kind",
        "d.entity_id",
        "d.list_name",
        "d.custom_fields",
        F.lit(ASSIGNED_VERSION).cast("bigint").alias("version"),
    )


def registry_upsert(registry: DataFrame, lists: DataFrame, acks: DataFrame, brand_id: str) -> DataFrame:
    """Record assigned list ids, replacing existing rows with the same list id."""
    new = assigned_rows(acks, lists, brand_id)
    kept = registry.join(new.select("list_id"), "list_id", "left_anti")
    return kept.select(*REGISTRY_COLUMNS).unionByName(new.select(*REGISTRY_COLUMNS))


def registry_insert_missing(registry: DataFrame, lists: DataFrame, acks: DataFrame, brand_id: str) -> DataFrame:
    """Record assigned list ids that the registry does not hold yet; existing rows win."""
    new = assigned_rows(acks, lists, brand_id).join(registry.select("list_id"), "list_id", "left_anti")
    return registry.select(*REGISTRY_COLUMNS).unionByName(new.select(*REGISTRY_COLUMNS))


def registry_update(registry: DataFrame, lists: DataFrame, brand_id: str) -> DataFrame:
    """Bring names and field lists of `brand_id`'s rows in line with `lists`; never inserts."""
    defs = lists.select(
        "kind", "entity_id", F.col("list_name").alias("new_name"), F.col("custom_fields").alias("new_fields")
    )
    joined = registry.join(defs, ["kind", "entity_id"], "left")
    hit = (F.col("brand_id") == F.lit(brand_id)) & F.col("new_name").isNotNull()
    return joined.select(
        "list_id",
        "brand_id",
        "kind",
        "entity_id",
        F.when(hit, F.col("new_name")).otherwise(F.col("list_name")).alias("list_name"),
        F.when(hit, F.col("new_fields")).otherwise(F.col("custom_fields")).alias("custom_fields"),
        F.when(hit, F.lit(ASSIGNED_VERSION)).otherwise(F.col("version")).cast("bigint").alias("version"),
    )


def master_list_id(master_lists: DataFrame, brand_id: str) -> str | None:
    """The brand's master list id, or None if it has none.

    The master list table holds one row per brand, so this reads a single value; jobs use
    it as a literal instead of joining every row to a one-row frame.
    """
    row = master_lists.filter(F.col("brand_id") == F.lit(brand_id)).select("list_id").first()
    return None if row is None else row[0]
