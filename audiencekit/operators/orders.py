"""Orders, their statuses, contacts and lines.

A shop stores orders as posts. Newer stores keep the status in `post_status` as
`wc-<status>`; older ones publish the post and link it to a `shop_order_status` term.
Contacts and line details are key/value rows, pivoted here with one aggregation each
(filtered to the keys needed first, so the wide metadata tables are read once and
shuffled only for the few keys that matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import email_key, post_id_value
from audiencekit.functions.ranking import with_position
from audiencekit.sources import Store

ORDER_TYPE = "shop_order"
STATUS_PREFIX = "wc-"
LEGACY_ORDER_STATUS = "publish"
STATUS_TAXONOMY = "shop_order_status"
# Statuses that count as bought, and those that take a purchase back.
VALID_STATUSES = ["completed", "processing"]
REVOKING_STATUSES = ["refunded", "cancelled"]

LINE_ITEM = "line_item"
PRODUCT_ID_KEY = "_product_id"
VARIATION_ID_KEY = "_variation_id"
CHAINED_KEY = "_chained_product_of"
ATTRIBUTE_PREFIX = "pa_"

CONTACT_KEYS = {"email": "_billing_email", "fname": "_billing_first_name", "lname": "_billing_last_name"}

PAGE_SIZE = 100


def _first_value_per_key(meta: DataFrame, owner: str, keys: dict[str, str], out_owner: str) -> DataFrame:
    """Pivot key/value rows: per owner, the value of each key with the lowest meta_id.

    One partial-then-final aggregation over the rows of those keys only; `min_by` skips
    rows whose ordering is null, so each output column only sees its own key's rows.
    """
    rows = meta.filter(F.col("meta_key").isin(*keys.values()))
    return rows.groupBy(F.col(owner).alias(out_owner)).agg(
        *[
            F.min_by(F.col("meta_value"), F.when(F.col("meta_key") == key, F.col("meta_id"))).alias(name)
            for name, key in keys.items()
        ]
    )


def _order_posts(store: Store) -> DataFrame:
    return store.posts.filter(F.col("post_type") == ORDER_TYPE)


def _order_columns(status: Column) -> list[Column]:
    return [
        F.col("id").alias("order_id"),
        status.alias("status"),
        F.col("post_date_gmt").alias("order_date"),
        F.col("post_modified_gmt").alias("modified_date"),
    ]


def orders_in_status(store: Store, statuses: list[str]) -> DataFrame:
    """New-layout orders whose `post_status` is `wc-<s>` for one of `statuses`."""
    wanted = [STATUS_PREFIX + s for s in statuses]
    posts = _order_posts(store).filter(F.col("post_status").isin(*wanted))
    return posts.select(*_order_columns(F.substring("post_status", len(STATUS_PREFIX) + 1, 1 << 30)))


def legacy_orders_in_status(store: Store, statuses: list[str]) -> DataFrame:
    """Old-layout orders (published, status as a term) linked to one of `statuses`.

    An order linked to several of them gets the first in `statuses`' order.
    """
    status_terms = (
        store.term_taxonomy.filter(F.col("taxonomy") == STATUS_TAXONOMY)
        .join(store.terms.filter(F.col("slug").isin(*statuses)), "term_id")
        .select("term_taxonomy_id", "slug")
    )
    rank = F.array_position(F.array(*[F.lit(s) for s in statuses]), F.col("slug"))
    linked = (
        store.term_relationships.join(status_terms, "term_taxonomy_id")
        .groupBy(F.col("object_id").alias("id"))
        .agg(F.min_by("slug", rank).alias("slug"))
    )
    posts = _order_posts(store).filter(F.col("post_status") == LEGACY_ORDER_STATUS)
    return posts.join(linked, "id").select(*_order_columns(F.col("slug")))


def valid_orders(store: Store) -> DataFrame:
    """New-layout orders that count as bought: status completed or processing."""
    return orders_in_status(store, VALID_STATUSES)


def valid_orders_legacy(store: Store) -> DataFrame:
    """Old-layout orders that count as bought (completed wins over processing)."""
    return legacy_orders_in_status(store, VALID_STATUSES)


def all_orders_in_status(store: Store, statuses: list[str]) -> DataFrame:
    """Orders of both layouts in one of `statuses`: (order_id, status, order_date, modified_date).

    One scan of the order posts: new-layout posts carry the status themselves, published
    (old-layout) posts take it from their status term (the first in `statuses`' order).
    """
    status_terms = (
        store.term_taxonomy.filter(F.col("taxonomy") == STATUS_TAXONOMY)
        .join(store.terms.filter(F.col("slug").isin(*statuses)), "term_id")
        .select("term_taxonomy_id", "slug")
    )
    rank = F.array_position(F.array(*[F.lit(x) for x in statuses]), F.col("slug"))
    legacy = (
        store.term_relationships.join(status_terms, "term_taxonomy_id")
        .groupBy(F.col("object_id").alias("id"))
        .agg(F.min_by("slug", rank).alias("slug"))
    )
    wanted = [STATUS_PREFIX + x for x in statuses]
    posts = _order_posts(store).filter(F.col("post_status").isin(*wanted, LEGACY_ORDER_STATUS))
    status = F.when(
        F.col("post_status") == LEGACY_ORDER_STATUS, F.col("slug")
    ).otherwise(F.substring("post_status", len(STATUS_PREFIX) + 1, 1 << 30))
    return posts.join(legacy, "id", "left").select(*_order_columns(status)).filter(F.col("status").isNotNull())


def all_valid_orders(store: Store) -> DataFrame:
    """Valid orders of both layouts; a post is one layout or the other, never both."""
    return all_orders_in_status(store, VALID_STATUSES)


def order_contacts(store: Store) -> DataFrame:
    """(order_id, email, fname, lname): billing values of each order as stored, the
    lowest meta_id winning per key; one row per order with at least one of the keys."""
    contacts = _first_value_per_key(store.postmeta, "post_id", CONTACT_KEYS, "order_id")
    orders = _order_posts(store).select(F.col("id").alias("order_id"))
    return contacts.join(orders, "order_id", "left_semi")


def order_emails(store: Store) -> DataFrame:
    """(order_id, email, email_key) of every order post whose address is not empty."""
    emails = _first_value_per_key(store.postmeta, "post_id", {"email": CONTACT_KEYS["email"]}, "order_id")
    return emails.select("order_id", "email", email_key(F.col("email")).alias("email_key")).filter(
        F.col("email_key").isNotNull()
    )


def contactable_orders(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """Attach contacts to `orders` and keep those with a non-empty address.

    Output: order_id, status, order_date, email, email_key, fname, lname (plus any other
    columns of `orders`).
    """
    joined = orders.join(contacts, "order_id").withColumn("email_key", email_key(F.col("email")))
    return joined.filter(F.col("email_key").isNotNull())


def contactable_valid_orders(store: Store) -> DataFrame:
    """Valid orders of both layouts that have an address (valid orders are order posts, so
    the contacts need no separate check of the post type)."""
    contacts = _first_value_per_key(store.postmeta, "post_id", CONTACT_KEYS, "order_id")
    return contactable_orders(all_valid_orders(store), contacts).select(
        "order_id", "status", "order_date", "modified_date", "email", "email_key", "fname", "lname"
    )


def order_lines(store: Store) -> DataFrame:
    """(order_item_id, order_id, item_name, product_id, variation_id) for every `line_item`.

    Ids are the lowest-meta_id `_product_id` / `_variation_id` values as integers; 0, ''
    or non-numeric text means none. A line without those keys still appears.
    """
    ids = _first_value_per_key(
        store.order_itemmeta,
        "order_item_id",
        {"product_id": PRODUCT_ID_KEY, "variation_id": VARIATION_ID_KEY},
        "order_item_id",
    )
    lines = store.order_items.filter(F.col("order_item_type") == LINE_ITEM)
    return lines.join(ids, "order_item_id", "left").select(
        "order_item_id",
        "order_id",
        F.col("order_item_name").alias("item_name"),
        post_id_value(F.col("product_id")).alias("product_id"),
        post_id_value(F.col("variation_id")).alias("variation_id"),
    )


def exclude_chained_items(lines: DataFrame, store: Store) -> DataFrame:
    """Lines that are not bundle components: no `_chained_product_of` row, whatever its value."""
    chained = store.order_itemmeta.filter(F.col("meta_key") == CHAINED_KEY).select("order_item_id")
    return lines.join(chained, "order_item_id", "left_anti")


def attribute_term_names(store: Store) -> DataFrame:
    """(taxonomy, slug, name) of attribute (`pa_*`) terms, one name per slug and taxonomy."""
    return (
        store.term_taxonomy.filter(F.col("taxonomy").startswith(ATTRIBUTE_PREFIX))
        .join(store.terms, "term_id")
        .groupBy("taxonomy", "slug")
        .agg(F.min("name").alias("name"))
    )


def line_attributes(store: Store) -> DataFrame:
    """(order_item_id, fields): a line's customer-facing keys and values.

    Keys starting with `_` and null values are skipped. `pa_<x>` becomes `<x>` and its
    slug value the term's name (kept as is if unknown). For a key seen twice the highest
    meta_id wins. Only lines with at least one field get a row.
    """
    lines = store.order_items.filter(F.col("order_item_type") == LINE_ITEM).select("order_item_id")
    rows = (
        store.order_itemmeta.filter(~F.col("meta_key").startswith("_") & F.col("meta_value").isNotNull())
        .join(lines, "order_item_id", "left_semi")
        .withColumn(
            "taxonomy", F.when(F.col("meta_key").startswith(ATTRIBUTE_PREFIX), F.col("meta_key"))
        )
    )
    terms = attribute_term_names(store).withColumnRenamed("slug", "meta_value").withColumnRenamed("name", "term_name")
    named = rows.join(terms, ["taxonomy", "meta_value"], "left").select(
        "order_item_id",
        "meta_id",
        F.when(F.col("taxonomy").isNotNull(), F.substring("meta_key", len(ATTRIBUTE_PREFIX) + 1, 1 << 30))
        .otherwise(F.col("meta_key"))
        .alias("key"),
        F.coalesce(F.col("term_name"), F.col("meta_value")).alias("value"),
    )
    latest = named.groupBy("order_item_id", "key").agg(F.max_by("value", "meta_id").alias("value"))
    return latest.groupBy("order_item_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("fields")
    )


def line_ids(store: Store) -> DataFrame:
    """(order_item_id, order_id, item_name, product_id, variation_id, chained) for every
    `line_item`: the rules of `order_lines` plus the bundle flag, from one aggregation
    over only the id and bundle rows of the line metadata."""
    keys = {"product_id": PRODUCT_ID_KEY, "variation_id": VARIATION_ID_KEY, "chained_of": CHAINED_KEY}
    rows = store.order_itemmeta.filter(F.col("meta_key").isin(*keys.values()))
    per_line = rows.groupBy("order_item_id").agg(
        F.min_by("meta_value", F.when(F.col("meta_key") == PRODUCT_ID_KEY, F.col("meta_id"))).alias("product_id"),
        F.min_by("meta_value", F.when(F.col("meta_key") == VARIATION_ID_KEY, F.col("meta_id"))).alias("variation_id"),
        F.max(F.col("meta_key") == CHAINED_KEY).alias("chained"),
    )
    lines = store.order_items.filter(F.col("order_item_type") == LINE_ITEM)
    return lines.join(per_line, "order_item_id", "left").select(
        "order_item_id",
        "order_id",
        F.col("order_item_name").alias("item_name"),
        post_id_value(F.col("product_id")).alias("product_id"),
        post_id_value(F.col("variation_id")).alias("variation_id"),
        F.coalesce(F.col("chained"), F.lit(False)).alias("chained"),
    )


def line_details(store: Store, wanted: DataFrame | None = None) -> DataFrame:
    """Every `line_item` line with all it needs, from one pass over the line metadata:
    (order_item_id, order_id, item_name, product_id, variation_id, chained, fields). With
    `wanted` (order_id), only the lines of these orders and their metadata are used.

    The same rules as `order_lines`, `exclude_chained_items` and `line_attributes`: ids
    from the lowest-meta_id rows (0, '' or text meaning none), `chained` when a
    `_chained_product_of` row exists, and the customer-facing fields (null when none).
    The line metadata is the largest table; pipelines that need several of these read
    it once here.
    """
    terms = attribute_term_names(store).select(
        "taxonomy", F.col("slug").alias("meta_value"), F.col("name").alias("term_name")
    )
    lines = store.order_items.filter(F.col("order_item_type") == LINE_ITEM)
    # Prices, quantities and other bookkeeping rows are most of the table.
    used = F.col("meta_key").isin(PRODUCT_ID_KEY, VARIATION_ID_KEY, CHAINED_KEY) | ~F.col("meta_key").startswith("_")
    meta = store.order_itemmeta.filter(used)
    if wanted is not None:
        lines = lines.join(wanted.select("order_id"), "order_id", "left_semi")
        meta = meta.join(lines.select("order_item_id"), "order_item_id", "left_semi")
    meta = meta.withColumn(
        "taxonomy", F.when(F.col("meta_key").startswith(ATTRIBUTE_PREFIX), F.col("meta_key"))
    ).join(terms, ["taxonomy", "meta_value"], "left")
    is_field = ~F.col("meta_key").startswith("_") & F.col("meta_value").isNotNull()
    field_key = F.when(
        F.col("taxonomy").isNotNull(), F.substring("meta_key", len(ATTRIBUTE_PREFIX) + 1, 1 << 30)
    ).otherwise(F.col("meta_key"))
    field = F.struct(
        field_key.alias("key"), (-F.col("meta_id")).alias("order"), F.coalesce("term_name", "meta_value").alias("value")
    )
    per_line = meta.groupBy("order_item_id").agg(
        F.min_by("meta_value", F.when(F.col("meta_key") == PRODUCT_ID_KEY, F.col("meta_id"))).alias("product_id"),
        F.min_by("meta_value", F.when(F.col("meta_key") == VARIATION_ID_KEY, F.col("meta_id"))).alias("variation_id"),
        F.max(F.col("meta_key") == CHAINED_KEY).alias("chained"),
        F.array_sort(F.collect_list(F.when(is_field, field))).alias("_fields"),
    )
    # Sorted by key, then newest first: the first entry of each key wins.
    latest = F.filter(
        F.col("_fields"), lambda f, i: (i == 0) | (F.get(F.col("_fields"), i - 1)["key"] != f["key"])
    )
    fields = F.when(F.size("_fields") > 0, F.map_from_entries(F.transform(latest, lambda f: F.struct(f["key"], f["value"]))))
    return lines.join(per_line, "order_item_id", "left").select(
        "order_item_id",
        "order_id",
        F.col("order_item_name").alias("item_name"),
        post_id_value(F.col("product_id")).alias("product_id"),
        post_id_value(F.col("variation_id")).alias("variation_id"),
        F.coalesce(F.col("chained"), F.lit(False)).alias("chained"),
        fields.alias("fields"),
    )


def order_contents(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, kind, entity_id): distinct products and variations on the lines of `orders`."""
    scoped = lines.join(orders.select("order_id"), "order_id", "left_semi")
    both = scoped.select(
        "order_id",
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("entity_id")),
                F.struct(F.lit("variation").alias("kind"), F.col("variation_id").alias("entity_id")),
            )
        ).alias("item"),
    ).select("order_id", "item.kind", "item.entity_id")
    return both.filter(F.col("entity_id").isNotNull()).distinct()


def order_batches(orders: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """(order_id, batch_id): orders numbered by ascending id from 0, cut into pages of `size`."""
    ranked = with_position(orders.select("order_id"), "order_id", "_rank")
    return ranked.select("order_id", F.floor(F.col("_rank") / size).cast("bigint").alias("batch_id"))
