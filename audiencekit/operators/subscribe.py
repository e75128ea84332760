"""Orders → list subscriptions and subscription documents.

A buyer joins the list of each product and variation they bought and of those products'
direct categories. In `backfill` mode only entities that already have a list count; in
`live` mode entities without one are kept with a null list id, and the list to create is
defined alongside (see `missing_lists`).

All joins to the registry are equi-joins on (kind, entity_id); the registry grows with
the catalog, not with orders, so adaptive execution broadcasts it when it is small and
splits skewed keys (one gift card can be on a tenth of all lines) when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions import BASE_FIELDS
from audiencekit.functions.exprs import utc_text
from audiencekit.session import materialize
from audiencekit.sources import Store
from audiencekit.sources.registry import master_list_id

BACKFILL = "backfill"
LIVE = "live"

ENTRY = "struct<list_id:string,fields:map<string,string>>"


def direct_categories(store: Store) -> DataFrame:
    """(product_id, category_id): distinct direct `product_cat` links of posts."""
    cats = store.term_taxonomy.filter(F.col("taxonomy") == "product_cat").select("term_taxonomy_id")
    return (
        store.term_relationships.join(cats, "term_taxonomy_id")
        .select(F.col("object_id").alias("product_id"), F.col("term_taxonomy_id").alias("category_id"))
        .distinct()
    )


def _registry_of(registry: DataFrame, kind: str) -> DataFrame:
    return registry.filter(F.col("kind") == kind).select("entity_id", "list_id")


def _join_registry(items: DataFrame, registry: DataFrame, kind: str, mode: str) -> DataFrame:
    how = "inner" if mode == BACKFILL else "left"
    return items.join(_registry_of(registry, kind), "entity_id", how)


def product_subscriptions(lines: DataFrame, attributes: DataFrame, registry: DataFrame, mode: str = BACKFILL) -> DataFrame:
    """(order_item_id, order_id, entity_id, list_id, fields): one entry per line on its
    product's list, carrying the line's attribute fields (empty map if none).

    `registry` is one brand's (kind, entity_id, list_id) rows.
    """
    items = lines.filter(F.col("product_id").isNotNull()).select(
        "order_item_id", "order_id", F.col("product_id").alias("entity_id")
    )
    subs = _join_registry(items, registry, "product", mode)
    empty = F.create_map().cast("map<string,string>")
    return subs.join(attributes, "order_item_id", "left").select(
        "order_item_id", "order_id", "entity_id", "list_id", F.coalesce(F.col("fields"), empty).alias("fields")
    )


def variation_subscriptions(lines: DataFrame, registry: DataFrame, mode: str = BACKFILL) -> DataFrame:
    """(order_id, entity_id, list_id): one entry per order and bought variation."""
    items = lines.filter(F.col("variation_id").isNotNull()).select(
        "order_id", F.col("variation_id").alias("entity_id")
    ).distinct()
    return _join_registry(items, registry, "variation", mode).select("order_id", "entity_id", "list_id")


def category_subscriptions(lines: DataFrame, categories: DataFrame, registry: DataFrame, mode: str = BACKFILL) -> DataFrame:
    """(order_id, entity_id, list_id): one entry per order and direct category of a bought
    product; two products in one category give one entry."""
    bought = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    items = bought.join(categories, "product_id").select(
        "order_id", F.col("category_id").alias("entity_id")
    ).distinct()
    return _join_registry(items, registry, "category", mode).select("order_id", "entity_id", "list_id")


def subscription_entries(
    lines: DataFrame,
    categories: DataFrame,
    registry: DataFrame,
    mode: str = BACKFILL,
    kinds: tuple[str, ...] = ("product", "category", "variation"),
) -> DataFrame:
    """(order_id, kind, entity_id, pos, list_id, fields): every list entry of `lines` in
    one pass.

    `lines` carries order_item_id, order_id, product_id, variation_id and the line's
    attribute `fields` (null when none). Each line yields its product entry (one per line,
    positioned by the line and carrying its fields), and its variation and its product's
    direct categories (once per order). All kinds meet the registry in a single join on
    (kind, entity_id); backfill keeps listed entities only, live keeps all, with a null
    list id where none exists yet.
    """
    # Written out, so that the join below can be split where one product has many lines.
    per_product = materialize(
        categories.groupBy("product_id").agg(F.array_sort(F.collect_set("category_id")).alias("_cats"))
    )
    empty = F.create_map().cast("map<string,string>")
    item = "struct<kind:string,entity_id:bigint,pos:bigint,fields:map<string,string>>"
    none = F.array().cast(f"array<{item}>")

    def entry(kind: str, entity: Column, pos: Column, fields: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), entity.cast("bigint").alias("entity_id"), pos.cast("bigint").alias("pos"),
            fields.alias("fields"),
        )

    parts = []
    if "product" in kinds:
        product = entry("product", F.col("product_id"), F.col("order_item_id"), F.coalesce(F.col("fields"), empty))
        parts.append(F.when(F.col("product_id").isNotNull(), F.array(product)).otherwise(none))
    if "variation" in kinds:
        variation = entry("variation", F.col("variation_id"), F.lit(None), empty)
        parts.append(F.when(F.col("variation_id").isNotNull(), F.array(variation)).otherwise(none))
    if "category" in kinds:
        cats = F.coalesce(F.col("_cats"), F.array().cast("array<bigint>"))
        parts.append(F.transform(cats, lambda c: entry("category", c, F.lit(None), empty)))
    # A product entry's position is its line; variations and categories (no position)
    # appear once per order.
    items = lines.join(per_product, "product_id", "left").select("order_id", F.explode(F.concat(*parts)).alias("e"))
    entries = items.select("order_id", "e.kind", "e.entity_id", "e.pos", "e.fields").dropDuplicates(
        ["order_id", "kind", "entity_id", "pos"]
    )
    how = "inner" if mode == BACKFILL else "left"
    listed = entries.join(registry.select("kind", "entity_id", "list_id"), ["kind", "entity_id"], how)
    return listed.select("order_id", "kind", "entity_id", "pos", "list_id", "fields")


def subscription_documents(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """One document per contactable order: contact, date and its list entries.

    `list_details` holds product entries by line, then category entries by list id, then
    variation entries by list id. Orders with no entry keep an empty array. A document's
    size is bounded by its order's lines.
    """
    rank = F.when(F.col("kind") == "product", 0).when(F.col("kind") == "category", 1).otherwise(2)
    # Maps are not orderable; entries are sorted with their fields as (key, value) pairs.
    sortable = entries.select(
        "order_id", F.struct(rank.alias("k"), "pos", "list_id", F.map_entries("fields").alias("pairs")).alias("_e")
    )
    docs = orders.select(
        "order_id", "email", "email_key", "fname", "lname", F.col("order_date").alias("subscription_date")
    )
    grouped = docs.join(sortable, "order_id", "left").groupBy(
        "order_id", "email", "email_key", "fname", "lname", "subscription_date"
    ).agg(F.array_sort(F.collect_list("_e")).alias("_entries"))
    details = F.transform(
        F.col("_entries"),
        lambda e: F.struct(e["list_id"].alias("list_id"), F.map_from_entries(e["pairs"]).alias("fields")),
    )
    return grouped.select(
        "order_id", "email", "email_key", "fname", "lname", "subscription_date", details.alias("list_details")
    )


def complete_documents(docs: DataFrame, mode: str = BACKFILL) -> DataFrame:
    """In backfill, the documents that have a list, a date and an email; live keeps all."""
    if mode != BACKFILL:
        return docs
    return docs.filter(
        (F.size("list_details") > 0) & F.col("subscription_date").isNotNull() & F.col("email_key").isNotNull()
    )


def master_subscriptions(docs: DataFrame, master_lists: DataFrame, brand_id: str) -> DataFrame:
    """(order_id, email_key, list_id): every exported order's buyer on the brand's
    all-customers list; no rows if the brand has none.

    The master table holds one row per brand, so the brand's id is read once and added as
    a literal rather than joined.
    """
    master = master_list_id(master_lists, brand_id)
    rows = docs if master is not None else docs.filter(F.lit(False))
    return rows.select("order_id", "email_key", F.lit(master).cast("string").alias("list_id"))


def bought_entities(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """(order_id, kind, entity_id): distinct products, variations and the products' direct
    categories on `lines`."""
    products = lines.filter(F.col("product_id").isNotNull()).select(
        "order_id", F.lit("product").alias("kind"), F.col("product_id").alias("entity_id")
    )
    variations = lines.filter(F.col("variation_id").isNotNull()).select(
        "order_id", F.lit("variation").alias("kind"), F.col("variation_id").alias("entity_id")
    )
    cats = products.select("order_id", F.col("entity_id").alias("product_id")).distinct().join(
        categories, "product_id"
    ).select("order_id", F.lit("category").alias("kind"), F.col("category_id").alias("entity_id"))
    return products.unionByName(variations).unionByName(cats).distinct()


def missing_lists(bought: DataFrame, registry: DataFrame, lists: DataFrame, lines: DataFrame) -> DataFrame:
    """(kind, entity_id, list_name, custom_fields): bought entities with no list, once each.

    The definition is the catalog's; a product or variation missing from the catalog (a
    hidden one) is named `[Product] ` / `[Variation] ` plus the smallest name on its lines.
    Categories without a catalog definition are left out.
    """
    wanted = bought.select("kind", "entity_id").distinct().join(
        registry.select("kind", "entity_id"), ["kind", "entity_id"], "left_anti"
    )
    defined = wanted.join(lists, ["kind", "entity_id"], "left")
    line_names = lines.select(
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("entity_id")),
                F.struct(F.lit("variation").alias("kind"), F.col("variation_id").alias("entity_id")),
            )
        ).alias("e"),
        "item_name",
    ).select("e.kind", "e.entity_id", "item_name").filter(F.col("entity_id").isNotNull())
    smallest = line_names.join(wanted, ["kind", "entity_id"], "left_semi").groupBy("kind", "entity_id").agg(
        F.min("item_name").alias("item_name")
    )
    fallback_name = F.concat(
        F.when(F.col("kind") == "product", F.lit("[Product] ")).otherwise(F.lit("[Variation] ")), F.col("item_name")
    )
    base = F.array(*[F.lit(f) for f in BASE_FIELDS])
    out = defined.join(smallest, ["kind", "entity_id"], "left").select(
        "kind",
        "entity_id",
        F.coalesce(F.col("list_name"), F.when(F.col("kind") != "category", fallback_name)).alias("list_name"),
        F.coalesce(F.col("custom_fields"), base).alias("custom_fields"),
    )
    return out.filter(F.col("list_name").isNotNull())


def list_ids_and_new_lists(bought: DataFrame, registry: DataFrame, lists: DataFrame) -> DataFrame:
    """(order_id, list_ids, new_lists): per order, the ascending distinct list ids of what
    it bought and, as `kind:id`, the bought entities whose list is to be created.

    A category that has no definition in `lists` cannot be created and is left out."""
    known = registry.select("kind", "entity_id", "list_id").join(
        lists.where("kind = 'category'").select("kind", "entity_id", F.lit(True).alias("defined")), ["kind", "entity_id"], "full"
    )
    joined = bought.join(known, ["kind", "entity_id"], "left")
    creatable = F.col("list_id").isNull() & ((F.col("kind") != "category") | F.col("defined"))
    new_key = F.when(creatable, F.concat_ws(":", F.col("kind"), F.col("entity_id").cast("string")))
    return joined.groupBy("order_id").agg(
        F.array_sort(F.collect_set("list_id")).alias("list_ids"),
        F.array_sort(F.collect_set(new_key)).alias("new_lists"),
    )


def product_list_buyers(product_subs: DataFrame, orders: DataFrame) -> DataFrame:
    """(list_id, entity_id, buyers): distinct buyer addresses per product list."""
    subs = product_subs.join(orders.select("order_id", "email_key"), "order_id")
    return subs.groupBy("list_id", "entity_id").agg(F.countDistinct("email_key").alias("buyers"))


def _memberships(docs: DataFrame, master_list_id: str | None, *extra: str) -> DataFrame:
    """(list_id, email_key, extra...) for every list entry of the documents and, when the
    brand has one, the master list: one pass over the documents."""
    ids = F.col("list_details.list_id")
    if master_list_id is not None:
        ids = F.concat(ids, F.array(F.lit(master_list_id).cast("string")))
    return docs.select("email_key", *extra, F.explode(ids).alias("list_id"))


def list_member_counts(docs: DataFrame, master_list_id: str | None) -> DataFrame:
    """(list_id, members): distinct buyer addresses per list, master list included.

    Pairs are de-duplicated first (a partial aggregation on (list_id, email_key)), so the
    master list, which holds every buyer, is counted without gathering it in one task.
    """
    pairs = _memberships(docs, master_list_id).select("list_id", "email_key").distinct()
    return pairs.groupBy("list_id").agg(F.count(F.lit(1)).alias("members"))


def apply_document_hooks(docs: DataFrame, hooks: list[tuple[int, object]]) -> DataFrame:
    """Run caller-supplied DataFrame transforms over the documents in priority order
    (lowest first; equal priorities keep their given order)."""
    for _, hook in sorted(enumerate(hooks), key=lambda item: (item[1][0], item[0])):
        docs = docs.transform(hook[1])
    return docs


def attach_login_links(docs: DataFrame, links: DataFrame | None) -> DataFrame:
    """Add `express_login_link` to the fields of every list entry of each document.

    `links` is the provider's (email, link) answer for the documents' distinct addresses;
    an address it has no link for gets ''. With no provider, or an empty answer, the
    documents are returned unchanged.
    """
    if links is None or links.isEmpty():
        return docs
    # Written out, so that the join below can be split where one address has many orders.
    per_email = materialize(links.groupBy("email").agg(F.min("link").alias("_link")))
    joined = docs.join(per_email, "email", "left")
    link = F.coalesce(F.col("_link"), F.lit(""))
    entries = F.transform(
        F.col("list_details"),
        lambda e: F.struct(
            e["list_id"].alias("list_id"),
            F.map_concat(
                F.map_filter(e["fields"], lambda k, v: k != "express_login_link"),
                F.create_map(F.lit("express_login_link"), link),
            ).alias("fields"),
        ),
    )
    return joined.withColumn("list_details", entries).drop("_link").select(*docs.columns)


def distinct_emails(docs: DataFrame) -> DataFrame:
    """The documents' distinct stored addresses, the input a login-link provider answers."""
    return docs.select("email").distinct()


def login_link_for(email: Column, account_url: str) -> Column:
    """A stable per-address link under `account_url` (a hash of the address key)."""
    return F.concat(F.lit(account_url), F.lit("?login="), F.sha2(F.lower(F.trim(email)), 256))


def list_growth(docs: DataFrame, master_list_id: str | None) -> DataFrame:
    """(list_id, month, new_members, members): per list and month (`yyyy-MM`, UTC), the buyers whose first
    subscription to it falls in that month, and the list's size at the month's end.

    Each (list, address) pair is reduced to its first date before anything is grouped
    by list, so a list holding every buyer is never gathered in one task; the running
    size is a window over one list's months.
    """
    entries = _memberships(docs, master_list_id, "subscription_date")
    first = entries.groupBy("list_id", "email_key").agg(F.min("subscription_date").alias("first_date"))
    monthly = first.groupBy("list_id", utc_text(F.col("first_date"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("new_members")
    )
    so_far = Window.partitionBy("list_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("list_id", "month", "new_members", F.sum("new_members").over(so_far).alias("members"))


MEMBER_SCHEMA = (
    "list_id string, email_key string, email string, fname string, lname string, order_date timestamp, "
    "fields map<string,string>, orders bigint"
)


def list_members(docs: DataFrame) -> DataFrame:
    """One row per list and address of exported documents (with `main_list_id`), with the
    values of the latest order by (subscription_date, order_id); `orders` counts them all.

    An order's entries count in their order, the main list last. The last entry wins if an
    order names a list twice.
    """
    main = F.struct(F.col("main_list_id").alias("list_id"), F.create_map().cast("map<string,string>").alias("fields"))
    entries = F.filter(F.concat("list_details", F.array(main)), lambda entry: entry["list_id"].isNotNull())
    rows = docs.select("order_id", "email_key", "email", "fname", "lname", "subscription_date", F.posexplode(entries).alias("place", "entry"))
    latest = F.struct("subscription_date", "order_id", "place")
    values = F.struct("email", "fname", "lname", F.col("subscription_date").alias("order_date"), F.col("entry.fields").alias("fields"))
    # One row per order first: it is then counted once, however often it names the list.
    per_order = rows.groupBy(F.col("entry.list_id").alias("list_id"), "email_key", "order_id").agg(
        F.max(latest).alias("latest"), F.max_by(values, latest).alias("values")
    )
    members = per_order.groupBy("list_id", "email_key").agg(F.max_by("values", "latest").alias("values"), F.count("*").alias("orders"))
    return members.select("list_id", "email_key", "values.*", "orders")
