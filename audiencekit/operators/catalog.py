"""Catalog → list definitions.

Every visible product, every visible variation and every category gets one named
mailing list. A list definition is `(kind, entity_id, list_name, custom_fields)` with
kind `product`, `variation` or `category`; a product and a category with the same number
are different lists, so the key is always the pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import BASE_FIELDS, php_array_keys, strip_prefix, type_label
from audiencekit.session import materialize
from audiencekit.sources import Store

VISIBLE_STATUSES = ["publish", "private"]
CATALOG_TYPES = {"product": "product", "product_variation": "variation"}
CATEGORY_TAXONOMY = "product_cat"
ATTRIBUTE_PREFIX = "pa_"
VARIATION_ATTRIBUTE_PREFIX = "attribute_"
PRODUCT_ATTRIBUTES_KEY = "_product_attributes"
# Stored attribute values that mean "no value": empty text and an empty serialized array.
EMPTY_ATTRIBUTE_VALUES = ["", "a:0:{}"]


def _base_fields(login_links: bool = False) -> Column:
    names = BASE_FIELDS + (["express_login_link"] if login_links else [])
    return F.array(*[F.lit(n) for n in names])


def visible_catalog(posts: DataFrame, product_ids: DataFrame | None = None) -> DataFrame:
    """Products and variations that can carry a list: status `publish` or `private`.

    `product_id` is the post's own id for a product and its parent for a variation; a
    variation is kept even if its parent is hidden. With `product_ids` (a one-column
    frame), only posts whose own or parent product is listed are kept.
    """
    kind = F.when(F.col("post_type") == "product", "product").otherwise("variation")
    out = posts.filter(
        F.col("post_type").isin(*CATALOG_TYPES) & F.col("post_status").isin(*VISIBLE_STATUSES)
    ).select(
        F.col("id"),
        kind.alias("kind"),
        F.when(kind == "product", F.col("id")).otherwise(F.col("post_parent")).alias("product_id"),
        F.col("post_title").alias("title"),
        F.col("post_status").alias("status"),
    )
    if product_ids is not None:
        scope = product_ids.select(F.col(product_ids.columns[0]).alias("product_id"))
        out = out.join(scope, "product_id", "left_semi").select("id", "kind", "product_id", "title", "status")
    return out


def product_attribute_keys(store: Store, product_ids: DataFrame | None = None) -> DataFrame:
    """(product_id, value, names): each product's first `_product_attributes` value (lowest
    meta_id) and its top-level keys, a literal leading `pa_` removed; null if it does not parse.
    With `product_ids` (a one-column frame), of those products only."""
    products = store.posts.filter(F.col("post_type") == "product").select(F.col("id").alias("post_id"))
    if product_ids is not None:
        products = products.join(product_ids.toDF("post_id"), "post_id", "left_semi")
    first = (
        store.postmeta.filter(F.col("meta_key") == PRODUCT_ATTRIBUTES_KEY)
        .join(products, "post_id", "left_semi")
        .groupBy("post_id")
        .agg(F.min_by("meta_value", "meta_id").alias("value"))
    )
    keys = php_array_keys(F.col("value"))
    return first.select(
        F.col("post_id").alias("product_id"),
        "value",
        F.transform(keys, lambda k: strip_prefix(k, ATTRIBUTE_PREFIX)).alias("names"),
    )


def product_attribute_names(store: Store) -> DataFrame:
    """One row per top-level attribute key of each product, `pos` counting from 0."""
    return product_attribute_keys(store).select(
        "product_id", F.posexplode("names").alias("pos", "name")
    ).select("product_id", F.col("pos").cast("int").alias("pos"), "name")


def term_dictionary(store: Store) -> DataFrame:
    """Slug → display name for category and attribute (`pa_*`) taxonomies."""
    tax = store.term_taxonomy.filter(
        (F.col("taxonomy") == CATEGORY_TAXONOMY) | F.col("taxonomy").startswith(ATTRIBUTE_PREFIX)
    )
    return tax.join(store.terms, "term_id").select("taxonomy", "slug", "name", "term_taxonomy_id")


def _attribute_term_names(store: Store) -> DataFrame:
    """(taxonomy, slug, name), one row per slug within each `pa_*` taxonomy."""
    return (
        term_dictionary(store)
        .filter(F.col("taxonomy").startswith(ATTRIBUTE_PREFIX))
        .groupBy("taxonomy", "slug")
        .agg(F.min("name").alias("name"))
    )


def used_attribute_terms(store: Store) -> DataFrame:
    """Attribute terms whose slug is the chosen value of some `attribute_pa_<x>` row,
    matched exactly and only within taxonomy `pa_<x>`."""
    prefix = VARIATION_ATTRIBUTE_PREFIX + ATTRIBUTE_PREFIX
    chosen = store.postmeta.filter(F.col("meta_key").startswith(prefix)).select(
        F.substring("meta_key", len(VARIATION_ATTRIBUTE_PREFIX) + 1, 1 << 30).alias("taxonomy"),
        F.col("meta_value").alias("slug"),
    )
    return _attribute_term_names(store).join(chosen, ["taxonomy", "slug"], "left_semi")


def product_type_labels(store: Store) -> DataFrame:
    """Each product's smallest linked `product_type` slug and the label it adds to names."""
    types = (
        store.term_taxonomy.filter(F.col("taxonomy") == "product_type")
        .join(store.terms, "term_id")
        .select("term_taxonomy_id", "slug")
    )
    first = (
        store.term_relationships.join(types, "term_taxonomy_id")
        .groupBy(F.col("object_id").alias("product_id"))
        .agg(F.min("slug").alias("slug"))
    )
    products = store.posts.filter(F.col("post_type") == "product").select(F.col("id").alias("product_id"))
    return products.join(first, "product_id", "left").select(
        "product_id", "slug", type_label(F.col("slug")).alias("label")
    )


def product_categories(store: Store) -> DataFrame:
    """Distinct direct (product_id, category_id) links; ancestors are not added."""
    cats = store.term_taxonomy.filter(F.col("taxonomy") == CATEGORY_TAXONOMY).select("term_taxonomy_id")
    products = store.posts.filter(F.col("post_type") == "product").select(F.col("id").alias("product_id"))
    return (
        store.term_relationships.join(cats, "term_taxonomy_id")
        .select(F.col("object_id").alias("product_id"), F.col("term_taxonomy_id").alias("category_id"))
        .join(products, "product_id", "left_semi")
        .distinct()
    )


def product_lists(store: Store, login_links: bool = False, product_ids: DataFrame | None = None) -> DataFrame:
    """`[<label>Product] <title>` for each visible product; fields are the base fields
    then the product's attribute names."""
    products = visible_catalog(store.posts, product_ids).filter(F.col("kind") == "product")
    out = (
        products.join(product_type_labels(store), "product_id", "left")
        .join(product_attribute_keys(store, product_ids), "product_id", "left")
    )
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    return out.select(
        F.lit("product").alias("kind"),
        F.col("id").alias("entity_id"),
        F.concat(F.lit("["), F.coalesce(F.col("label"), F.lit("")), F.lit("Product] "), F.col("title")).alias(
            "list_name"
        ),
        F.concat(_base_fields(login_links), names).alias("custom_fields"),
    )


def variation_lists(store: Store, login_links: bool = False, product_ids: DataFrame | None = None) -> DataFrame:
    """`[<parent label>Variation] <parent title> - v1, v2` for each visible variation.

    The parent must be a visible product with a `_product_attributes` row, and the
    variation must have at least one `attribute_*` row. Values follow meta_id, skip
    empty ones, and for `attribute_pa_<x>` show the term's name (else the slug).
    """
    visible = visible_catalog(store.posts, product_ids)
    parents = visible.filter(F.col("kind") == "product").select(
        F.col("id").alias("product_id"), F.col("title").alias("parent_title")
    )
    with_attributes = (
        store.postmeta.filter(F.col("meta_key") == PRODUCT_ATTRIBUTES_KEY)
        .select(F.col("post_id").alias("product_id"))
    )
    parents = parents.join(with_attributes, "product_id", "left_semi").join(
        product_type_labels(store).select("product_id", "label"), "product_id", "left"
    )
    variations = visible.filter(F.col("kind") == "variation").select(F.col("id").alias("post_id"), "product_id")

    prefix = VARIATION_ATTRIBUTE_PREFIX + ATTRIBUTE_PREFIX
    rows = (
        store.postmeta.filter(F.col("meta_key").startswith(VARIATION_ATTRIBUTE_PREFIX))
        .join(variations.select("post_id"), "post_id", "left_semi")
        .withColumn(
            "taxonomy",
            F.when(
                F.col("meta_key").startswith(prefix),
                F.substring("meta_key", len(VARIATION_ATTRIBUTE_PREFIX) + 1, 1 << 30),
            ),
        )
    )
    terms = _attribute_term_names(store).withColumnRenamed("slug", "meta_value")
    rows = rows.join(terms, ["taxonomy", "meta_value"], "left")
    keep = F.col("meta_value").isNotNull() & ~F.col("meta_value").isin(*EMPTY_ATTRIBUTE_VALUES)
    values = rows.groupBy("post_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("meta_id"),
                    keep.alias("keep"),
                    F.coalesce(F.col("name"), F.col("meta_value")).alias("value"),
                )
            )
        ).alias("attrs")
    )
    shown = F.transform(F.filter("attrs", lambda a: a["keep"]), lambda a: a["value"])
    return (
        variations.join(values, "post_id").join(parents, "product_id").select(
            F.lit("variation").alias("kind"),
            F.col("post_id").alias("entity_id"),
            F.concat(
                F.lit("["), F.coalesce(F.col("label"), F.lit("")), F.lit("Variation] "),
                F.col("parent_title"), F.lit(" - "), F.array_join(shown, ", "),
            ).alias("list_name"),
            _base_fields(login_links).alias("custom_fields"),
        )
    )


def _category_edges(store: Store) -> DataFrame:
    """(id, parent_id, name) per category: ids are term_taxonomy_ids, and parent_id is
    the category holding the parent term, null for a root (parent 0 or unknown)."""
    cats = (
        store.term_taxonomy.filter(F.col("taxonomy") == CATEGORY_TAXONOMY)
        .join(store.terms.select("term_id", "name"), "term_id", "left")
        .select(F.col("term_taxonomy_id").alias("id"), "term_id", "parent", "name")
    )
    by_term = cats.groupBy(F.col("term_id").alias("parent")).agg(F.min("id").alias("parent_id"))
    return cats.join(by_term, "parent", "left").select("id", "parent_id", "name")


def _walkable_edges(store: Store) -> tuple[DataFrame, int]:
    """The category edges, computed once for a walk that reads them at every step, and a
    bound on the walk's depth (a simple path is no longer than the number of categories)."""
    edges = materialize(_category_edges(store))
    return edges, edges.count() + 2


def category_lists(store: Store, login_links: bool = False) -> DataFrame:
    """`[Category] Root - Child - Leaf` for each category reachable from a root.

    Categories on or below a parent cycle are not reachable from any root and get no
    list. Names are joined exactly as stored.
    """
    edges, bound = _walkable_edges(store)
    spark = edges.sparkSession
    paths = spark.sql(
        f"""
        WITH RECURSIVE walk(id, names) MAX RECURSION LEVEL {bound} AS (
          SELECT id, array(name) FROM {{edges}} WHERE parent_id IS NULL
          UNION ALL
          SELECT e.id, array_append(w.names, e.name)
          FROM walk w JOIN {{edges}} e ON e.parent_id = w.id
        )
        SELECT id, names FROM walk LIMIT ALL
        """,
        edges=edges,
    )
    return paths.select(
        F.lit("category").alias("kind"),
        F.col("id").alias("entity_id"),
        F.concat(F.lit("[Category] "), F.array_join("names", " - ")).alias("list_name"),
        _base_fields(login_links).alias("custom_fields"),
    )


def category_descendants(store: Store, roots: DataFrame | None = None) -> DataFrame:
    """(root_id, category_id, depth): each category with itself (depth 0) and every
    category below it, depth being the shortest number of parent steps. Inside a cycle
    each member reaches the others; the visited path stops the walk."""
    edges, bound = _walkable_edges(store)
    spark = edges.sparkSession
    starts = edges.select("id")
    if roots is not None:
        # Joined from the edges' side, the starts are in their session also when a stream gives the roots.
        starts = starts.join(roots.select(F.col(roots.columns[0]).alias("id")), "id", "left_semi")
    walk = spark.sql(
        f"""
        WITH RECURSIVE walk(root_id, category_id, depth, seen) MAX RECURSION LEVEL {bound} AS (
          SELECT s.id, s.id, 0, array(s.id) FROM {{starts}} s
          UNION ALL
          SELECT w.root_id, e.id, w.depth + 1, array_append(w.seen, e.id)
          FROM walk w JOIN {{edges}} e ON e.parent_id = w.category_id
          WHERE NOT array_contains(w.seen, e.id)
        )
        SELECT root_id, category_id, depth FROM walk LIMIT ALL
        """,
        edges=edges,
        starts=starts,
    )
    return walk.groupBy("root_id", "category_id").agg(F.min("depth").cast("int").alias("depth"))


def list_catalog(
    store: Store,
    products: bool = True,
    variations: bool = True,
    categories: bool = True,
    login_links: bool = False,
    product_ids: DataFrame | None = None,
) -> DataFrame:
    """The list definitions of every kind that is switched on, one row per (kind, entity_id).

    With `product_ids` (a one-column frame), only these products and their variations are
    defined, besides the categories."""
    parts = []
    if variations:
        parts.append(variation_lists(store, login_links, product_ids))
    if products:
        parts.append(product_lists(store, login_links, product_ids))
    if categories:
        parts.append(category_lists(store, login_links))
    if not parts:
        return store.spark.createDataFrame([], "kind string, entity_id bigint, list_name string, custom_fields array<string>")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
