"""Refunds and cancellations → unsubscriptions.

A refunded or cancelled order takes the buyer off the lists of what it held, unless
another valid order of the same address still holds that product or variation. Its
products' categories go regardless (a refund leaves the category even if the buyer owns
another product in it).

One address can place a large share of all orders, so nothing but `other_valid_orders` pairs
orders of the same address: holdings are reduced to distinct (email_key, kind, entity_id) rows and
counts to one row per address before they meet the revoking orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import gmt_text
from audiencekit.functions.frames import text_literal
from audiencekit.session import materialize

# Lists that one address's orders are dealt over before they are paired.
PARTS = 32


def with_email(orders: DataFrame, emails: DataFrame) -> DataFrame:
    """`orders` that have an address, with (email, email_key) attached."""
    return orders.join(emails.select("order_id", "email", "email_key"), "order_id")


def other_valid_orders(revoking: DataFrame, valid: DataFrame) -> DataFrame:
    """(order_id, other_order_id): each revoking order with every other valid order of the
    same address, earlier or later.

    This is inherently one row per pair; the rest of the refund path does not build on it.
    An address's orders are dealt over `PARTS` lists on either side. Pairs of lists are spread
    evenly before they become pairs of orders, so an address with very many orders keeps all
    tasks busy.
    """
    def lists(orders: DataFrame, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).alias("part")
        return orders.groupBy("email_key", part).agg(F.collect_list("order_id").alias(name)).drop("part")

    tasks = int(revoking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = lists(revoking, "orders").join(lists(valid, "others"), "email_key").select("orders", "others").repartition(tasks)
    pairs = pairs.select(F.explode("orders").alias("order_id"), "others").select("order_id", F.explode("others").alias("other_order_id"))
    return pairs.filter(F.col("order_id") != F.col("other_order_id"))


def remaining_order_count(revoking: DataFrame, valid: DataFrame) -> DataFrame:
    """(order_id, user_order_count): the number of valid orders of the buyer's address,
    0 if none. Counted once per address, then joined to the revoking orders."""
    # Written out, so that the join below can be split where one address has many orders.
    per_email = materialize(valid.groupBy("email_key").agg(F.count(F.lit(1)).alias("user_order_count")))
    return revoking.select("order_id", "email_key").join(per_email, "email_key", "left").select(
        "order_id", F.coalesce(F.col("user_order_count"), F.lit(0)).cast("bigint").alias("user_order_count")
    )


def revoked_items(revoking: DataFrame, valid: DataFrame, contents: DataFrame) -> DataFrame:
    """(order_id, kind, entity_id): a revoking order's contents that no valid order of the
    same address holds. Products and variations are judged separately."""
    # Written out, so that the join below can be split where one address returns one item often.
    held = materialize(
        contents.join(valid.select("order_id", "email_key"), "order_id")
        .select("email_key", "kind", "entity_id")
        .distinct()
    )
    taken = contents.join(revoking.select("order_id", "email_key"), "order_id")
    return taken.join(held, ["email_key", "kind", "entity_id"], "left_anti").select("order_id", "kind", "entity_id")


def revoked_categories(revoked: DataFrame, categories: DataFrame) -> DataFrame:
    """(order_id, kind, entity_id): the direct categories of each revoked product."""
    products = revoked.filter(F.col("kind") == "product").select("order_id", F.col("entity_id").alias("product_id"))
    return products.join(categories, "product_id").select(
        "order_id", F.lit("category").alias("kind"), F.col("category_id").alias("entity_id")
    ).distinct()


def unsubscriptions(
    revoking: DataFrame,
    revoked: DataFrame,
    registry: DataFrame,
    counts: DataFrame,
    main_list_id: str | None,
) -> DataFrame:
    """One row per revoking order with at least one revoked item.

    `revoking` carries order_id, email, modified_date; `revoked` (order_id, kind, entity_id)
    rows of products, variations and categories; `registry` one brand's (kind, entity_id,
    list_id); `counts` (order_id, user_order_count); `main_list_id` the brand's master list
    id (or None). list_ids are the registered lists of the revoked items, ascending,
    possibly empty.
    """
    lists = revoked.join(registry.select("kind", "entity_id", "list_id"), ["kind", "entity_id"], "left")
    per_order = lists.groupBy("order_id").agg(F.array_sort(F.collect_set("list_id")).alias("list_ids"))
    out = per_order.join(revoking.select("order_id", "email", "modified_date"), "order_id").join(
        counts, "order_id", "left"
    )
    return out.select(
        "order_id",
        "email",
        gmt_text(F.col("modified_date")).alias("unsubscribe_date"),
        F.coalesce(F.col("user_order_count"), F.lit(0)).cast("bigint").alias("user_order_count"),
        text_literal(main_list_id).alias("main_list_id"),
        "list_ids",
    )
