"""A small hand-made store whose expected outputs were traced by hand.

All names, addresses and ids are made up for the tests. Categories: 1 Tools, 2 Saws and
3 Drills under Tools, 4 Apparel. Products: 10 Hand Saw, 11 Bow Saw (private), 12 Drill
Club (a subscription), 13 Prototype (draft), 20 Tee with variations 21 (red) and 22
(blue). Every list of brand 1 is registered as `L<id>` except variation 22; the master
list is `LM`. Orders 100-108 exercise refunds, bundles, empty addresses and statuses.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from audiencekit import schemas

DATE = dt.datetime(2024, 1, 1)
MODIFIED = dt.datetime(2024, 1, 8)

TERMS = [
    (1, "Tools", "tools", "product_cat", 0),
    (2, "Saws", "saws", "product_cat", 1),
    (3, "Drills", "drills", "product_cat", 1),
    (4, "Apparel", "apparel", "product_cat", 0),
    (5, "Red", "red", "pa_color", 0),
    (6, "Blue", "blue", "pa_color", 0),
    (7, "simple", "simple", "product_type", 0),
    (8, "variable", "variable", "product_type", 0),
    (9, "subscription", "subscription", "product_type", 0),
]

# (id, parent, title, type, status, type term, category)
CATALOG = [
    (10, 0, "Hand Saw", "product", "publish", 7, 2),
    (11, 0, "Bow Saw", "product", "private", 7, 2),
    (12, 0, "Drill Club", "product", "publish", 9, 3),
    (13, 0, "Prototype", "product", "draft", 7, None),
    (20, 0, "Tee", "product", "publish", 8, 4),
    (21, 20, "Tee - Red", "product_variation", "publish", None, None),
    (22, 20, "Tee - Blue", "product_variation", "publish", None, None),
]
COLOR_ATTRIBUTES = 'a:1:{s:8:"pa_color";a:1:{s:4:"name";s:8:"pa_color";}}'

# (order id, status, email, lines as (product, variation, color, chained))
ORDERS = [
    (100, "wc-completed", "a@example.com", [(10, 0, None, False)]),
    (101, "wc-refunded", "a@example.com", [(10, 0, None, False), (11, 0, None, False), (12, 0, None, False)]),
    (102, "wc-processing", "b@example.com", [(20, 21, "red", False), (20, 22, "blue", False)]),
    (103, "wc-completed", "", [(10, 0, None, False)]),
    (104, "wc-completed", "c@example.com", [(12, 0, None, False), (10, 0, None, True)]),
    (105, "wc-cancelled", "c@example.com", [(10, 0, None, False)]),
    (106, "wc-refunded", "d@example.com", [(20, 21, "red", False)]),
    (107, "wc-pending", "a@example.com", [(11, 0, None, False)]),
    (108, "wc-completed", "e@example.com", [(13, 0, None, False)]),
]

REGISTERED = [
    ("product", 10), ("product", 11), ("product", 12), ("product", 20), ("variation", 21),
    ("category", 1), ("category", 2), ("category", 3), ("category", 4),
]
NAMES = {
    ("product", 10): "[Product] Hand Saw",
    ("product", 11): "[Product] Bow Saw",
    ("product", 12): "[Subscription Product] Drill Club",
    ("product", 20): "[Product] Tee",
    ("variation", 21): "[Variation] Tee - Red",
    ("category", 1): "[Category] Tools",
    ("category", 2): "[Category] Tools - Saws",
    ("category", 3): "[Category] Tools - Drills",
    ("category", 4): "[Category] Apparel",
}


def build(spark: SparkSession, folder: str) -> str:
    """Write the golden store's tables as parquet under `folder`; returns `folder`."""
    titles = {pid: title for pid, _, title, *_ in CATALOG}
    posts, postmeta, rels = [], [], []
    meta_id = 1000
    for pid, parent, title, ptype, status, type_term, category in CATALOG:
        posts.append((pid, parent, title, ptype, status, DATE, DATE, MODIFIED, MODIFIED))
        if type_term:
            rels.append((pid, type_term))
        if category:
            rels.append((pid, category))
    postmeta.append((meta_id, 10, "_product_attributes", "a:0:{}"))
    postmeta.append((meta_id + 1, 20, "_product_attributes", COLOR_ATTRIBUTES))
    postmeta.append((meta_id + 2, 21, "attribute_pa_color", "red"))
    postmeta.append((meta_id + 3, 22, "attribute_pa_color", "blue"))
    meta_id += 10
    items, itemmeta = [], []
    item_id, item_meta_id = 1, 1
    for oid, status, email, lines in ORDERS:
        posts.append((oid, 0, f"Order {oid}", "shop_order", status, DATE, DATE, MODIFIED, MODIFIED))
        for key, value in (("_billing_email", email), ("_billing_first_name", "Ann"), ("_billing_last_name", f"B{oid}")):
            postmeta.append((meta_id, oid, key, value))
            meta_id += 1
        for product, variation, color, chained in lines:
            items.append((item_id, oid, titles[product], "line_item"))
            rows = [("_product_id", str(product)), ("_variation_id", str(variation)), ("_qty", "1")]
            if color:
                rows.append(("pa_color", color))
            if chained:
                rows.append(("_chained_product_of", "12"))
            for key, value in rows:
                itemmeta.append((item_meta_id, item_id, key, value))
                item_meta_id += 1
            item_id += 1
    terms = [(tid, name, slug) for tid, name, slug, _, _ in TERMS]
    taxonomy = [(tid, tid, tax, parent) for tid, _, _, tax, parent in TERMS]
    fields = 'a:3:{i:0;s:5:"fname";i:1;s:5:"lname";i:2;s:10:"order_date";}'
    saved = [(eid, NAMES[(kind, eid)], f"L{eid}", "1", fields) for kind, eid in REGISTERED]
    tables = {
        "posts": (posts, schemas.POSTS),
        "postmeta": (postmeta, schemas.POSTMETA),
        "terms": (terms, schemas.TERMS),
        "term_taxonomy": (taxonomy, schemas.TERM_TAXONOMY),
        "term_relationships": (rels, schemas.TERM_RELATIONSHIPS),
        "order_items": (items, schemas.ORDER_ITEMS),
        "order_itemmeta": (itemmeta, schemas.ORDER_ITEMMETA),
        "saved_lists": (saved, schemas.SAVED_LISTS),
        "master_lists": ([("1", "LM")], schemas.MASTER_LISTS),
        "service_replies": ([], schemas.SERVICE_REPLIES),
        "status_events": ([], schemas.STATUS_EVENTS),
        "catalog_events": ([], schemas.CATALOG_EVENTS),
        "order_starts": ([], schemas.ORDER_STARTS),
        "change_replies": ([], schemas.CHANGE_REPLIES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
