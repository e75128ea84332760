"""Declared schemas of the store's tables and of the frames the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, TS = T.LongType(), T.StringType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSTS = _struct(
    ("id", L), ("post_parent", L), ("post_title", S), ("post_type", S), ("post_status", S),
    ("post_date", TS), ("post_date_gmt", TS), ("post_modified", TS), ("post_modified_gmt", TS),
)
POSTMETA = _struct(("meta_id", L), ("post_id", L), ("meta_key", S), ("meta_value", S))
TERMS = _struct(("term_id", L), ("name", S), ("slug", S))
TERM_TAXONOMY = _struct(("term_taxonomy_id", L), ("term_id", L), ("taxonomy", S), ("parent", L))
TERM_RELATIONSHIPS = _struct(("object_id", L), ("term_taxonomy_id", L))
ORDER_ITEMS = _struct(("order_item_id", L), ("order_id", L), ("order_item_name", S), ("order_item_type", S))
ORDER_ITEMMETA = _struct(("meta_id", L), ("order_item_id", L), ("meta_key", S), ("meta_value", S))
STATUS_EVENTS = _struct(("event_id", L), ("ts", TS), ("order_id", L), ("old_status", S), ("new_status", S))
ORDER_STARTS = _struct(("order_id", L), ("status", S), ("since", TS))
CATALOG_EVENTS = _struct(("event_id", L), ("ts", TS), ("event_type", S), ("entity_id", L))
SAVED_LISTS = _struct(("id", L), ("list_name", S), ("list_id", S), ("brand_id", S), ("custom_attributes", S))
MASTER_LISTS = _struct(("brand_id", S), ("list_id", S))
SERVICE_REPLIES = _struct(
    ("message_id", S), ("brand_id", S), ("action", S), ("batch_id", L), ("body", S), ("error", S),
)
CHANGE_REPLIES = _struct(("reply_id", L), ("event_id", L), ("attempt", L), ("body", S), ("error", S))
LOGIN_LINKS = _struct(("email", S), ("link", S))

# The seven tables of the shop's database, then the plugin-side tables and feeds.
STORE_TABLES = {
    "posts": POSTS,
    "postmeta": POSTMETA,
    "terms": TERMS,
    "term_taxonomy": TERM_TAXONOMY,
    "term_relationships": TERM_RELATIONSHIPS,
    "order_items": ORDER_ITEMS,
    "order_itemmeta": ORDER_ITEMMETA,
}
SIDE_TABLES = {
    "saved_lists": SAVED_LISTS,
    "master_lists": MASTER_LISTS,
    "service_replies": SERVICE_REPLIES,
    "status_events": STATUS_EVENTS,
    "catalog_events": CATALOG_EVENTS,
    "order_starts": ORDER_STARTS,
    "change_replies": CHANGE_REPLIES,
}

FIELDS = T.ArrayType(S)
FIELD_MAP = T.MapType(S, S)

# A list definition: one row per (kind, entity_id).
LISTS = _struct(("kind", S), ("entity_id", L), ("list_name", S), ("custom_fields", FIELDS))
# The registry: one row per list id.
REGISTRY = _struct(
    ("list_id", S), ("brand_id", S), ("kind", S), ("entity_id", L), ("list_name", S),
    ("custom_fields", FIELDS), ("version", L),
)
LIST_ENTRY = T.StructType([T.StructField("list_id", S, True), T.StructField("fields", FIELD_MAP, True)])
OUTBOX = _struct(("brand_id", S), ("action", S), ("batch_id", L), ("body", S), ("message_id", S))
