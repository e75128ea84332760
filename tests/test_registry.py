"""Registry import, lookup and updates, and parsing of the service's replies."""

from __future__ import annotations

import pytest

from audiencekit import schemas
from audiencekit.sources import registry as reg
from audiencekit.sources import scan_store
from tests import golden


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return scan_store(spark, golden.build(spark, str(tmp_path_factory.mktemp("golden"))))


def saved(spark, rows):
    return spark.createDataFrame(rows, schemas.SAVED_LISTS)


def test_kind_from_name_prefix_then_from_id(spark, store):
    raw = saved(spark, [
        (10, "[Variable Subscription Product] X", "a", "1", None),
        (21, "[Variation] Tee - Red", "b", "1", ""),
        (2, "[Category] Tools - Saws", "c", "1", "fname:Text%s%lname:Text"),
        (20, "Tee", "d", "1", 'a:1:{i:0;s:5:"fname";}'),
        (3, "Drills", "e", "2", "a:1:{i:0;s:5:"),
        (999, "Unknown", "f", "1", None),
    ])
    rows = {r.list_id: (r.kind, r.entity_id, list(r.custom_fields), r.version) for r in reg.import_registry(raw, store).collect()}
    assert rows == {
        "a": ("product", 10, [], 1),
        "b": ("variation", 21, [], 1),
        "c": ("category", 2, ["fname", "lname"], 1),
        "d": ("product", 20, ["fname"], 1),
        "e": ("category", 3, [], 1),
    }


def test_lookup_takes_greatest_list_id_of_the_brand(spark, store):
    raw = saved(spark, [(10, "[Product] A", "x1", "1", None), (10, "[Product] A", "x2", "1", None),
                        (10, "[Product] A", "x9", "2", None)])
    rows = reg.registry_lookup(reg.import_registry(raw, store), "1").collect()
    assert [(r.kind, r.entity_id, r.list_id) for r in rows] == [("product", 10, "x2")]


def replies(spark, rows):
    return spark.createDataFrame(rows, schemas.SERVICE_REPLIES)


def test_upsert_replaces_by_list_id_and_insert_missing_keeps_old(spark, store):
    registry = reg.import_registry(saved(spark, [(10, "[Product] Old", "L10", "1", None)]), store)
    lists = spark.createDataFrame(
        [("product", 10, "[Product] Hand Saw", ["fname"]), ("product", 11, "[Product] Bow Saw", ["fname"])],
        "kind string, entity_id long, list_name string, custom_fields array<string>",
    )
    acks = spark.createDataFrame(
        [("m", 0, "1", "product", 10, "L10"), ("m", 0, "1", "product", 11, "L11"), ("m", 0, "1", "product", 99, "L99")],
        "message_id string, batch_id long, brand_id string, kind string, entity_id long, list_id string",
    )
    up = {r.list_id: (r.list_name, r.version) for r in reg.registry_upsert(registry, lists, acks, "1").collect()}
    assert up == {"L10": ("[Product] Hand Saw", 2), "L11": ("[Product] Bow Saw", 2)}
    ins = {r.list_id: (r.list_name, r.version) for r in reg.registry_insert_missing(registry, lists, acks, "1").collect()}
    assert ins == {"L10": ("[Product] Old", 1), "L11": ("[Product] Bow Saw", 2)}
    upd = {r.list_id: (r.list_name, r.version) for r in reg.registry_update(registry, lists, "1").collect()}
    assert upd == {"L10": ("[Product] Hand Saw", 2)}
