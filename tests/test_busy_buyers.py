"""Buyers with very many orders or lists."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from audiencekit.operators import related, revoke


def test_pairs_of_a_busy_address_are_spread_over_tasks(spark):
    orders = spark.range(600).select(F.col("id").alias("order_id"), F.lit("desk@example.com").alias("email_key"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = revoke.other_valid_orders(orders.where("order_id < 200"), orders)
        shares = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == pairs.distinct().count() == 200 * 599
        assert max(shares) < 200 * 599 / 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_related_lists_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    # Three buyers of nearly everything, some of much, and many of a few lists.
    chance = [0.95, 0.9, 0.6, *[0.3] * 12, *[0.04] * 60]
    rows = [(entity, f"b{i}") for i, share in enumerate(chance) for entity in range(80) if draw.random() < share]
    buyers = {}
    for entity, email in rows:
        buyers.setdefault(entity, set()).add(email)
    expected = set()
    for a, own in buyers.items():
        near = sorted((-len(own & other) / len(own | other), -len(own & other), b) for b, other in buyers.items() if b != a and own & other)
        expected |= {(a, rank, b, -shared, -similarity) for rank, (similarity, shared, b) in enumerate(near[:10], 1)}
    found = related.related_lists(spark.createDataFrame(rows, "entity_id long, email_key string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_a_buyer_of_everything_adds_few_candidates_for_each_list(spark):
    lists = spark.range(500).select(F.col("id").alias("entity_id"), (F.col("id") % 7 + 1).alias("size"), F.array(F.lit("desk@example.com")).alias("busy"))
    assert related._nearest_by_busiest(lists, 10).count() <= 500 * 11
