"""Lists whose buyers overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.session import materialize

RELATED = 10
# Buyers of the most lists, whose pairs of lists are never written out.
BUSIEST = 10


def related_lists(buyers: DataFrame, limit: int = RELATED) -> DataFrame:
    """(entity_id, rank, related_id, shared, similarity): for each list the `limit` others with the most similar buyers.

    `buyers` holds (entity_id, email_key). Similarity is the share of the buyers of either
    list who are on both. Ties go to the greater number shared, then to the smaller id.

    Somebody who bought nearly everything relates all lists to each other. The busiest buyers
    are therefore kept with each list, and only the others' pairs of lists are counted one by
    one. Lists that have nobody but busiest buyers in common come from `_nearest_by_busiest`.
    """
    buyers = materialize(buyers.where("entity_id is not null and email_key is not null").select("entity_id", "email_key").distinct())
    busiest = buyers.groupBy("email_key").agg(F.count("*").alias("lists")).orderBy(F.desc("lists"), "email_key").limit(BUSIEST)
    busiest = materialize(busiest.select("email_key", F.lit(True).alias("busy")))
    marked = materialize(buyers.join(F.broadcast(busiest), "email_key", "left"))
    lists = materialize(marked.groupBy("entity_id").agg(
        F.count("*").alias("size"), F.array_sort(F.collect_set(F.when(F.col("busy"), F.col("email_key")))).alias("busy")
    ))
    buyers = marked.where("busy is null").select("entity_id", "email_key")
    other = buyers.select(F.col("entity_id").alias("related_id"), "email_key")
    pairs = buyers.join(other, "email_key").where("entity_id < related_id").groupBy("entity_id", "related_id").agg(F.count("*").alias("few"))
    others = lists.select(F.col("entity_id").alias("related_id"), F.col("size").alias("other_size"), F.col("busy").alias("other_busy"))
    shared = F.col("few") + F.size(F.array_intersect("busy", "other_busy"))
    pairs = materialize(pairs.join(lists, "entity_id").join(others, "related_id").withColumn("shared", shared))
    found = pairs.select("entity_id", "related_id", "size", "other_size", "shared").union(
        pairs.select("related_id", "entity_id", "other_size", "size", "shared")
    ).union(_nearest_by_busiest(lists, limit))
    # A pair may come from both; the greater number counts all its buyers.
    found = found.groupBy("entity_id", "related_id", "size", "other_size").agg(F.max("shared").alias("shared"))
    found = found.withColumn("similarity", F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared")))
    order = Window.partitionBy("entity_id").orderBy(F.desc("similarity"), F.desc("shared"), "related_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("entity_id", "rank", "related_id", "shared", "similarity")


def _nearest_by_busiest(lists: DataFrame, limit: int) -> DataFrame:
    """(entity_id, related_id, size, other_size, shared): for each list those others that can be among its
    `limit` nearest though only busiest buyers are on both; `shared` counts these buyers alone.

    Among lists that share equally many busiest buyers with a list, the smallest are nearest.
    One that also shares other buyers is nearer still. So of each set of busiest buyers the first few
    lists by (size, id) are enough, one more than `limit` since a list may meet itself."""
    lists = lists.where(F.size("busy") > 0)
    by_size = Window.partitionBy("busy").orderBy("size", "entity_id")
    first = lists.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= limit + 1)
    # From here to the last join rows are bounded by the sets that BUSIEST buyers can form.
    first = materialize(first.select("entity_id", "size", "busy"))
    sets = first.select("busy").distinct().withColumn("buyer", F.explode("busy"))
    near = first.select(F.col("entity_id").alias("related_id"), F.col("size").alias("other_size"), F.explode("busy").alias("buyer"))
    near = sets.join(near, "buyer").groupBy("busy", "related_id", "other_size").agg(F.count("*").alias("shared"))
    by_size = Window.partitionBy("busy", "shared").orderBy("other_size", "related_id")
    near = near.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= limit + 1)
    found = lists.join(F.broadcast(near), "busy").where("entity_id <> related_id")
    return found.select("entity_id", "related_id", "size", "other_size", "shared")
