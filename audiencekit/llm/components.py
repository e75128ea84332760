"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller ones. Both keep components as they are and shorten
    paths, so long chains end after a number of turns that grows with their logarithm.
    Self-loops give their node a component of its own.
    """
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = materialize(_oriented(edges))
    state = None
    while True:
        both = links.union(links.select("low", "high").toDF("high", "low"))
        links = _handed_on(both.toDF("node", "other"), larger=True)
        links = materialize(_handed_on(links.toDF("node", "other"), larger=False))
        # Two sums tell whether the set of links is still the same.
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    found = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
    return nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _oriented(edges: DataFrame) -> DataFrame:
    pair = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    return pair.where("high > low").distinct()


def _handed_on(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links (high, low) after each node gave its neighbours to the smallest of them and itself."""
    lowest = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    given = pairs.join(lowest, "node")
    if larger:
        given = given.where("other > node").select(F.col("other").alias("high"), "low")
    else:
        given = given.select(F.col("other").alias("high"), "low").union(lowest.select("node", "low"))
    return given.where("high > low").distinct()
