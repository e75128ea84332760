"""Who should be on each list, set against who is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASTER = "master"
MISSING = "missing"
SURPLUS = "surplus"
MEMBER = ["kind", "entity_id", "email_key"]


def expected_members(orders: DataFrame, bought: DataFrame) -> DataFrame:
    """(kind, entity_id, email_key): each order's buyer for everything it `bought`
    (order_id, kind, entity_id), and for the master list, whose entity is null."""
    buyers = orders.select("order_id", "email_key")
    everyone = buyers.select(F.lit(MASTER).alias("kind"), F.lit(None).cast("bigint").alias("entity_id"), "email_key")
    return bought.join(buyers, "order_id").select(*MEMBER).unionByName(everyone)


def membership_differences(expected: DataFrame, actual: DataFrame, registry: DataFrame, main_list_id: str | None) -> DataFrame:
    """(kind, entity_id, email_key, list_id, problem): members on one side only, `missing` if
    just expected and `surplus` if just actual.

    Both sides are counted in one aggregation by member, which first reduces the rows where
    they lie: a list that holds every buyer is spread over all tasks.
    """
    sides = expected.select(*MEMBER, F.lit(MISSING).alias("problem")).unionByName(
        actual.select(*MEMBER, F.lit(SURPLUS).alias("problem"))
    )
    found = sides.groupBy(*MEMBER).agg(F.min("problem").alias("problem"), F.max("problem").alias("_other"))
    single = found.where(F.col("problem") == F.col("_other"))
    listed = single.join(registry.select("kind", "entity_id", "list_id"), ["kind", "entity_id"], "left")
    list_id = F.when(F.col("kind") == MASTER, F.lit(main_list_id).cast("string")).otherwise(F.col("list_id"))
    return listed.select(*MEMBER, list_id.alias("list_id"), "problem")
