"""Store-level jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit import schemas
from audiencekit.sources import store as store_source


def scan_store(spark: SparkSession, store_dir: str, prefix: str = "") -> DataFrame:
    """(table, rows, columns): each of the shop's tables under `prefix`, read with its
    declared schema, with its row count."""
    opened = store_source.scan_store(spark, store_dir, prefix)
    parts = [
        opened.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(schema.fields)).alias("columns")
        )
        for name, schema in schemas.STORE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)
