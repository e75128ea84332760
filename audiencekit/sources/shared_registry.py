"""One list registry that all jobs read and change, kept as numbered snapshots.

A snapshot is a table that never changes once it is written. The file `commits/N` names the
table of snapshot N and appears at once, with its content, or not at all; it is never
replaced. Of two jobs that change the same snapshot one is first. The other then applies its
change again, to what the first one left, so neither loses the lists it recorded.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.sources import paths
from audiencekit.sources.registry import REGISTRY_COLUMNS

# What is said to have recorded the lists that a registry starts with.
SAVED = "saved"


class SharedRegistry:
    """The registry under `folder`. It starts with the rows of `first`."""

    def __init__(self, spark: SparkSession, folder: str, first: DataFrame):
        self.spark, self.folder, self.first = spark, folder, first

    def latest(self) -> DataFrame:
        """The registry's rows now."""
        return self.with_jobs().select(*REGISTRY_COLUMNS)

    def with_jobs(self) -> DataFrame:
        """The rows with `job`, which recorded the list first."""
        if not (number := self.number()):
            self._commit(0, self.first.withColumn("job", F.lit(SAVED)))
            number = self.number()
        return self._snapshot(number)

    def number(self) -> int:
        """The number of the latest snapshot, 0 if there is none."""
        return max((int(name) for name in paths.names(self.spark, os.path.join(self.folder, "commits")) if name.isdigit()), default=0)

    def update(self, job: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Record `change(rows)` as the next snapshot, on top of whatever others recorded meanwhile."""
        while True:
            self.with_jobs()  # makes the first snapshot if there is none
            number = self.number()
            before = self._snapshot(number)
            known = before.select("list_id", "job")
            after = change(before.select(*REGISTRY_COLUMNS)).join(known, "list_id", "left")
            if self._commit(number, after.withColumn("job", F.coalesce("job", F.lit(job)))):
                return

    def _snapshot(self, number: int) -> DataFrame:
        table = paths.read_text(self.spark, os.path.join(self.folder, "commits", str(number)))
        return self.spark.read.parquet(os.path.join(self.folder, "snapshots", table))

    def _commit(self, before: int, rows: DataFrame) -> bool:
        """Write `rows` as the snapshot after number `before`; False if another job was first."""
        table = uuid.uuid4().hex
        rows.select(*REGISTRY_COLUMNS, "job").write.parquet(os.path.join(self.folder, "snapshots", table))
        return paths.write_new(self.spark, os.path.join(self.folder, "commits", str(before + 1)), table)
