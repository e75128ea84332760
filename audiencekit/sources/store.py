"""Read the store's tables with declared schemas.

The shop's database is exported table by table (one folder or file per table, named
`<prefix><table>`, e.g. `wp_posts.parquet`). Nothing is inferred: every table is read
with its declared schema, so a missing column is null and an extra one is ignored, and
Catalyst can push filters and column pruning into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit import schemas
from audiencekit.sources import paths


@dataclass
class Store:
    """Lazily read tables of one store export. Each attribute is a DataFrame."""

    spark: SparkSession
    source: str
    prefix: str = ""
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        schema = schemas.STORE_TABLES.get(name) or schemas.SIDE_TABLES[name]
        if self.fmt == "jdbc":
            return self._jdbc_table(name, schema)
        path = self.table_path(name)
        return self.spark.read.schema(schema).options(**self.options).format(self.fmt).load(path)

    def _jdbc_table(self, name: str, schema) -> DataFrame:
        """A table of the shop's database itself: `source` is the JDBC URL and the table
        is `<prefix><name>`. Reads are split into parallel ranges of the table's first
        (id) column when `numPartitions` is given with its bounds; the declared types are
        applied by casting, so the frame is the same as from a file export."""
        reader = self.spark.read.format("jdbc").option("url", self.source).option("dbtable", f"{self.prefix}{name}")
        options = dict(self.options)
        if "numPartitions" in options and "partitionColumn" not in options:
            options["partitionColumn"] = schema.fields[0].name
        raw = reader.options(**options).load()
        columns = {c.lower(): c for c in raw.columns}
        return raw.select(
            *[
                (F.col(columns[f.name.lower()]) if f.name.lower() in columns else F.lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in schema.fields
            ]
        )

    def table_path(self, name: str) -> str:
        """`<source>/<prefix><name>`, or the same with a `.parquet` suffix if that exists."""
        path = self.source.rstrip("/") + f"/{self.prefix}{name}"
        if self.fmt == "parquet" and paths.exists(self.spark, path + ".parquet"):
            return path + ".parquet"
        return path

    @cached_property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @cached_property
    def postmeta(self) -> DataFrame:
        return self.table("postmeta")

    @cached_property
    def terms(self) -> DataFrame:
        return self.table("terms")

    @cached_property
    def term_taxonomy(self) -> DataFrame:
        return self.table("term_taxonomy")

    @cached_property
    def term_relationships(self) -> DataFrame:
        return self.table("term_relationships")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def order_itemmeta(self) -> DataFrame:
        return self.table("order_itemmeta")

    @cached_property
    def saved_lists(self) -> DataFrame:
        return self.table("saved_lists")

    @cached_property
    def master_lists(self) -> DataFrame:
        return self.table("master_lists")

    @cached_property
    def service_replies(self) -> DataFrame:
        return self.table("service_replies")

    @cached_property
    def status_events(self) -> DataFrame:
        return self.table("status_events")

    @cached_property
    def catalog_events(self) -> DataFrame:
        return self.table("catalog_events")

    @cached_property
    def order_starts(self) -> DataFrame:
        return self.table("order_starts")

    @cached_property
    def change_replies(self) -> DataFrame:
        return self.table("change_replies")


def scan_store(spark: SparkSession, source: str, prefix: str = "", fmt: str = "parquet", **options: str) -> Store:
    """Open the store under `source` whose table names carry `prefix`: a folder of table
    exports (parquet by default, any file format Spark reads), or with `fmt="jdbc"` the
    shop's database at the JDBC URL `source` (options such as `user`, `password`,
    `numPartitions`, `lowerBound`, `upperBound` are passed to the reader)."""
    return Store(spark, source, prefix, fmt, dict(options))
