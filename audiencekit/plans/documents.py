"""Document extension jobs: caller hooks and login links over backfill documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.operators import subscribe
from audiencekit.plans.context import StoreContext

# Where login links point when the store does not name its account page.
DEFAULT_ACCOUNT_URL = "/my-account/"


def trim_names(docs: DataFrame) -> DataFrame:
    """A document hook: strip spaces around first and last names."""
    return docs.withColumn("fname", F.trim("fname")).withColumn("lname", F.trim("lname"))


def drop_listless(docs: DataFrame) -> DataFrame:
    """A document hook: drop documents without list entries (the built-in completeness step)."""
    return docs.filter(F.size("list_details") > 0)


def apply_document_hooks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Backfill documents rewritten by hooks in priority order: the built-in completeness
    step at priority 10, then a name-trimming hook at 20."""
    docs = StoreContext.open(spark, store_dir).documents()
    return subscribe.apply_document_hooks(docs, [(20, trim_names), (10, drop_listless)])


def login_link_provider(account_url: str = DEFAULT_ACCOUNT_URL):
    """A provider answering (email) rows with (email, link) rows, one stable link per address."""

    def provide(emails: DataFrame) -> DataFrame:
        return emails.select("email", subscribe.login_link_for(F.col("email"), account_url).alias("link"))

    return provide


def attach_login_links(spark: SparkSession, store_dir: str) -> DataFrame:
    """Complete backfill documents with a per-address login link on every list entry."""
    docs = StoreContext.open(spark, store_dir).complete_documents
    links = login_link_provider()(subscribe.distinct_emails(docs))
    return subscribe.attach_login_links(docs, links)
