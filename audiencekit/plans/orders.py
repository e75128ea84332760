"""Order jobs over a store folder: statuses, contacts, lines and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencekit.operators import orders
from audiencekit.plans.context import StoreContext
from audiencekit.sources import scan_store


def valid_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """New-layout orders that count as bought."""
    return orders.valid_orders(scan_store(spark, store_dir))


def valid_orders_legacy(spark: SparkSession, store_dir: str) -> DataFrame:
    """Old-layout orders that count as bought."""
    return orders.valid_orders_legacy(scan_store(spark, store_dir))


def order_contacts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Billing address and names of each order."""
    return orders.order_contacts(scan_store(spark, store_dir))


def contactable_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Valid orders with an address, contacts attached."""
    return orders.contactable_valid_orders(scan_store(spark, store_dir)).select(
        "order_id", "status", "order_date", "email", "email_key", "fname", "lname"
    )


def order_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every order line with its product and variation ids."""
    return orders.order_lines(scan_store(spark, store_dir))


def exclude_chained_items(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order lines that are not bundle components."""
    store = scan_store(spark, store_dir)
    return orders.exclude_chained_items(orders.order_lines(store), store)


def line_attributes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customer-facing attribute fields of each line."""
    return orders.line_attributes(scan_store(spark, store_dir))


def order_batches(spark: SparkSession, store_dir: str) -> DataFrame:
    """Valid orders cut into pages of 100 by id."""
    return orders.order_batches(orders.all_valid_orders(scan_store(spark, store_dir)))


def order_contents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct products and variations of every order, bundled lines included."""
    return StoreContext.open(spark, store_dir).contents
