"""Frames that several jobs derive from one store, built lazily and once per job."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.operators import catalog, orders, revoke, subscribe
from audiencekit.session import materialize
from audiencekit.sources import Store, scan_store
from audiencekit.sources import registry as reg

DEFAULT_BRAND = "1"


@dataclass
class ListOptions:
    """Which list kinds are on, and whether login links are added as a field."""

    products: bool = True
    variations: bool = True
    categories: bool = True
    login_links: bool = False

    @property
    def kinds(self) -> tuple[str, ...]:
        """The list kinds that are on."""
        return tuple(k for k, on in (("product", self.products), ("category", self.categories), ("variation", self.variations)) if on)


@dataclass
class StoreContext:
    """One store export, one brand and its list options."""

    store: Store
    brand_id: str = DEFAULT_BRAND
    opts: ListOptions = field(default_factory=ListOptions)

    @classmethod
    def open(
        cls, spark: SparkSession, store_dir: str, brand_id: str = DEFAULT_BRAND, prefix: str = "", opts: ListOptions | None = None
    ) -> "StoreContext":
        return cls(scan_store(spark, store_dir, prefix), brand_id, opts or ListOptions())

    def with_registry(self, registry: DataFrame) -> "StoreContext":
        """The same store, brand and options over another registry snapshot (catalog
        definitions already computed are shared)."""
        other = StoreContext(self.store, self.brand_id, self.opts)
        other.__dict__["registry"] = registry
        for name in ("lists", "shared_lists"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def switched_on(self, entities: DataFrame) -> DataFrame:
        """The rows of `entities` (with a `kind`) whose kind of list is on."""
        return entities.where(F.col("kind").isin(*self.opts.kinds))

    # Catalog
    @cached_property
    def lists(self) -> DataFrame:
        """The catalog's list definitions, for the kinds switched on."""
        o = self.opts
        return catalog.list_catalog(self.store, o.products, o.variations, o.categories, o.login_links)

    def lists_of(self, product_ids: DataFrame) -> DataFrame:
        """The definitions of some products, their variations and all categories, computed once."""
        o = self.opts
        return materialize(catalog.list_catalog(self.store, o.products, o.variations, o.categories, o.login_links, product_ids))

    @cached_property
    def shared_lists(self) -> DataFrame:
        """The catalog's list definitions computed once, for jobs that read them several times."""
        return materialize(self.lists)

    @cached_property
    def categories(self) -> DataFrame:
        return subscribe.direct_categories(self.store)

    # Registry
    @cached_property
    def registry(self) -> DataFrame:
        return reg.import_registry(self.store.saved_lists, self.store)

    @cached_property
    def brand_registry(self) -> DataFrame:
        """Each entity's list for the brand, as a table of its own: a join with it can then be
        split where one entity (a gift card) has a large share of the other side's rows."""
        return materialize(reg.registry_for_brand(self.registry, self.brand_id))

    @cached_property
    def list_ids(self) -> DataFrame:
        """(kind, entity_id, list_id) of the brand, as a table of its own for the same reason.
        Stored field lists are not decoded for it."""
        return materialize(reg.registry_for_brand(self.registry, self.brand_id).select("kind", "entity_id", "list_id"))

    @cached_property
    def main_list_id(self) -> str | None:
        return reg.master_list_id(self.store.master_lists, self.brand_id)

    # Orders
    @cached_property
    def contactable(self) -> DataFrame:
        return orders.contactable_valid_orders(self.store)

    @cached_property
    def lines(self) -> DataFrame:
        """Every line with its ids and bundle flag (only those rows of the line metadata)."""
        return orders.line_ids(self.store)

    @cached_property
    def unchained_lines(self) -> DataFrame:
        return self.lines.filter(~F.col("chained"))

    @cached_property
    def bought_lines(self) -> DataFrame:
        """Unchained lines of contactable valid orders."""
        return self.unchained_lines.join(self.contactable.select("order_id"), "order_id", "left_semi")

    @cached_property
    def attributes(self) -> DataFrame:
        return orders.line_attributes(self.store)

    # Subscriptions (backfill unless stated)
    def product_subs(self, mode: str = subscribe.BACKFILL) -> DataFrame:
        return subscribe.product_subscriptions(self.bought_lines, self.attributes, self.list_ids, mode)

    def variation_subs(self, mode: str = subscribe.BACKFILL) -> DataFrame:
        return subscribe.variation_subscriptions(self.bought_lines, self.list_ids, mode)

    def category_subs(self, mode: str = subscribe.BACKFILL) -> DataFrame:
        return subscribe.category_subscriptions(self.bought_lines, self.categories, self.list_ids, mode)

    def entries(self, mode: str = subscribe.BACKFILL, wanted: DataFrame | None = None) -> DataFrame:
        """List entries of the unchained lines of all orders (or the `wanted` ones), for the
        kinds switched on."""
        lines = orders.line_details(self.store, wanted).filter(~F.col("chained"))
        return subscribe.subscription_entries(lines, self.categories, self.list_ids, mode, self.opts.kinds)

    def documents(self, mode: str = subscribe.BACKFILL, wanted: DataFrame | None = None) -> DataFrame:
        chosen = self.contactable
        if wanted is not None:
            chosen = chosen.join(wanted.select("order_id"), "order_id", "left_semi")
        return subscribe.subscription_documents(chosen, self.entries(mode, wanted))

    @cached_property
    def complete_documents(self) -> DataFrame:
        return subscribe.complete_documents(self.documents(subscribe.BACKFILL), subscribe.BACKFILL)

    @cached_property
    def valid_with_email(self) -> DataFrame:
        return revoke.with_email(orders.all_valid_orders(self.store), self.emails)

    @cached_property
    def revoking_with_email(self) -> DataFrame:
        return revoke.with_email(orders.all_orders_in_status(self.store, orders.REVOKING_STATUSES), self.emails)

    @cached_property
    def emails(self) -> DataFrame:
        return orders.order_emails(self.store)

    @cached_property
    def contents(self) -> DataFrame:
        posts = self.store.posts
        order_posts = posts.filter(posts.post_type == orders.ORDER_TYPE).select(posts.id.alias("order_id"))
        return orders.order_contents(self.lines, order_posts)

    @cached_property
    def revoked_items(self) -> DataFrame:
        return revoke.revoked_items(self.revoking_with_email, self.valid_with_email, self.contents)

    @cached_property
    def revoked_categories(self) -> DataFrame:
        return revoke.revoked_categories(self.revoked_items, self.categories)

    @cached_property
    def order_counts(self) -> DataFrame:
        return revoke.remaining_order_count(self.revoking_with_email, self.valid_with_email)

    @cached_property
    def unsubscriptions(self) -> DataFrame:
        revoked = self.switched_on(self.revoked_items.unionByName(self.revoked_categories))
        return revoke.unsubscriptions(
            self.revoking_with_email, revoked, self.list_ids, self.order_counts, self.main_list_id
        )
