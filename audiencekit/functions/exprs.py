"""JVM-side column expressions (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Custom fields every list carries, in this order: buyer first name, last name, order date.
BASE_FIELDS = ["fname", "lname", "order_date"]

# Product-type slugs that add no label to a list name.
UNLABELLED_TYPES = ["simple", "variable"]


def email_key(email: Column) -> Column:
    """Matching key of an address: trimmed and lower-cased; '' becomes null."""
    key = F.lower(F.trim(email))
    return F.when(key != "", key)


def post_id_value(value: Column) -> Column:
    """A post id stored as text: an integer, with 0, '' and non-numbers meaning none."""
    as_long = value.try_cast("bigint")
    return F.when(as_long != 0, as_long)


def is_empty(value: Column) -> Column:
    """True for null, '' and '0', the values a shop treats as empty."""
    return value.isNull() | value.isin("", "0")


def strip_prefix(value: Column, prefix: str) -> Column:
    """`value` without a literal leading `prefix` (only at the start)."""
    return F.when(value.startswith(prefix), F.substring(value, len(prefix) + 1, 1 << 30)).otherwise(value)


def ucwords(value: Column) -> Column:
    """Upper-case the first letter of each space-separated word, leaving the rest as is."""
    words = F.split(value, " ", -1)
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))), " "
    )


def type_label(slug: Column) -> Column:
    """Label a product type adds to list names: '' for none, simple or variable; else
    the slug with hyphens as spaces, words capitalised, plus one trailing space."""
    return (
        F.when(slug.isNull() | slug.isin(*UNLABELLED_TYPES), F.lit(""))
        .otherwise(F.concat(ucwords(F.translate(slug, "-", " ")), F.lit(" ")))
    )


def utc_text(ts: Column, pattern: str) -> Column:
    """A timestamp's UTC wall-clock time as text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def gmt_text(ts: Column) -> Column:
    """A timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    return utc_text(ts, "yyyy-MM-dd HH:mm:ss")
