"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import functions as F


def text_literal(value: str | None):
    """A string column holding `value` for every row (null when None)."""
    return F.lit(value).cast("string")
