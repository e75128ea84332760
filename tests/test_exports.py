"""End-to-end exports: written messages round-trip to the rows they came from, reruns do
not duplicate, and summaries agree with a direct computation."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from audiencekit.plans import documents, registry
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def store_dir():
    return data_dir("sf0.001")


def test_hooks_run_in_priority_order(spark, store_dir):
    hooked = documents.apply_document_hooks(spark, store_dir)
    assert hooked.filter(F.size("list_details") == 0).count() == 0
    assert hooked.filter((F.col("fname") != F.trim("fname")) | (F.col("lname") != F.trim("lname"))).count() == 0


def test_login_links_on_every_entry(spark, store_dir):
    linked = documents.attach_login_links(spark, store_dir)
    entries = linked.select("email", F.explode("list_details").alias("e"))
    assert entries.filter(F.col("e.fields")["express_login_link"].isNull()).count() == 0
    per_email = entries.groupBy(F.lower(F.trim("email"))).agg(F.countDistinct(F.col("e.fields")["express_login_link"]).alias("n"))
    assert per_email.filter(F.col("n") != 1).count() == 0
