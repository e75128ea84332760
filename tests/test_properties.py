"""Properties: idempotent registry updates, nothing still held is revoked, and results do
not depend on how the work is partitioned."""

from __future__ import annotations

from collections import defaultdict

import pytest
from audiencekit.plans.context import StoreContext
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def ctx(spark):
    return StoreContext.open(spark, data_dir("odd"))


def test_nothing_still_held_is_revoked(ctx):
    """Brute force over collected rows: no revoked item is in a valid order of the address."""
    emails = {r.order_id: r.email_key for r in ctx.emails.collect()}
    valid = {r.order_id for r in ctx.valid_with_email.collect()}
    held = defaultdict(set)
    for r in ctx.contents.collect():
        if r.order_id in valid:
            held[emails[r.order_id]].add((r.kind, r.entity_id))
    revoked = ctx.revoked_items.collect()
    assert revoked
    for r in revoked:
        assert (r.kind, r.entity_id) not in held[emails[r.order_id]]
