"""Each job with reference SQL returns the same rows as that SQL, on small and odd stores."""

from __future__ import annotations

import pytest
from tests.conftest import data_dir, diff, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_line_details_agree_with_separate_steps(spark, folder):
    from pyspark.sql import functions as F

    from audiencekit.operators import orders as ops
    from audiencekit.sources import scan_store

    store = scan_store(spark, data_dir(folder))
    details = ops.line_details(store)
    ids = ["order_item_id", "order_id", "item_name", "product_id", "variation_id"]
    assert spark_rows(details.select(*ids), ids) == spark_rows(ops.order_lines(store), ids)
    unchained = details.filter(~F.col("chained")).select(*ids)
    assert spark_rows(unchained, ids) == spark_rows(ops.exclude_chained_items(ops.order_lines(store), store), ids)
    fields = details.filter(F.col("fields").isNotNull()).select("order_item_id", "fields")
    assert spark_rows(fields, ["order_item_id", "fields"]) == spark_rows(ops.line_attributes(store), ["order_item_id", "fields"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_ids_agree_with_separate_steps(spark, folder):
    from pyspark.sql import functions as F

    from audiencekit.operators import orders as ops
    from audiencekit.sources import scan_store

    store = scan_store(spark, data_dir(folder))
    ids = ["order_item_id", "order_id", "item_name", "product_id", "variation_id"]
    lines = ops.line_ids(store)
    assert spark_rows(lines.select(*ids), ids) == spark_rows(ops.order_lines(store), ids)
    unchained = lines.filter(~F.col("chained")).select(*ids)
    assert spark_rows(unchained, ids) == spark_rows(ops.exclude_chained_items(ops.order_lines(store), store), ids)
