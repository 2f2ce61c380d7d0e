from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows
from tributo.plans import drafts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale):
    want = duck_rows(duck_for(data_dir(scale)), drafts.MISSING_INVOICE_DRAFTS_SQL)
    assert_same_rows(spark_rows(drafts.missing_invoice_drafts(spark, data_dir(scale))), want)
    assert want


def test_no_order_is_drafted_twice(spark, tmp_path):
    root, target = data_dir("sf0.01"), str(tmp_path)
    first = spark_rows(drafts.missing_invoice_drafts(spark, root, target, "monday"))
    for run in ("monday", "tuesday"):
        assert spark_rows(drafts.missing_invoice_drafts(spark, root, target, run)) == first
    read = {n: spark.read.parquet(f"{target}/{n}") for n in ("invoice", "invoice_item", "tax_calculation", "orders_without_lines")}
    assert read["invoice_item"].count() == len(first) and read["tax_calculation"].where("run_id = 'monday'").count() <= len(first)
    assert read["invoice"].count() == read["invoice"].select("order_id").distinct().count() > 0
    assert read["orders_without_lines"].join(read["invoice"], "order_id").isEmpty()
