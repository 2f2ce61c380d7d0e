from __future__ import annotations

import tempfile

import pytest

from tests.conftest import data_dir, duck_for
from tributo.plans import marts, views
from tributo.plans.reconciliation import ORDER_RECONCILIATION_SQL


def test_star_schema_build(spark):
    root = data_dir("sf0.01")
    out = {r.table_name: r for r in marts.star_schema_build(spark, root).collect()}
    assert {n for n in out if n.startswith("f_")} == {
        "f_invoice_item", "f_tax", "f_order", "f_order_item", "f_payment", "f_order_recon"}
    assert {n for n in out if n.startswith("dim_")} == {
        "dim_party", "dim_customer", "dim_seller", "dim_category", "dim_item_scd", "dim_date"}
    con = duck_for(root)
    assert out["f_order"].rows == con.execute("SELECT COUNT(DISTINCT order_id) FROM purchase_order").fetchone()[0]
    assert out["f_order_recon"].rows == out["f_order"].rows
    assert out["dim_category"].rows == 48


def test_views_answer_through_sql(spark):
    root = data_dir("sf0.01")
    counts = {r.view_name: r.row_count for r in views.register_report_views(spark, root).collect()}
    con = duck_for(root)
    assert counts["vw_order_recon_per_order"] == len(con.execute(ORDER_RECONCILIATION_SQL).fetchall())
    assert counts["vw_alerts_flow_daily"] == 91
    got = spark.sql(
        "SELECT fn_row_hash_item_audit(1, 2, NULL, CAST(10.5 AS DECIMAL(24,6)), 'ACTIVE', DATE'2025-03-15') h"
    ).first().h
    import hashlib
    doc = '{"item_id":1,"seller_id":2,"category_id":null,"price":"10.500000","status":"ACTIVE","snapshot_date":"2025-03-15"}'
    assert got == hashlib.sha256(doc.encode()).hexdigest()
