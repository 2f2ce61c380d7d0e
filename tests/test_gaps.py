from __future__ import annotations

import json

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows
from tributo.plans import gaps as plans

CASES = [
    ("orders_without_invoice", plans.orders_without_invoice, plans.ORDERS_WITHOUT_INVOICE_SQL),
    ("payments_without_invoice", plans.payments_without_invoice, plans.PAYMENTS_WITHOUT_INVOICE_SQL),
    ("order_items_not_invoiced", plans.order_items_not_invoiced, plans.ORDER_ITEMS_NOT_INVOICED_SQL),
    ("invoice_items_not_ordered", plans.invoice_items_not_ordered,
     plans.INVOICE_ITEMS_NOT_ORDERED_SQL),
    ("invoices_without_tax", plans.invoices_without_tax, plans.INVOICES_WITHOUT_TAX_SQL),
    ("integrity_gaps", plans.integrity_gaps, plans.INTEGRITY_GAPS_SQL),
    ("integrity_gap_trend_monthly", plans.integrity_gap_trend_monthly,
     plans.INTEGRITY_GAP_TREND_MONTHLY_SQL),
]


def _json_norm(rows):
    return sorted(
        [tuple(json.dumps(json.loads(x), separators=(",", ":")) if isinstance(x, str) and x.startswith("{") else x
               for x in r) for r in rows],
        key=repr,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, job, sql):
    root = data_dir(scale)
    actual = _json_norm(spark_rows(job(spark, root)))
    expected = _json_norm(duck_rows(duck_for(root), sql))
    assert_same_rows(actual, expected)


def test_every_gap_kind_is_found_and_stacked(spark):
    root = data_dir("sf0.01")
    stacked = plans.integrity_gaps(spark, root)
    kinds = {r.orphan_type: r["count"] for r in stacked.groupBy("orphan_type").count().collect()}
    assert set(kinds) == {
        "ORDER_NO_INVOICE", "PAYMENT_NO_INVOICE", "ORDER_ITEM_NO_INVOICE_ITEM",
        "INVOICE_ITEM_NO_ORDER_ITEM", "INVOICE_NO_TAX",
    }
    parts = sum(f(spark, root).count() for f in (
        plans.orders_without_invoice, plans.payments_without_invoice,
        plans.order_items_not_invoiced, plans.invoice_items_not_ordered,
        plans.invoices_without_tax))
    assert stacked.count() == parts
