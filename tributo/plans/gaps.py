"""Integrity gap jobs over a warehouse folder, and DuckDB statements of what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributo.operators import gaps
from tributo.plans.reconciliation import ORDER_BALANCE_CTES
from tributo.sources.tables import load_table, load_tables

GAP_TABLES = ("purchase_order", "order_item", "payment", "invoice", "invoice_item", "tax_calculation")
AS_OF = "2025-12-31"


def orders_without_invoice(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = load_tables(spark, root, ("purchase_order", "order_item", "invoice"))
    return gaps.orders_without_invoice(t["purchase_order"], t["order_item"], t["invoice"], as_of)


def payments_without_invoice(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = load_tables(spark, root, ("payment", "purchase_order", "invoice"))
    return gaps.payments_without_invoice(t["payment"], t["purchase_order"], t["invoice"], as_of)


def order_items_not_invoiced(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = load_tables(spark, root, ("order_item", "purchase_order", "invoice_item", "invoice"))
    return gaps.order_items_not_invoiced(
        t["order_item"], t["purchase_order"], t["invoice_item"], t["invoice"], as_of
    )


def invoice_items_not_ordered(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = load_tables(spark, root, ("invoice_item", "invoice", "purchase_order", "order_item"))
    return gaps.invoice_items_not_ordered(
        t["invoice_item"], t["invoice"], t["purchase_order"], t["order_item"], as_of
    )


def invoices_without_tax(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = load_tables(spark, root, ("invoice", "purchase_order", "invoice_item", "tax_calculation"))
    return gaps.invoices_without_tax(
        t["invoice"], t["purchase_order"], t["invoice_item"], t["tax_calculation"], as_of
    )


def integrity_gaps(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return gaps.integrity_gaps(load_tables(spark, root, GAP_TABLES), as_of)


def integrity_gap_trend_monthly(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return gaps.integrity_gap_trend_monthly(integrity_gaps(spark, root, as_of))


_GAP_WINDOW = "BETWEEN DATE '2024-12-31' AND DATE '2025-12-31'"

GAP_CTES = f"""
{ORDER_BALANCE_CTES},
issued AS (SELECT DISTINCT order_id FROM invoice WHERE invoice_status = 'ISSUED'),
order_gaps AS (
    SELECT 'ORDER_NO_INVOICE' AS orphan_type, o.order_id, NULL::BIGINT AS order_item_id,
           NULL::BIGINT AS invoice_id, NULL::BIGINT AS invoice_item_id, NULL::BIGINT AS payment_id,
           o.seller_id, o.customer_id, o.order_date AS occurred_date,
           COALESCE((SELECT SUM(unit_price * quantity - COALESCE(discount_amount, 0))
                     FROM (SELECT DISTINCT * FROM order_item) oi WHERE oi.order_id = o.order_id), 0)
             AS amount_hint,
           json_object('order_status', o.order_status)::VARCHAR AS details_json
    FROM latest_order o
    WHERE o.order_date {_GAP_WINDOW} AND o.order_id NOT IN (SELECT order_id FROM issued)
),
payment_gaps AS (
    SELECT 'PAYMENT_NO_INVOICE' AS orphan_type, p.order_id, NULL::BIGINT AS order_item_id,
           NULL::BIGINT AS invoice_id, NULL::BIGINT AS invoice_item_id, p.payment_id, o.seller_id,
           o.customer_id, CAST(p.paid_at AS DATE) AS occurred_date, p.paid_amount AS amount_hint,
           json_object('payment_status', p.payment_status)::VARCHAR AS details_json
    FROM (SELECT DISTINCT * FROM payment) p JOIN latest_order o USING (order_id)
    WHERE p.payment_status = 'APPROVED' AND CAST(p.paid_at AS DATE) {_GAP_WINDOW}
      AND p.order_id NOT IN (SELECT order_id FROM issued)
),
order_line_gaps AS (
    SELECT 'ORDER_ITEM_NO_INVOICE_ITEM' AS orphan_type, oi.order_id, oi.order_item_id,
           NULL::BIGINT AS invoice_id, NULL::BIGINT AS invoice_item_id, NULL::BIGINT AS payment_id,
           o.seller_id, o.customer_id, o.order_date AS occurred_date,
           oi.unit_price * oi.quantity - COALESCE(oi.discount_amount, 0) AS amount_hint,
           json_object('item_id', oi.item_id)::VARCHAR AS details_json
    FROM (SELECT DISTINCT * FROM order_item) oi JOIN latest_order o USING (order_id)
    WHERE o.order_date {_GAP_WINDOW} AND o.order_id IN (SELECT order_id FROM issued)
      AND NOT EXISTS (
          SELECT 1 FROM invoice_item ii
          WHERE ii.order_id = oi.order_id AND ii.order_item_id = oi.order_item_id
            AND ii.invoice_id IN (SELECT invoice_id FROM invoice WHERE invoice_status = 'ISSUED'))
),
invoice_line_gaps AS (
    SELECT 'INVOICE_ITEM_NO_ORDER_ITEM' AS orphan_type, ii.order_id, ii.order_item_id,
           ii.invoice_id, ii.invoice_item_id, NULL::BIGINT AS payment_id, o.seller_id,
           o.customer_id, h.occurred_date, ii.net_amount AS amount_hint,
           json_object('item_id', ii.item_id)::VARCHAR AS details_json
    FROM (SELECT DISTINCT * FROM invoice_item) ii
    JOIN (SELECT invoice_id, CAST(MIN(created_at) AS DATE) AS occurred_date FROM invoice
          WHERE invoice_status = 'ISSUED' GROUP BY invoice_id) h USING (invoice_id)
    LEFT JOIN latest_order o ON o.order_id = ii.order_id
    WHERE h.occurred_date {_GAP_WINDOW}
      AND NOT EXISTS (SELECT 1 FROM order_item oi
                      WHERE oi.order_id = ii.order_id AND oi.order_item_id = ii.order_item_id)
),
untaxed_invoices AS (
    SELECT 'INVOICE_NO_TAX' AS orphan_type, h.order_id, NULL::BIGINT AS order_item_id,
           h.invoice_id, NULL::BIGINT AS invoice_item_id, NULL::BIGINT AS payment_id, o.seller_id,
           o.customer_id, CAST(h.created_at AS DATE) AS occurred_date,
           h.total_invoiced AS amount_hint,
           json_object('issue_date', strftime(h.issue_date, '%Y-%m-%d'))::VARCHAR AS details_json
    FROM (SELECT DISTINCT * FROM invoice WHERE invoice_status = 'ISSUED') h
    LEFT JOIN latest_order o ON o.order_id = h.order_id
    WHERE CAST(h.created_at AS DATE) {_GAP_WINDOW}
      AND NOT EXISTS (
          SELECT 1 FROM invoice_item ii JOIN tax_calculation t
            ON t.invoice_id = ii.invoice_id AND t.invoice_item_id = ii.invoice_item_id
          WHERE ii.invoice_id = h.invoice_id AND ii.order_id = h.order_id)
),
gaps AS (
    SELECT * FROM order_gaps UNION ALL SELECT * FROM payment_gaps UNION ALL SELECT * FROM order_line_gaps
    UNION ALL SELECT * FROM invoice_line_gaps UNION ALL SELECT * FROM untaxed_invoices
)
"""

ORDERS_WITHOUT_INVOICE_SQL = f"WITH {GAP_CTES} SELECT * FROM order_gaps"
PAYMENTS_WITHOUT_INVOICE_SQL = f"WITH {GAP_CTES} SELECT * FROM payment_gaps"
ORDER_ITEMS_NOT_INVOICED_SQL = f"WITH {GAP_CTES} SELECT * FROM order_line_gaps"
INVOICE_ITEMS_NOT_ORDERED_SQL = f"WITH {GAP_CTES} SELECT * FROM invoice_line_gaps"
INVOICES_WITHOUT_TAX_SQL = f"WITH {GAP_CTES} SELECT * FROM untaxed_invoices"
INTEGRITY_GAPS_SQL = f"WITH {GAP_CTES} SELECT * FROM gaps"
INTEGRITY_GAP_TREND_MONTHLY_SQL = f"""
WITH {GAP_CTES}
SELECT date_trunc('month', occurred_date)::DATE AS month, orphan_type, COUNT(*) AS gaps,
       COALESCE(SUM(amount_hint), 0) AS amount, COUNT(DISTINCT order_id) AS orders
FROM gaps GROUP BY 1, 2
"""
