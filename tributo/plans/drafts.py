"""Writes drafts of missing invoices, each order once, as invoices, invoice lines and tax rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.operators import drafts
from tributo.session import fresh_dir
from tributo.sources.tables import load_table
from tributo.sources.versioned import VersionedTable

DRAFT_DDL = (
    "order_id BIGINT, order_item_id BIGINT, seller_id BIGINT, item_id BIGINT, quantity BIGINT, net_amount DECIMAL(24,6), "
    "tax_rate DECIMAL(24,6), tax_amount DECIMAL(24,6), gross_amount DECIMAL(24,6), run_id STRING"
)


def draft_store(spark: SparkSession, target: str) -> VersionedTable:
    """All drafted lines, in one partition per run."""
    return VersionedTable(spark, f"{target.rstrip('/')}/drafts", DRAFT_DDL, partition_by="run_id")


def draft_missing_invoices(spark: SparkSession, root: str, target: str, run_id: str) -> None:
    """Drafts what no earlier run into ``target`` has drafted; repeating a run changes nothing.

    The drafted lines are committed first and decide which orders are done. From the run's lines follow
    ``invoice``, ``invoice_item`` and ``tax_calculation``, one folder per run, which a repeated run writes anew; a
    draft's invoice id is the order id below zero. ``orders_without_lines`` lists orders that need an invoice but have nothing to put on it.
    """
    t = {n: load_table(spark, root, n) for n in ("purchase_order", "order_item", "payment", "invoice", "invoice_item", "tax_calculation")}
    store = draft_store(spark, target)
    orders = drafts.orders_to_invoice(t["purchase_order"], t["payment"], t["invoice"])
    if not store.has_batch(run_id):
        due = orders.join(store.read().select("order_id").distinct(), "order_id", "left_anti")
        rates = drafts.usual_rates(t["invoice"], t["invoice_item"], t["tax_calculation"])
        store.commit(drafts.missing_invoice_drafts(due, t["order_item"], rates).withColumn("run_id", F.lit(run_id)), run_id, [run_id])
    lines = store.read([run_id]).withColumn("invoice_id", -F.col("order_id"))
    parts = {
        "invoice": lines.groupBy("invoice_id", "order_id", F.col("seller_id").alias("seller_party_id")).agg(F.sum("gross_amount").cast("decimal(18,2)").alias("total_invoiced")),
        "invoice_item": lines.select("invoice_id", F.col("order_item_id").alias("invoice_item_id"), "order_id", "order_item_id", "item_id", "quantity", "net_amount", "gross_amount"),
        "tax_calculation": lines.where(F.col("tax_rate").isNotNull()).select(
            "invoice_id", F.col("order_item_id").alias("invoice_item_id"), F.lit("ICMS").alias("tax_type"), F.col("net_amount").alias("taxable_base"), "tax_rate", "tax_amount"),
        "orders_without_lines": orders.join(t["order_item"].select("order_id").distinct(), "order_id", "left_anti"),
    }
    for name, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}/run_id={run_id}")


def missing_invoice_drafts(spark: SparkSession, root: str, target: str | None = None, run_id: str = "2026-01-10") -> DataFrame:
    """Drafts all missing invoices (into a new folder unless ``target`` is given) and returns their lines."""
    target = target or fresh_dir(spark, "invoice-drafts")
    draft_missing_invoices(spark, root, target, run_id)
    return draft_store(spark, target).read().drop("run_id")


MISSING_INVOICE_DRAFTS_SQL = """
WITH due AS (
    SELECT order_id, seller_id FROM purchase_order
    WHERE order_id IN (SELECT order_id FROM payment WHERE payment_status = 'APPROVED')
      AND order_id NOT IN (SELECT order_id FROM invoice WHERE invoice_status = 'ISSUED')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, created_at DESC, seller_id DESC) = 1
),
rate AS (
    SELECT seller_party_id AS seller_id, tax_rate
    FROM (SELECT DISTINCT * FROM tax_calculation WHERE tax_type = 'ICMS') t
    JOIN (SELECT DISTINCT * FROM invoice_item) l USING (invoice_id, invoice_item_id)
    JOIN (SELECT DISTINCT * FROM invoice WHERE invoice_status = 'ISSUED') h ON h.invoice_id = l.invoice_id AND h.order_id = l.order_id
    GROUP BY seller_party_id, tax_rate
    QUALIFY row_number() OVER (PARTITION BY seller_party_id ORDER BY COUNT(*) DESC, tax_rate) = 1
)
SELECT order_id, order_item_id, seller_id, item_id, quantity, net_amount, tax_rate, ROUND(net_amount * tax_rate, 2) AS tax_amount,
       net_amount + COALESCE(ROUND(net_amount * tax_rate, 2), 0) AS gross_amount
FROM (SELECT *, unit_price * quantity - COALESCE(discount_amount, 0) AS net_amount FROM (SELECT DISTINCT * FROM order_item))
JOIN due USING (order_id) LEFT JOIN rate USING (seller_id)
"""
