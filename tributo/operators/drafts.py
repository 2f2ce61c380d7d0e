"""Drafts of missing invoices: the lines, amounts and expected tax of paid orders without an issued invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributo.functions.columns import exact, money
from tributo.operators.gaps import issued_order_ids, line_value
from tributo.operators.reconciliation import latest_orders
from tributo.operators.tax import taxed_lines


def orders_to_invoice(purchase_order: DataFrame, payment: DataFrame, invoice: DataFrame) -> DataFrame:
    """(order_id, seller_id) of orders with an approved payment and no issued invoice, whatever their status."""
    paid = payment.where(exact("payment_status", "APPROVED")).select("order_id").distinct()
    open_orders = purchase_order.join(paid, "order_id", "left_semi").join(issued_order_ids(invoice), "order_id", "left_anti")
    return latest_orders(open_orders).select("order_id", "seller_id")


def usual_rates(invoice: DataFrame, invoice_item: DataFrame, tax_calculation: DataFrame, tax_type: str = "ICMS") -> DataFrame:
    """(seller_id, tax_rate): the rate on most of a seller's tax rows of one type, the lowest of equally frequent ones."""
    taxes = tax_calculation.where(exact("tax_type", tax_type))
    rows = taxed_lines(invoice, invoice_item, taxes, keep=("seller_party_id",)).groupBy("seller_party_id", "tax_rate").agg(F.count(F.lit(1)).alias("rows"))
    return rows.groupBy(F.col("seller_party_id").alias("seller_id")).agg(F.max_by("tax_rate", F.struct("rows", -F.col("tax_rate"))).alias("tax_rate"))


def missing_invoice_drafts(orders: DataFrame, order_item: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per distinct line of the given orders with its net, tax and gross amount.

    Tax is rounded to cents, half away from zero. Without a usual rate of the seller there is no tax.
    """
    lines = order_item.join(orders.select("order_id"), "order_id", "left_semi").dropDuplicates().join(orders, "order_id")
    priced = lines.join(rates, "seller_id", "left").withColumn("net_amount", money(line_value()))
    tax = F.round(F.col("net_amount") * F.col("tax_rate").cast("decimal(12,6)"), 2)
    return priced.withColumn("tax_amount", money(tax)).select(
        "order_id", "order_item_id", "seller_id", "item_id", "quantity", "net_amount", money("tax_rate").alias("tax_rate"), "tax_amount",
        money(F.col("net_amount") + F.coalesce("tax_amount", F.lit(0))).alias("gross_amount"),
    )
