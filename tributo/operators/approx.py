"""Counting reports for very large histories: frequent items and distinct counts.

Everything is counted exactly with map-side partial aggregation: the dominant item, or a month's
repeated customers, collapse to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributo.functions.columns import exact, month_start, ratio
from tributo.operators.reconciliation import latest_orders


def heavy_hitter_items(order_item: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Items on at least ``threshold`` of all stored order lines, with their line counts."""
    counts = order_item.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = order_item.agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("est_lines") >= F.col("n") * F.lit(threshold))
        .select("item_id", F.col("est_lines").cast("bigint"))
    )


def approx_distinct_buyers_monthly(purchase_order: DataFrame) -> DataFrame:
    """Distinct non-NULL customers per month of each stored order row.

    Customers are first made distinct per month in every map task, so an exact count costs a
    shuffle of no more than the distinct pairs.
    """
    return purchase_order.groupBy(month_start("created_at").alias("month")).agg(
        F.count_distinct("customer_id").alias("buyers")
    )


def approx_invoice_coverage_monthly(purchase_order: DataFrame, invoice: DataFrame) -> DataFrame:
    """Orders and invoiced orders per order month, and their ratio.

    After the latest version of each order is chosen and its invoices are made distinct, a row is
    an order, so plain counts are exact.
    """
    orders = latest_orders(purchase_order).select("order_id", "order_date")
    issued = (
        invoice.where(exact("invoice_status", "ISSUED"))
        .select("order_id")
        .distinct()
        .withColumn("invoiced", F.lit(True))
    )
    return (
        orders.join(issued, "order_id", "left")
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count("invoiced").alias("invoiced_orders"))
        .withColumn("invoice_coverage_rate", ratio("invoiced_orders", "orders"))
    )
