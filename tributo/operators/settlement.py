"""Settlement of orders: which payment settled which invoice, and what stood open at each month end.

Payments settle invoices first in, first out. Payments and invoices of an order are laid end to end, each side on a line of its own that starts at
zero. Wherever one of either side ends, a stretch ends on both: the payment and the invoice that lie
there settled the stretch between them. So no payment is compared with all invoices.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributo.functions.columns import exact, money, money_zero
from tributo.operators.reconciliation import TOLERANCE, latest_orders


def _laid_out(rows: DataFrame, side: str, order: list[str], amount: str) -> DataFrame:
    """Where each payment or invoice of an order ends when they are laid end to end."""
    so_far = Window.partitionBy("order_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("order_id", F.sum(money(amount)).over(so_far).cast("decimal(24,6)").alias("end"), F.col(side))


def payment_invoice_matching(payment: DataFrame, invoice: DataFrame) -> DataFrame:
    """One row per payment and invoice with the amount settled between them.

    What a payment leaves unused has no invoice, what stays unsettled of an invoice has no payment. The
    rows of a payment or an invoice add up to its amount. An order's rows are sorted in one task.
    """
    paid = payment.where(exact("payment_status", "APPROVED") & (F.col("paid_amount") > 0)).dropDuplicates()
    billed = invoice.where(exact("invoice_status", "ISSUED") & (F.col("total_invoiced") > 0)).dropDuplicates()
    ends = _laid_out(paid, "payment_id", ["paid_at", "payment_id", "paid_amount"], "paid_amount").unionByName(
        _laid_out(billed, "invoice_id", ["issue_date", "invoice_id", "total_invoiced"], "total_invoiced"), allowMissingColumns=True
    )
    # Payments all end at different points, and so do invoices: at most one of each ends at a point.
    points = ends.groupBy("order_id", "end").agg(F.max("payment_id").alias("payment_id"), F.max("invoice_id").alias("invoice_id"))
    order = Window.partitionBy("order_id").orderBy("end")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    start = F.coalesce(F.lag("end").over(order), F.lit(0).cast("decimal(24,6)"))
    return points.select(
        "order_id", F.first("payment_id", ignorenulls=True).over(ahead).alias("payment_id"),
        F.first("invoice_id", ignorenulls=True).over(ahead).alias("invoice_id"), (F.col("end") - start).cast("decimal(24,6)").alias("amount"),
    )


def open_balance_aging(purchase_order: DataFrame, payment: DataFrame, invoice: DataFrame, last: str, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Per month end up to ``last``, side and age: orders paid but not invoiced, or invoiced but not paid, and for how much.

    An order's balance only changes in months with a payment or an invoice, so each order gives a few
    spans of month ends with one balance. Spans are counted by their dates and side first and laid out
    over their month ends after that: the work does not grow with how long orders stay open.
    """
    paid = payment.where(exact("payment_status", "APPROVED")).dropDuplicates().select("order_id", F.to_date("paid_at").alias("day"), money("paid_amount").alias("amount"))
    billed = invoice.where(exact("invoice_status", "ISSUED")).dropDuplicates().select("order_id", F.col("issue_date").alias("day"), money(-F.col("total_invoiced")).alias("amount"))
    moves = paid.unionByName(billed).groupBy("order_id", F.last_day("day").alias("month_end")).agg(F.coalesce(F.sum("amount"), money_zero()).alias("amount"))
    order = Window.partitionBy("order_id").orderBy("month_end")
    spans = moves.select(
        "order_id", "month_end", F.sum("amount").over(order).alias("balance"),
        # The last month end before the balance changes again.
        F.least(F.coalesce(F.last_day(F.add_months(F.lead("month_end").over(order), -1)), F.lit(last).cast("date")), F.lit(last).cast("date")).alias("until"),
    ).where(F.abs("balance") > F.lit(tolerance))
    created = latest_orders(purchase_order).select("order_id", F.col("order_date").alias("created"))
    dated = spans.join(created, "order_id").withColumn("since", F.greatest("month_end", F.last_day("created"))).where(F.col("since") <= F.col("until"))
    alike = dated.groupBy("created", "since", "until", F.when(F.col("balance") > 0, "PAID").otherwise("INVOICED").alias("side")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.abs("balance")).alias("amount")
    )
    months = F.sequence(F.trunc("since", "MM"), F.trunc("until", "MM"), F.expr("INTERVAL 1 MONTH"))
    at_ends = alike.withColumn("month_end", F.explode(F.transform(months, F.last_day)))
    age = F.datediff("month_end", "created")
    bucket = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("91+")
    return at_ends.where(F.col("month_end") <= F.lit(last).cast("date")).groupBy("month_end", "side", bucket.alias("age_bucket")).agg(
        F.sum("orders").cast("bigint").alias("open_orders"), money(F.sum("amount")).alias("open_amount")
    )
