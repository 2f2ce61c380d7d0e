"""Payment versus invoice reconciliation per order, and the reports built on it.

"Paid" is the sum of ``paid_amount`` over distinct payment rows whose status is exactly
``APPROVED``; "invoiced" is the sum of ``total_invoiced`` over distinct invoice rows whose
status is exactly ``ISSUED``. Both sides are aggregated per order *before* they meet the
order, so the joins are one-to-one and never multiply amounts. Repeated rows are removed with
map-side partial deduplication (copies collapse before any shuffle), and the per-order sums
are partial aggregates too, so a hot order or a pile of copies never lands whole in one task;
the joins on ``order_id`` run on exchanges that adaptive execution can split when skewed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributo.functions.columns import (
    exact,
    latest_per_key,
    money,
    money_zero,
    month_start,
    ratio,
    rows_with_keys,
)

TOLERANCE = Decimal("0.01")

# Risk bucket labels of the seller report: high, medium and low.
RISK_HIGH, RISK_MEDIUM, RISK_LOW = "Alta", "Média", "Baixa"
RISK_RANK = {RISK_LOW: 0, RISK_MEDIUM: 1, RISK_HIGH: 2}


def latest_orders(purchase_order: DataFrame) -> DataFrame:
    """One row per order_id: the version with the latest updated_at.

    Ties go to the latest created_at, then the largest seller_id. Adds ``order_date``, the UTC
    date of creation.
    """
    latest = latest_per_key(
        purchase_order,
        ["order_id"],
        [
            F.col("updated_at").desc(),
            F.col("created_at").desc(),
            F.col("seller_id").desc_nulls_last(),
            F.col("order_status").desc_nulls_last(),
            F.col("customer_id").desc_nulls_last(),
        ],
    )
    return latest.withColumn("order_date", F.to_date("created_at"))


def latest_orders_created(purchase_order: DataFrame, first: Column, last: Column) -> DataFrame:
    """Latest versions with an ``order_date`` from ``first`` to ``last``, both included.

    Only orders with some version of that period are ranked.
    """
    ids = purchase_order.where(F.to_date("created_at").between(first, last)).select("order_id").distinct()
    found = latest_orders(rows_with_keys(purchase_order, ids, ["order_id"]))
    return found.where(F.col("order_date").between(first, last))


def payments_by_status(payment: DataFrame, statuses: dict[str, str]) -> DataFrame:
    """Per order, one summed column per status (``{status: column}``) over distinct rows."""
    rows = payment.where(F.col("payment_status").isin(list(statuses))).dropDuplicates()
    return rows.groupBy("order_id").agg(
        *[
            F.sum(F.when(exact("payment_status", s), money("paid_amount"))).alias(c)
            for s, c in statuses.items()
        ],
        *[
            F.max(F.when(exact("payment_status", s), F.lit(True))).alias(f"has_{c}")
            for s, c in statuses.items()
        ],
    )


def invoiced_by_order(invoice: DataFrame) -> DataFrame:
    """Sum of total_invoiced over distinct invoice rows with status exactly ISSUED, per order."""
    rows = invoice.where(exact("invoice_status", "ISSUED")).dropDuplicates()
    return rows.groupBy("order_id").agg(
        F.sum(money("total_invoiced")).alias("total_invoiced"),
        F.lit(True).alias("has_issued_invoice"),
    )


def _balance(orders: DataFrame, payment: DataFrame, invoice: DataFrame) -> DataFrame:
    """Latest orders with approved and issued totals, missing sides as 0."""
    paid = payments_by_status(payment, {"APPROVED": "total_paid"})
    invoiced = invoiced_by_order(invoice)
    return (
        orders.join(paid, "order_id", "left")
        .join(invoiced, "order_id", "left")
        .withColumn("has_approved_payment", F.coalesce("has_total_paid", F.lit(False)))
        .withColumn("has_issued_invoice", F.coalesce("has_issued_invoice", F.lit(False)))
        .withColumn("total_paid", F.coalesce("total_paid", money_zero()).cast("decimal(24,6)"))
        .withColumn("total_invoiced", F.coalesce("total_invoiced", money_zero()).cast("decimal(24,6)"))
        .withColumn("diff", (F.col("total_paid") - F.col("total_invoiced")).cast("decimal(24,6)"))
        .withColumn("abs_diff", F.abs("diff").cast("decimal(24,6)"))
    )


def order_balances(
    purchase_order: DataFrame,
    payment: DataFrame,
    invoice: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Reconciliation with helper flags kept (for reports that need them)."""
    out = _balance(latest_orders(purchase_order), payment, invoice)
    return out.withColumn(
        "is_discrepant", F.when(F.col("abs_diff") > F.lit(tolerance), 1).otherwise(0)
    )


def order_reconciliation(
    purchase_order: DataFrame,
    payment: DataFrame,
    invoice: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """One row per order: paid, invoiced, their difference and a discrepancy flag.

    ``is_discrepant`` is 1 when the absolute difference is strictly above ``tolerance``.
    Payments and invoices of orders that are not in ``purchase_order`` are ignored.
    """
    return order_balances(purchase_order, payment, invoice, tolerance).select(
        "order_id",
        "order_date",
        "seller_id",
        "customer_id",
        "total_paid",
        "total_invoiced",
        "diff",
        "abs_diff",
        "is_discrepant",
    )


def quarter_window(as_of, months: int = 3) -> tuple[Column, Column]:
    """[first day of as_of's month minus ``months`` months, first day of as_of's month)."""
    end = F.trunc(F.lit(as_of).cast("date"), "MM")
    return F.add_months(end, -months), end


def top_discrepancies(
    purchase_order: DataFrame,
    payment: DataFrame,
    invoice: DataFrame,
    as_of,
    months: int = 3,
    k: int = 10,
) -> DataFrame:
    """The ``k`` orders of the last ``months`` whole months with the largest abs_diff.

    Payments and invoices count whatever their own date. Only the window's orders are
    aggregated: payments and invoices are semi-joined to them first. Ties go to the smaller
    order_id.
    """
    start, end = quarter_window(as_of, months)
    orders = latest_orders_created(purchase_order, start, F.date_sub(end, 1))
    ids = orders.select("order_id")
    pay = payment.join(ids, "order_id", "left_semi")
    inv = invoice.join(ids, "order_id", "left_semi")
    return (
        _balance(orders, pay, inv)
        .orderBy(F.col("abs_diff").desc(), F.col("order_id").asc())
        .limit(k)
        .select("order_id", "total_paid", "total_invoiced", "diff", "abs_diff")
    )


def discrepancy_trend_monthly(recon: DataFrame) -> DataFrame:
    """Per order month: orders, discrepant orders, their share, summed abs_diff of all orders."""
    return (
        recon.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("is_discrepant").cast("bigint").alias("discrepant_orders"),
            F.sum("abs_diff").cast("decimal(24,6)").alias("sum_abs_diff"),
        )
        .withColumn("discrepant_rate", ratio("discrepant_orders", "orders"))
        .select("month", "orders", "discrepant_orders", "discrepant_rate", "sum_abs_diff")
    )


def risk_bucket(rate: Column, high: float = 0.20, medium: float = 0.10) -> Column:
    return (
        F.when(rate >= F.lit(high), RISK_HIGH)
        .when(rate >= F.lit(medium), RISK_MEDIUM)
        .otherwise(RISK_LOW)
    )


def seller_risk_monthly(recon: DataFrame, high: float = 0.20, medium: float = 0.10) -> DataFrame:
    """Per order month and seller: counts, rate, mean abs_diff per order and a risk bucket.

    The dominant seller is only a skewed *group*; the partial aggregation before the shuffle
    collapses it to one row per map partition.
    """
    return (
        recon.groupBy(month_start("order_date").alias("month"), "seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("is_discrepant").cast("bigint").alias("discrepant_orders"),
            F.sum("abs_diff").cast("decimal(24,6)").alias("sum_abs_diff"),
        )
        .withColumn("discrepant_rate", ratio("discrepant_orders", "orders"))
        .withColumn("avg_abs_diff_per_order", ratio("sum_abs_diff", "orders"))
        .withColumn("risk_bucket", risk_bucket(F.col("discrepant_rate"), high, medium))
        .select(
            "month",
            "seller_id",
            "orders",
            "discrepant_orders",
            "sum_abs_diff",
            "discrepant_rate",
            "avg_abs_diff_per_order",
            "risk_bucket",
        )
    )


def invoice_coverage_monthly(purchase_order: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per order month: orders, orders with an issued invoice of any date, and the ratio."""
    orders = latest_orders(purchase_order).select("order_id", "order_date")
    issued = (
        invoice.where(exact("invoice_status", "ISSUED"))
        .select("order_id")
        .distinct()
        .withColumn("invoiced", F.lit(1))
    )
    return (
        orders.join(issued, "order_id", "left")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("invoiced").alias("invoiced_orders"),
        )
        .withColumn("invoice_coverage_rate", ratio("invoiced_orders", "orders"))
    )


def reconciliation_with_reversals(
    purchase_order: DataFrame,
    payment: DataFrame,
    invoice: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Reconciliation with refunded and charged-back totals subtracted from what was paid.

    One pass over the payments computes the three status totals with conditional sums.
    """
    orders = latest_orders(purchase_order)
    pays = payments_by_status(
        payment,
        {
            "APPROVED": "total_paid",
            "REFUNDED": "total_refunded",
            "CHARGEBACK": "total_chargeback",
        },
    )
    inv = invoiced_by_order(invoice)
    out = orders.join(pays, "order_id", "left").join(inv, "order_id", "left")
    for c in ("total_paid", "total_refunded", "total_chargeback", "total_invoiced"):
        out = out.withColumn(c, F.coalesce(c, money_zero()).cast("decimal(24,6)"))
    out = (
        out.withColumn(
            "net_paid",
            (F.col("total_paid") - F.col("total_refunded") - F.col("total_chargeback")).cast(
                "decimal(24,6)"
            ),
        )
        .withColumn("diff", (F.col("total_paid") - F.col("total_invoiced")).cast("decimal(24,6)"))
        .withColumn(
            "net_diff", (F.col("net_paid") - F.col("total_invoiced")).cast("decimal(24,6)")
        )
        .withColumn(
            "is_discrepant", F.when(F.abs("net_diff") > F.lit(tolerance), 1).otherwise(0)
        )
    )
    return out.select(
        "order_id",
        "total_paid",
        "total_refunded",
        "total_chargeback",
        "net_paid",
        "total_invoiced",
        "diff",
        "net_diff",
        "is_discrepant",
    )


def seller_compliance_scorecard(balances: DataFrame) -> DataFrame:
    """Per seller over all time: orders, discrepant, uninvoiced and unpaid orders, summed abs_diff."""
    return (
        balances.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("is_discrepant").cast("bigint").alias("discrepant_orders"),
            F.count_if(~F.col("has_issued_invoice")).alias("uninvoiced_orders"),
            F.count_if(~F.col("has_approved_payment")).alias("unpaid_orders"),
            F.sum("abs_diff").cast("decimal(24,6)").alias("sum_abs_diff"),
        )
        .withColumn("discrepant_rate", ratio("discrepant_orders", "orders"))
    )


def monthly_compliance_close(balances: DataFrame) -> DataFrame:
    """Month-end figures per order month, in one aggregation over the per-order balances."""
    return balances.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_paid").cast("decimal(24,6)").alias("approved_paid"),
        F.sum("total_invoiced").cast("decimal(24,6)").alias("issued_invoiced"),
        F.sum("is_discrepant").cast("bigint").alias("discrepant_orders"),
        F.count_if("has_issued_invoice").alias("invoiced_orders"),
        F.count_if(~F.col("has_approved_payment")).alias("unpaid_orders"),
    )


def seller_risk_escalations(risk: DataFrame) -> DataFrame:
    """Seller-months whose risk bucket rose against the seller's previous month with orders.

    ``risk`` is the seller_risk_monthly frame. The window is partitioned by seller and holds
    one row per month, so even the dominant seller's partition stays small.
    """
    rank = F.create_map(*[x for k, v in RISK_RANK.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("seller_id").orderBy("month")
    return (
        risk.withColumn("previous_month", F.lag("month").over(w))
        .withColumn("previous_bucket", F.lag("risk_bucket").over(w))
        .where(F.col("previous_month").isNotNull())
        .where(rank[F.col("risk_bucket")] > rank[F.col("previous_bucket")])
        .select(
            "seller_id",
            "month",
            "previous_month",
            "previous_bucket",
            "risk_bucket",
            "discrepant_rate",
        )
    )
