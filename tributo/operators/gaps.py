"""Integrity gaps: orders, payments, order lines, invoice lines and invoices lacking a counterpart.

All five share one output layout so they can be stacked for review. Every "missing" test is a
``left_anti`` join (a left join plus an ``IS NULL`` test is not rewritten into one by the
optimizer). The counterpart search has no date limit; only the reported row's own date must
lie within the review window ``[as_of - months, as_of]``, both ends included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributo.functions.columns import MONEY, exact, money, one_key_json
from tributo.operators.reconciliation import latest_orders, latest_orders_created

GAP_COLUMNS = (
    "orphan_type",
    "order_id",
    "order_item_id",
    "invoice_id",
    "invoice_item_id",
    "payment_id",
    "seller_id",
    "customer_id",
    "occurred_date",
    "amount_hint",
    "details_json",
)

ORDER_NO_INVOICE = "ORDER_NO_INVOICE"
PAYMENT_NO_INVOICE = "PAYMENT_NO_INVOICE"
ORDER_ITEM_NO_INVOICE_ITEM = "ORDER_ITEM_NO_INVOICE_ITEM"
INVOICE_ITEM_NO_ORDER_ITEM = "INVOICE_ITEM_NO_ORDER_ITEM"
INVOICE_NO_TAX = "INVOICE_NO_TAX"


def _period(as_of, months: int) -> tuple[Column, Column]:
    end = F.lit(as_of).cast("date")
    return F.add_months(end, -months), end


def _window(as_of, months: int) -> Column:
    return F.col("occurred_date").between(*_period(as_of, months))


def _layout(df: DataFrame, orphan_type: str, details: Column, **cols: Column) -> DataFrame:
    exprs = []
    for name in GAP_COLUMNS:
        if name == "orphan_type":
            exprs.append(F.lit(orphan_type).alias(name))
        elif name == "details_json":
            exprs.append(details.alias(name))
        elif name == "amount_hint":
            exprs.append(cols[name].cast(MONEY).alias(name))
        elif name == "occurred_date":
            exprs.append(cols[name].alias(name))
        elif name in cols:
            exprs.append(cols[name].cast("bigint").alias(name))
        else:
            exprs.append(F.lit(None).cast("bigint").alias(name))
    return df.select(*exprs)


def line_value(unit_price="unit_price", quantity="quantity", discount="discount_amount") -> Column:
    """unit_price * quantity - discount, a NULL discount counting as 0."""
    return money(unit_price) * F.col(quantity) - F.coalesce(money(discount), F.lit(0))


def issued_order_ids(invoice: DataFrame) -> DataFrame:
    return invoice.where(exact("invoice_status", "ISSUED")).select("order_id").distinct()


def _orders_of(gaps: DataFrame, purchase_order: DataFrame) -> DataFrame:
    """Seller and customer of the orders that ``gaps`` name, from their latest versions; others aren't ranked."""
    named = purchase_order.join(gaps.select("order_id").distinct(), "order_id", "left_semi")
    return latest_orders(named).select("order_id", "seller_id", "customer_id")


def orders_without_invoice(
    purchase_order: DataFrame, order_item: DataFrame, invoice: DataFrame, as_of, months: int = 12
) -> DataFrame:
    """Orders of any status with no issued invoice; one row per order, with its line value."""
    orders = (
        latest_orders_created(purchase_order, *_period(as_of, months))
        .withColumnRenamed("order_date", "occurred_date")
        .join(issued_order_ids(invoice), "order_id", "left_anti")
    )
    values = (
        order_item.join(orders.select("order_id"), "order_id", "left_semi")
        .dropDuplicates()
        .groupBy("order_id")
        .agg(F.sum(line_value()).alias("amount"))
    )
    out = orders.join(values, "order_id", "left")
    return _layout(
        out,
        ORDER_NO_INVOICE,
        one_key_json("order_status", F.col("order_status")),
        order_id=F.col("order_id"),
        seller_id=F.col("seller_id"),
        customer_id=F.col("customer_id"),
        occurred_date=F.col("occurred_date"),
        amount_hint=F.coalesce("amount", F.lit(0)),
    )


def payments_without_invoice(
    payment: DataFrame, purchase_order: DataFrame, invoice: DataFrame, as_of, months: int = 12
) -> DataFrame:
    """Approved payments of known orders that have no issued invoice."""
    pays = (
        payment.where(exact("payment_status", "APPROVED")).dropDuplicates()
        .withColumn("occurred_date", F.to_date("paid_at"))
        .where(_window(as_of, months))
        .join(issued_order_ids(invoice), "order_id", "left_anti")
    )
    out = pays.join(_orders_of(pays, purchase_order), "order_id")
    return _layout(
        out,
        PAYMENT_NO_INVOICE,
        one_key_json("payment_status", F.col("payment_status")),
        order_id=F.col("order_id"),
        payment_id=F.col("payment_id"),
        seller_id=F.col("seller_id"),
        customer_id=F.col("customer_id"),
        occurred_date=F.col("occurred_date"),
        amount_hint=F.col("paid_amount"),
    )


def order_items_not_invoiced(
    order_item: DataFrame,
    purchase_order: DataFrame,
    invoice_item: DataFrame,
    invoice: DataFrame,
    as_of,
    months: int = 12,
) -> DataFrame:
    """Lines of orders that have an issued invoice, where no issued invoice carries the line.

    Orders with no issued invoice at all are reported whole by ``orders_without_invoice``.
    """
    orders = (
        latest_orders_created(purchase_order, *_period(as_of, months))
        .withColumnRenamed("order_date", "occurred_date")
        .join(issued_order_ids(invoice), "order_id", "left_semi")
        .select("order_id", "seller_id", "customer_id", "occurred_date")
    )
    issued_ids = invoice.where(exact("invoice_status", "ISSUED")).select("invoice_id").distinct()
    carried = (
        invoice_item.join(issued_ids, "invoice_id", "left_semi")
        .select("order_id", "order_item_id")
        .distinct()
    )
    lines = (
        order_item.join(orders, "order_id")
        .join(carried, ["order_id", "order_item_id"], "left_anti")
        .dropDuplicates()
    )
    return _layout(
        lines,
        ORDER_ITEM_NO_INVOICE_ITEM,
        one_key_json("item_id", F.col("item_id")),
        order_id=F.col("order_id"),
        order_item_id=F.col("order_item_id"),
        seller_id=F.col("seller_id"),
        customer_id=F.col("customer_id"),
        occurred_date=F.col("occurred_date"),
        amount_hint=line_value(),
    )


def invoice_items_not_ordered(
    invoice_item: DataFrame,
    invoice: DataFrame,
    purchase_order: DataFrame,
    order_item: DataFrame,
    as_of,
    months: int = 12,
) -> DataFrame:
    """Lines of issued invoices that match no order line on (order_id, order_item_id).

    Dated by the earliest creation among the invoice's issued header rows; seller and customer
    come from the line's order and are NULL when that order is unknown too.
    """
    headers = (
        invoice.where(exact("invoice_status", "ISSUED"))
        .groupBy("invoice_id")
        .agg(F.to_date(F.min("created_at")).alias("occurred_date"))
        .where(_window(as_of, months))
    )
    known_lines = order_item.select("order_id", "order_item_id").distinct()
    lines = (
        invoice_item.join(headers, "invoice_id")
        .join(known_lines, ["order_id", "order_item_id"], "left_anti")
        .dropDuplicates()
    )
    lines = lines.join(_orders_of(lines, purchase_order), "order_id", "left")
    return _layout(
        lines,
        INVOICE_ITEM_NO_ORDER_ITEM,
        one_key_json("item_id", F.col("item_id")),
        order_id=F.col("order_id"),
        order_item_id=F.col("order_item_id"),
        invoice_id=F.col("invoice_id"),
        invoice_item_id=F.col("invoice_item_id"),
        seller_id=F.col("seller_id"),
        customer_id=F.col("customer_id"),
        occurred_date=F.col("occurred_date"),
        amount_hint=F.col("net_amount"),
    )


def invoices_without_tax(
    invoice: DataFrame,
    purchase_order: DataFrame,
    invoice_item: DataFrame,
    tax_calculation: DataFrame,
    as_of,
    months: int = 12,
) -> DataFrame:
    """Issued invoice rows on which no line (same invoice_id and order_id) has a tax row.

    Invoices without lines are included; a partly taxed invoice is not listed.
    """
    taxed = (
        invoice_item.join(
            tax_calculation.select("invoice_id", "invoice_item_id").distinct(),
            ["invoice_id", "invoice_item_id"],
            "left_semi",
        )
        .select("invoice_id", "order_id")
        .distinct()
    )
    headers = (
        invoice.where(exact("invoice_status", "ISSUED")).dropDuplicates()
        .withColumn("occurred_date", F.to_date("created_at"))
        .where(_window(as_of, months))
        .join(taxed, ["invoice_id", "order_id"], "left_anti")
    )
    out = headers.join(_orders_of(headers, purchase_order), "order_id", "left")
    return _layout(
        out,
        INVOICE_NO_TAX,
        one_key_json("issue_date", F.date_format("issue_date", "yyyy-MM-dd")),
        order_id=F.col("order_id"),
        invoice_id=F.col("invoice_id"),
        seller_id=F.col("seller_id"),
        customer_id=F.col("customer_id"),
        occurred_date=F.col("occurred_date"),
        amount_hint=F.col("total_invoiced"),
    )


def integrity_gaps(tables: dict[str, DataFrame], as_of, months: int = 12) -> DataFrame:
    """The five gap kinds stacked without deduplication."""
    t = tables
    parts = [
        orders_without_invoice(t["purchase_order"], t["order_item"], t["invoice"], as_of, months),
        payments_without_invoice(t["payment"], t["purchase_order"], t["invoice"], as_of, months),
        order_items_not_invoiced(
            t["order_item"], t["purchase_order"], t["invoice_item"], t["invoice"], as_of, months
        ),
        invoice_items_not_ordered(
            t["invoice_item"], t["invoice"], t["purchase_order"], t["order_item"], as_of, months
        ),
        invoices_without_tax(
            t["invoice"], t["purchase_order"], t["invoice_item"], t["tax_calculation"], as_of, months
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def integrity_gap_trend_monthly(gaps: DataFrame) -> DataFrame:
    """Per month of occurrence and gap kind: rows, summed amount hints and distinct orders."""
    return gaps.groupBy(F.trunc("occurred_date", "MM").alias("month"), "orphan_type").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.coalesce(F.sum("amount_hint"), F.lit(0)).cast(MONEY).alias("amount"),
        F.count_distinct("order_id").alias("orders"),
    )
