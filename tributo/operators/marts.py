"""The analytical star schema: fact tables at their natural grain and conformed dimensions.

Facts keep one row per business event (order, order line, payment, invoice line, tax row) plus
the per-order reconciliation; dimensions describe parties, customers, sellers, categories
(with their top-level root), item versions and calendar days. Facts carry the dimension keys
as stored, so orphans stay visible instead of disappearing in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributo.functions.columns import MONEY, latest_per_key, money
from tributo.operators.gaps import line_value
from tributo.operators.reconciliation import latest_orders, order_reconciliation
from tributo.operators.tax import category_roots, taxed_lines


def _norm(c: str) -> F.Column:
    return F.upper(F.trim(F.col(c)))


def dim_party(party: DataFrame) -> DataFrame:
    latest = latest_per_key(party, ["party_id"], [F.col("updated_at").desc(), F.col("tax_id").asc()])
    return latest.select(
        "party_id",
        "party_type",
        "tax_id_type",
        "tax_id",
        F.upper(F.regexp_replace("tax_id", r"[^\p{L}\p{Nd}]", "")).alias("tax_id_norm"),
        "country_code",
        "created_at",
        "updated_at",
    )


def _role_dim(ids: DataFrame, parties: DataFrame, key: str) -> DataFrame:
    return (
        ids.where(F.col(key).isNotNull())
        .distinct()
        .join(parties.withColumnRenamed("party_id", key), key, "left")
        .withColumn("has_party", F.col("party_type").isNotNull())
    )


def dim_category(category: DataFrame) -> DataFrame:
    cats = category.dropDuplicates(["category_id"])
    roots = category_roots(cats)
    names = cats.select(F.col("category_id").alias("root_id"), F.col("category_name").alias("root_name"))
    parents = cats.select(F.col("category_id").alias("parent_id"), F.col("category_name").alias("parent_name"))
    return (
        cats.join(roots, "category_id", "left")
        .join(F.broadcast(names), "root_id", "left")
        .join(F.broadcast(parents), "parent_id", "left")
        .select("category_id", "category_name", "parent_id", "parent_name", "root_id", "root_name")
    )


def dim_item_scd(item_scd: DataFrame) -> DataFrame:
    rows = item_scd.dropDuplicates()
    key = F.sha2(F.concat_ws("|", F.col("item_id").cast("string"), F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss.SSSSSS")), 256)
    return rows.select(
        key.alias("item_version_key"),
        "item_id",
        "seller_id",
        "category_id",
        "status",
        money("price").alias("price"),
        "currency",
        "valid_from",
        "valid_to",
        "is_current",
    )


def dim_date(dates: DataFrame) -> DataFrame:
    """One row per day between the earliest and latest date found in ``dates.date``."""
    bounds = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.trunc("date", "MM").alias("month_start"),
        F.dayofweek("date").alias("day_of_week"),
        F.weekofyear("date").alias("week_of_year"),
    )


def star_schema(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Six fact tables and six dimensions, keyed by table name."""
    t = tables
    orders = latest_orders(t["purchase_order"])
    parties = dim_party(t["party"])
    f_order = orders.select(
        "order_id", "customer_id", "seller_id", "order_status",
        _norm("order_status").alias("order_status_norm"), "order_date", "created_at", "updated_at",
    )
    f_order_item = t["order_item"].dropDuplicates().select(
        "order_id", "order_item_id", "item_id", "quantity", money("unit_price").alias("unit_price"),
        money("discount_amount").alias("discount_amount"), line_value().cast(MONEY).alias("line_value"),
        F.to_date("created_at").alias("created_date"),
    )
    f_payment = t["payment"].dropDuplicates().select(
        "payment_id", "order_id", money("paid_amount").alias("paid_amount"), "currency",
        "payment_status", _norm("payment_status").alias("payment_status_norm"), "paid_at",
        F.to_date("paid_at").alias("paid_date"),
    )
    headers = t["invoice"].dropDuplicates().select(
        "invoice_id", "order_id", "issue_date", "invoice_status", "buyer_party_id", "seller_party_id"
    )
    f_invoice_item = (
        t["invoice_item"].dropDuplicates()
        .join(headers, ["invoice_id", "order_id"], "left")
        .select(
            "invoice_id", "invoice_item_id", "order_id", "order_item_id", "item_id", "quantity",
            money("net_amount").alias("net_amount"), money("gross_amount").alias("gross_amount"),
            "issue_date", "invoice_status", "buyer_party_id", "seller_party_id",
        )
    )
    f_tax = taxed_lines(t["invoice"], t["invoice_item"], t["tax_calculation"])
    f_order_recon = order_reconciliation(t["purchase_order"], t["payment"], t["invoice"])
    customer_ids = t["purchase_order"].select(F.col("customer_id")).unionByName(
        t["invoice"].select(F.col("buyer_party_id").alias("customer_id"))
    )
    seller_ids = (
        t["purchase_order"].select("seller_id")
        .unionByName(t["item_scd"].select("seller_id"))
        .unionByName(t["invoice"].select(F.col("seller_party_id").alias("seller_id")))
    )
    dates = (
        f_order.select(F.col("order_date").alias("date"))
        .unionByName(f_payment.select(F.col("paid_date").alias("date")))
        .unionByName(t["invoice"].select(F.col("issue_date").alias("date")))
    )
    return {
        "f_order": f_order,
        "f_order_item": f_order_item,
        "f_payment": f_payment,
        "f_invoice_item": f_invoice_item,
        "f_tax": f_tax,
        "f_order_recon": f_order_recon,
        "dim_party": parties,
        "dim_customer": _role_dim(customer_ids, parties, "customer_id"),
        "dim_seller": _role_dim(seller_ids, parties, "seller_id"),
        "dim_category": dim_category(t["category"]),
        "dim_item_scd": dim_item_scd(t["item_scd"]),
        "dim_date": dim_date(dates),
    }


# Partition column of each fact table in the written schema.
FACT_PARTITIONS = {
    "f_order": "order_date",
    "f_order_item": "created_date",
    "f_payment": "paid_date",
    "f_invoice_item": "issue_date",
    "f_tax": "issue_date",
    "f_order_recon": "order_date",
}
