"""Publishes the reports as named views (and the audit fingerprint as a SQL function) so that SQL
and dashboard users can query them with ``spark.sql``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.operators import alerts as alert_ops
from tributo.operators import gaps, reconciliation, tax
from tributo.sources.alert_landing import listed_ids, resolve_alert_details
from tributo.sources.tables import load_tables

VIEW_INPUTS = (
    "category", "item", "purchase_order", "order_item", "payment", "invoice", "invoice_item",
    "tax_calculation", "alert_pages", "alert_responses",
)

# The audit fingerprint as a session SQL function over the snapshot columns.
ROW_HASH_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fn_row_hash_item_audit(
    item_id BIGINT, seller_id BIGINT, category_id BIGINT, price DECIMAL(24,6), status STRING,
    snapshot_date DATE)
RETURNS STRING
RETURN sha2(to_json(named_struct(
    'item_id', item_id, 'seller_id', seller_id, 'category_id', category_id,
    'price', CAST(price AS STRING), 'status', status,
    'snapshot_date', date_format(snapshot_date, 'yyyy-MM-dd')), map('ignoreNullFields', 'false')), 256)
"""


def report_views(tables: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The dashboard reports, keyed by view name."""
    t = tables
    recon = reconciliation.order_reconciliation(t["purchase_order"], t["payment"], t["invoice"])
    lines = tax.taxed_lines(t["invoice"], t["invoice_item"], t["tax_calculation"])
    alerts = alert_ops.normalize_alerts(
        resolve_alert_details(listed_ids(t["alert_pages"]), t["alert_responses"])
    )
    return {
        "vw_order_recon_per_order": recon,
        "vw_discrepancies_trend_month": reconciliation.discrepancy_trend_monthly(recon),
        "vw_discrepancies_by_seller_month": reconciliation.seller_risk_monthly(recon),
        "vw_invoice_coverage_month": reconciliation.invoice_coverage_monthly(t["purchase_order"], t["invoice"]),
        "vw_tax_incidents_by_category": tax.tax_incidents_by_category(lines, t["item"], t["category"]),
        "vw_tax_rate_vs_hist_by_jurisdiction": tax.tax_rate_drift_by_jurisdiction(lines),
        "vw_orphans_integration": gaps.integrity_gaps(t, as_of),
        "vw_alerts_flow_daily": alert_ops.alert_flow_daily(alerts, as_of),
        "vw_alerts_status": alert_ops.alert_status_sla(alerts, as_of),
        "vw_alerts": alerts,
    }


def register_views(spark: SparkSession, tables: dict[str, DataFrame], as_of) -> list[str]:
    """Registers every report as a temporary view and the fingerprint SQL function."""
    names = []
    for name, df in report_views(tables, as_of).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    spark.sql(ROW_HASH_FUNCTION)
    return names


def register_report_views(spark: SparkSession, root: str, as_of: str = "2025-12-31") -> DataFrame:
    """Registers the views, then answers through SQL: one row per view with its row count."""
    names = register_views(spark, load_tables(spark, root, VIEW_INPUTS), as_of)
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("row_count", F.col("row_count").cast("bigint"))
