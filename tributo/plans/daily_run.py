"""One business date's compliance run: load, gate, then every report written to one folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.operators import gaps, quality, reconciliation, tax
from tributo.plans.alerts import extract_alerts
from tributo.plans.history import rebuild_daily_snapshot
from tributo.plans.quality import run_quality_gate
from tributo.session import fresh_dir
from tributo.sources import alert_csv
from tributo.sources.schemas import MODEL_TABLES
from tributo.sources.tables import load_tables
from tributo.sources.writer import read_audit

log = logging.getLogger(__name__)

# What the tax reports of the run need of a taxed line.
TAX_REPORT_COLUMNS = ("item_id", "issue_date", "net_amount", "tax_amount", "jurisdiction")


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back from there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_daily_compliance(
    spark: SparkSession, root: str, business_date: str, out_dir: str, gate: str = "enforce"
) -> DataFrame:
    """Runs every job for ``business_date`` into ``out_dir`` and returns the run manifest.

    ``gate="enforce"`` stops the run after writing the quality report when any rule is
    violated; ``gate="report"`` records the report and goes on. Each report is written as its
    own Parquet folder, and the manifest lists job, folder and written rows.
    """
    if gate not in ("enforce", "report"):
        raise ValueError(f"unknown gate mode {gate!r}")
    out = out_dir.rstrip("/")
    t = load_tables(spark, root, MODEL_TABLES)
    gated = {name: t[name] for name in quality.GATED_TABLES}
    run_quality_gate(spark, gated, f"{out}/quality_report", fail=gate == "enforce")

    # Orders are reconciled and taxes matched to their lines once; the reports on them read what was written.
    written = {"order_reconciliation": f"{out}/order_reconciliation"}
    recon = _written(
        reconciliation.order_reconciliation(t["purchase_order"], t["payment"], t["invoice"]), written["order_reconciliation"]
    )
    lines = _written(
        tax.taxed_lines(t["invoice"], t["invoice_item"], t["tax_calculation"]).select(*TAX_REPORT_COLUMNS), f"{out}/_taxed_lines"
    )
    reports = {
        "top_discrepancies": reconciliation.top_discrepancies(
            t["purchase_order"], t["payment"], t["invoice"], business_date
        ),
        "seller_risk_monthly": reconciliation.seller_risk_monthly(recon),
        "tax_rate_anomalies": tax.tax_rate_anomalies(lines, t["item"], t["category"], business_date),
        "tax_rate_drift_by_jurisdiction": tax.tax_rate_drift_by_jurisdiction(lines),
        "integrity_gaps": gaps.integrity_gaps(t, business_date),
    }
    for name, df in reports.items():
        written[name] = f"{out}/{name}"
        df.write.mode("overwrite").parquet(written[name])

    snapshot_day = (dt.date.fromisoformat(business_date) - dt.timedelta(days=1)).isoformat()
    audit = f"{out}/audit_item_daily"
    rebuild_daily_snapshot(
        t["item_scd"], audit, snapshot_day, f"daily-{business_date}", f"{business_date} 06:00:00"
    )
    extract_alerts(t["alert_pages"], t["alert_responses"], f"{out}/alerts", business_date)

    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("job"), F.lit(p).alias("path"), "rows"
        )
        for n, p in written.items()
    ]
    parts.append(
        read_audit(spark, audit)
        .where(F.col("snapshot_date") == F.lit(snapshot_day).cast("date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("audit_item_daily").alias("job"), F.lit(audit).alias("path"), "rows")
    )
    alerts_path = alert_csv.alerts_path(f"{out}/alerts", business_date)
    parts.append(
        alert_csv.read_csv_text(spark, alerts_path, ["alert_id"])
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("alert_extraction").alias("job"), F.lit(alerts_path).alias("path"), "rows")
    )
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    log.info("daily compliance run for %s written to %s", business_date, out)
    return manifest.withColumn("business_date", F.lit(business_date).cast("date"))


def daily_compliance_run(
    spark: SparkSession, root: str, business_date: str = "2026-01-10", out_dir: str | None = None,
    gate: str = "report",
) -> DataFrame:
    """The daily run into a new folder; the landed tables break quality rules, so the gate
    reports rather than stops unless ``gate="enforce"`` is asked for."""
    out_dir = out_dir or fresh_dir(spark, "daily-run")
    return run_daily_compliance(spark, root, business_date, out_dir, gate)
