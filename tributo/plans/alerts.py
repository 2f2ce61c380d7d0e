"""Alert jobs over the landed API responses: extraction, flattening, reports and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.operators import alerts as ops
from tributo.operators import payload_profile
from tributo.operators.reconciliation import order_balances
from tributo.session import fresh_dir
from tributo.sources import alert_csv
from tributo.sources.alert_landing import listed_ids, resolve_alert_details as resolve
from tributo.sources.alert_landing import select_alert_ids as select_ids
from tributo.sources.schemas import ALERT_COLUMNS
from tributo.sources.tables import load_table

log = logging.getLogger(__name__)

RUN_DATE = "2026-01-10"


def _landed(spark: SparkSession, root: str):
    return load_table(spark, root, "alert_pages"), load_table(spark, root, "alert_responses")


def select_alert_ids(spark: SparkSession, root: str, limit: int | None = 150) -> DataFrame:
    return select_ids(load_table(spark, root, "alert_pages"), limit)


def resolve_alert_details(spark: SparkSession, root: str) -> DataFrame:
    pages, responses = _landed(spark, root)
    return resolve(listed_ids(pages), responses)


def normalize_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_alerts(resolve_alert_details(spark, root))


def alert_distributions(spark: SparkSession, root: str) -> DataFrame:
    return ops.alert_distributions(normalize_alerts(spark, root))


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.alert_summary(normalize_alerts(spark, root))


def exposure_percentile(spark: SparkSession, root: str, p: int = 95) -> DataFrame:
    return ops.exposure_percentile(normalize_alerts(spark, root), p)


def alert_summary_wide(spark: SparkSession, root: str) -> DataFrame:
    return ops.alert_summary_wide(normalize_alerts(spark, root))


def alert_flow_daily(spark: SparkSession, root: str, as_of: str = "2026-01-09", days: int = 90) -> DataFrame:
    return ops.alert_flow_daily(normalize_alerts(spark, root), as_of, days)


def alert_flow_daily_opening_balance(
    spark: SparkSession, root: str, as_of: str = "2026-01-09", days: int = 90
) -> DataFrame:
    return ops.alert_flow_daily(normalize_alerts(spark, root), as_of, days, opening_balance=True)


def alert_status_sla(spark: SparkSession, root: str, as_of: str = "2026-01-10 00:00:00") -> DataFrame:
    return ops.alert_status_sla(normalize_alerts(spark, root), as_of)


def alert_owner_backlog(spark: SparkSession, root: str) -> DataFrame:
    return ops.alert_owner_backlog(normalize_alerts(spark, root))


def approx_exposure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_exposure_quantiles(normalize_alerts(spark, root))


def alert_payload_profile(spark: SparkSession, root: str) -> DataFrame:
    pages, responses = _landed(spark, root)
    return payload_profile.alert_payload_profile(listed_ids(pages), responses)


def discrepancies_without_alert(spark: SparkSession, root: str) -> DataFrame:
    balances = order_balances(*[load_table(spark, root, t) for t in ("purchase_order", "payment", "invoice")])
    return ops.discrepancies_without_alert(balances, normalize_alerts(spark, root))


def export_alerts_csv(
    spark: SparkSession, root: str, as_of: str = RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Exports the alerts under ``out_dir`` (a new folder by default) and reads the file back as text."""
    out_dir = out_dir or fresh_dir(spark, "alert-exports")
    path = alert_csv.export_alerts_csv(normalize_alerts(spark, root), out_dir, as_of)
    return alert_csv.read_csv_text(spark, path, ALERT_COLUMNS)


def export_summary_csv(
    spark: SparkSession, root: str, as_of: str = RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Exports the wide summary and reads it back as text."""
    out_dir = out_dir or fresh_dir(spark, "alert-exports")
    summary = alert_summary_wide(spark, root)
    path = alert_csv.export_summary_csv(summary, out_dir, as_of)
    return alert_csv.read_csv_text(spark, path, summary.columns)


def read_alerts_csv(
    spark: SparkSession, root: str, as_of: str = RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Exports the alerts, then loads the export as the typed dashboard table."""
    out_dir = out_dir or fresh_dir(spark, "alert-exports")
    path = alert_csv.export_alerts_csv(normalize_alerts(spark, root), out_dir, as_of)
    return alert_csv.read_alerts_csv(spark, path)


def missing_invoice_alert_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    return ops.missing_invoice_alert_crosscheck(
        normalize_alerts(spark, root),
        load_table(spark, root, "purchase_order"),
        load_table(spark, root, "invoice"),
    )


def extract_alerts(
    pages: DataFrame, responses: DataFrame, out_dir: str, as_of, limit: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The whole extraction over landed responses.

    Lists ids (all of them, or the first ``limit``), resolves each id's deciding response,
    flattens one alert per listing occurrence, writes the dated alerts and summary exports and
    a report of ids that only failed. Returns (alerts, failed ids).
    """
    if limit is None:
        occurrences = listed_ids(pages).select("alert_id")
    else:
        occurrences = select_ids(pages, limit).select("alert_id")
    spark = pages.sparkSession
    stamp = alert_csv.run_stamp(as_of)
    out = out_dir.rstrip("/")
    # The decisions are written once to the run folder; every export below reads that table
    # instead of replaying the listing and the detail responses again.
    decided_path = f"{out}/_decided_{stamp}"
    resolve(occurrences, responses).write.mode("overwrite").parquet(decided_path)
    resolved = spark.read.parquet(decided_path)
    kept = resolved.where(F.col("outcome").isin("ok", "malformed"))
    alerts_path = f"{out}/_alerts_{stamp}"
    ops.flatten_alerts(
        occurrences.join(kept, "alert_id"), F.when(F.col("outcome") == "ok", F.col("body"))
    ).write.mode("overwrite").parquet(alerts_path)
    alerts = spark.read.parquet(alerts_path)
    failed = resolved.where(F.col("outcome") == "failed").select("alert_id")
    alert_csv.export_alerts_csv(alerts, out, as_of)
    alert_csv.export_summary_csv(ops.alert_summary_wide(alerts), out, as_of)
    failed_path = f"{out}/failed_alert_ids_{stamp}"
    failed.write.mode("overwrite").options(**alert_csv.CSV_OPTIONS).csv(failed_path)
    log.info("alert extraction: failed ids written to %s", failed_path)
    return alerts, failed


def alert_extraction_run(
    spark: SparkSession, root: str, as_of: str = RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Runs the extraction into ``out_dir`` (a new folder by default) and returns the alerts."""
    pages, responses = _landed(spark, root)
    out_dir = out_dir or fresh_dir(spark, "alert-exports")
    alerts, _ = extract_alerts(pages, responses, out_dir, as_of)
    return alerts


def sla_breach_model(spark: SparkSession, root: str, as_of: str = "2026-01-10 00:00:00") -> DataFrame:
    """Scores every open alert with its probability of missing the SLA, learnt from resolved ones."""
    from tributo.operators.sla_model import score_open_alerts

    return score_open_alerts(normalize_alerts(spark, root), as_of)
