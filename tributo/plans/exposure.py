"""Stored monthly summaries of alert exposure, from which the percentiles of any period are answered.

A month's summary is a KLL sketch of bounded size with the exact number, lowest and highest of its
exposures. Sketches merge, so a longer period needs neither the alerts nor a sort of their exposures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.functions.columns import iso_instant, month_start
from tributo.plans.alerts import normalize_alerts
from tributo.session import fresh_dir
from tributo.sources.versioned import VersionedTable

SKETCH_SIZE = 1600     # ranks are off by about 0.2 % of the values, and exact for fewer values than this
SUMMARY_DDL = "month DATE, alerts BIGINT, lowest DOUBLE, highest DOUBLE, sketch BINARY"
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summary_store(spark: SparkSession, path: str) -> VersionedTable:
    """One row per month of creation, each in a partition of its own."""
    return VersionedTable(spark, path, SUMMARY_DDL, partition_by="month")


def _totals(sketch) -> list:
    return [F.sum("alerts").alias("alerts"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), sketch.alias("sketch")]


def add_exposures(spark: SparkSession, path: str, alerts: DataFrame, batch_id: str) -> bool:
    """Adds new alerts to the summaries of their months; False if the batch was added before.

    Summaries of months without a new alert are neither read nor written. Alerts without an exposure or
    a date of creation don't count. An alert may come in one batch only.
    """
    store = summary_store(spark, path)
    if store.has_batch(batch_id):
        return False
    dated = alerts.select(month_start(iso_instant("creation_date")).alias("month"), F.col("monetary_exposure").alias("x"))
    work = fresh_dir(spark, "exposure")
    dated.where(F.col("month").isNotNull() & F.col("x").isNotNull()).groupBy("month").agg(
        F.count("x").alias("alerts"), F.min("x").alias("lowest"), F.max("x").alias("highest"), F.kll_sketch_agg_double("x", SKETCH_SIZE).alias("sketch")
    ).write.parquet(work)
    fresh = spark.read.schema(SUMMARY_DDL).parquet(work)
    months = store.part_values(fresh)
    merged = store.read(months).unionByName(fresh).groupBy("month").agg(*_totals(F.kll_merge_agg_double("sketch", SKETCH_SIZE)))
    store.commit(merged, batch_id, months)
    return True


def exposure_by_period(summaries: DataFrame, lengths: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Number and percentiles of exposures in the periods of ``lengths`` months that end with each stored month."""
    spans = F.array(*[F.struct(F.lit(n).alias("months_covered"), F.sequence("month", F.add_months("month", n - 1), F.expr("INTERVAL 1 MONTH")).alias("ends")) for n in lengths])
    spread = summaries.select("alerts", "lowest", "highest", "sketch", F.inline(spans)).withColumn("month", F.explode("ends"))
    periods = spread.join(summaries.select("month"), "month", "left_semi").groupBy("month", "months_covered").agg(*_totals(F.kll_merge_agg_double("sketch", SKETCH_SIZE)))
    # A sketch answers with values that it was given, so every answer lies between the lowest and the highest.
    return periods.select("month", "months_covered", "alerts", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(p) for p, q in PERCENTILES.items()])


def stored_exposure_summaries(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Summarises all alerts (into a new folder unless ``path`` is given) and answers from the summaries alone."""
    path = path or fresh_dir(spark, "exposure-summaries")
    add_exposures(spark, path, normalize_alerts(spark, root), "all")
    return exposure_by_period(summary_store(spark, path).read())
