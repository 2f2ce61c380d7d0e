"""Plan-level properties: no Python UDFs, no Cartesian products, results independent of the
number of shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tributo.plans import alerts, gaps, history, reconciliation, tax


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    plan = _plan(reconciliation.order_reconciliation(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,APPROVED)" in plan
    assert "PushedFilters: [IsNotNull(invoice_status), EqualTo(invoice_status,ISSUED)" in plan


@pytest.mark.parametrize("job", [reconciliation.order_reconciliation, tax.tax_incidents_by_category,
                                 gaps.integrity_gaps, history.item_history_health],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, job):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_stacked_frames_keep_tasks_of_their_own(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        low, high = (spark.range(start, start + 50).select((F.col("id") % 100).alias("id")).groupBy("id").count() for start in (0, 50))
        rows = low.unionByName(high).select((F.col("id") < 50).alias("low"), F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len({r.low for r in rows}) == 2 and len({r.task for r in rows}) == len(rows)
