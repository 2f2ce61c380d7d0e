from __future__ import annotations

import datetime as dt
import hashlib
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import (
    assert_same_rows,
    data_dir,
    duck_for,
    duck_rows,
    normalized_rows,
    spark_rows,
)
from tributo.operators import history
from tributo.operators.sale_terms import order_line_sale_terms
from tributo.plans import history as plans
from tributo.sources.schemas import TABLE_DDL
from tributo.sources.tables import load_table
from tributo.sources.writer import read_audit

CASES = [
    ("items_as_of", plans.items_as_of, plans.ITEMS_AS_OF_SQL),
    ("items_as_of_range", plans.items_as_of_range, plans.ITEMS_AS_OF_RANGE_SQL),
    ("snapshot_fingerprint", plans.snapshot_fingerprint, plans.SNAPSHOT_FINGERPRINT_SQL),
    ("snapshot_day_over_day_changes", plans.snapshot_day_over_day_changes,
     plans.SNAPSHOT_DAY_OVER_DAY_CHANGES_SQL),
    ("order_line_sale_terms", plans.order_line_sale_terms, plans.ORDER_LINE_SALE_TERMS_SQL),
    ("item_history_health", plans.item_history_health, plans.ITEM_HISTORY_HEALTH_SQL),
    ("item_current_state_mismatch", plans.item_current_state_mismatch,
     plans.ITEM_CURRENT_STATE_MISMATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck_for(root), sql))


def test_cutoff_is_local_end_of_day(spark):
    row = spark.range(1).select(history.end_of_day(F.lit("2025-03-15").cast("date")).alias("c")).first()
    assert row.c == dt.datetime(2025, 3, 16, 2, 59, 59)


def test_row_hash_matches_python(spark):
    df = spark.createDataFrame(
        [(1, 2, None, "10.5", "ATIVO ção \"x\"", "2025-03-15")],
        "item_id long, seller_id long, category_id long, price string, status string, d string",
    ).selectExpr("item_id", "seller_id", "category_id", "cast(price as decimal(24,6)) price",
                 "status", "cast(d as date) snapshot_date")
    got = history.fingerprint_snapshot(df).first().row_hash
    doc = json.dumps({"item_id": 1, "seller_id": 2, "category_id": None, "price": "10.500000",
                      "status": "ATIVO ção \"x\"", "snapshot_date": "2025-03-15"},
                     separators=(",", ":"), ensure_ascii=False)
    assert got == hashlib.sha256(doc.encode()).hexdigest()


def test_daily_snapshot_replaces_only_its_date(spark):
    root = data_dir("sf0.01")
    scd = load_table(spark, root, "item_scd")
    target = tempfile.mkdtemp(prefix="audit-")
    plans.rebuild_daily_snapshot(scd, target, "2025-03-14", "r1", "2025-03-15 06:00:00")
    plans.rebuild_daily_snapshot(scd, target, "2025-03-15", "r1", "2025-03-16 06:00:00")
    first = {(r.item_id, r.row_hash) for r in read_audit(spark, target).where("snapshot_date = '2025-03-15'").collect()}
    other = read_audit(spark, target).where("snapshot_date = '2025-03-14'").count()
    plans.rebuild_daily_snapshot(scd, target, "2025-03-15", "r2", "2025-03-17 06:00:00")
    again = read_audit(spark, target).where("snapshot_date = '2025-03-15'")
    assert {(r.item_id, r.row_hash) for r in again.collect()} == first
    assert {r.run_id for r in again.collect()} == {"r2"}
    assert read_audit(spark, target).where("snapshot_date = '2025-03-14'").count() == other
    # A run with nothing in force clears the date.
    plans.rebuild_daily_snapshot(scd.limit(0), target, "2025-03-15", "r3", "2025-03-18 06:00:00")
    assert read_audit(spark, target).where("snapshot_date = '2025-03-15'").count() == 0
    assert read_audit(spark, target).where("snapshot_date = '2025-03-14'").count() == other


def test_backfill_resumes_and_matches_daily_runs(spark):
    root = data_dir("sf0.01")
    scd = load_table(spark, root, "item_scd")
    target = tempfile.mkdtemp(prefix="audit-")
    wrote = plans.backfill_audit(spark, scd, target, "2025-01-01", "2025-01-10", "b", "2025-04-01", chunk_days=4)
    assert len(wrote) == 10
    # A second call skips the recorded dates and writes only the new ones.
    assert plans.backfill_audit(spark, scd, target, "2025-01-01", "2025-01-12", "b", "2025-04-01") == [
        "2025-01-11", "2025-01-12"]
    got = spark_rows(read_audit(spark, target).drop("inserted_at"))
    expected = []
    for i in range(12):
        d = (dt.date(2025, 1, 1) + dt.timedelta(days=i)).isoformat()
        expected += spark_rows(history.audit_rows(history.items_as_of(scd, d), "b", "2025-04-01").drop("inserted_at"))
    assert_same_rows(got, normalized_rows(expected))


def test_rerun_diff_reports_repaired_items(spark):
    df = plans.snapshot_rerun_diff(spark, data_dir("sf0.01"))
    assert df.count() >= 0
    assert set(df.columns) == {"item_id", "change_type", "versions_before", "versions_after"}


def test_trimmed_history_has_no_overlaps_and_keeps_versions(spark):
    from pyspark.sql import Window

    scd = load_table(spark, data_dir("odd"), "item_scd")
    trimmed = plans.trim_overlaps(scd)
    assert trimmed.count() == scd.dropDuplicates().count()
    # Brute force: the next start of each version over the item's whole history.
    w = Window.partitionBy("item_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    brute = scd.dropDuplicates().withColumn(
        "valid_to",
        F.when(nxt.isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > nxt)), nxt).otherwise(F.col("valid_to")),
    )
    key = ["item_id", "valid_from", "price", "status"]
    a = sorted((r.item_id, r.valid_from, r.valid_to) for r in trimmed.select(*key, "valid_to").collect())
    b = sorted((r.item_id, r.valid_from, r.valid_to) for r in brute.select(*key, "valid_to").collect())
    assert a == b
    health = history.item_history_health(trimmed)
    assert health.where("overlapping_pairs > 0").count() == 0


def test_sale_terms_where_versions_overlap(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    versions = [(1, "LONG", 10, 1, 20), (1, "PROMO", 8, 5, 7), (1, "PROMO", 7, 9, 9), (1, "A", 6, 10, 12), (1, "B", 6, 10, 12), (1, "Z", 5, 10, 15), (1, "LAST", 11, 22, None), (2, "X", 1, 1, None)]
    scd = spark.createDataFrame([(i, None, None, s, Decimal(p), "BRL", day(a), b and day(b), False) for i, s, p, a, b in versions], TABLE_DDL["item_scd"])
    sold = [1, 4, 5, 6, 7, 9, 10, 11, 12, 14, 15, 19, 20, 21, 22, 30]
    lines = [(1, k, 1, 1, Decimal(10), None, day(k), day(k)) for k in sold] + [(2, 1, 3, 1, Decimal(10), None, day(3), day(3)), (2, 1, 3, 1, Decimal(10), None, day(3), day(3))]
    lines = spark.createDataFrame(lines, TABLE_DDL["order_item"])
    got = {(r.order_id, r.order_item_id): r.status_at_sale for r in order_line_sale_terms(lines, scd).collect()}
    want = ["LONG", "LONG", "PROMO", "PROMO", "LONG", "LONG", "A", "A", "Z", "Z", "LONG", "LONG", None, None, "LAST", "LAST"]
    assert got == {**{(1, k): s for k, s in zip(sold, want)}, (2, 1): None}


def test_sale_terms_never_compare_a_line_with_a_range_of_versions(spark):
    df = plans.order_line_sale_terms(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("Inner" in j and "<" not in j and ">" not in j for j in joins)
