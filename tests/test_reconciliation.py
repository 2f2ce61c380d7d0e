from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows
from tributo.plans import reconciliation as plans

CASES = [
    ("order_reconciliation", plans.order_reconciliation, plans.ORDER_RECONCILIATION_SQL),
    (
        "top_discrepancies_last_quarter",
        plans.top_discrepancies_last_quarter,
        plans.TOP_DISCREPANCIES_LAST_QUARTER_SQL,
    ),
    ("discrepancy_trend_monthly", plans.discrepancy_trend_monthly, plans.DISCREPANCY_TREND_MONTHLY_SQL),
    ("seller_risk_monthly", plans.seller_risk_monthly, plans.SELLER_RISK_MONTHLY_SQL),
    ("invoice_coverage_monthly", plans.invoice_coverage_monthly, plans.INVOICE_COVERAGE_MONTHLY_SQL),
    (
        "reconciliation_with_reversals",
        plans.reconciliation_with_reversals,
        plans.RECONCILIATION_WITH_REVERSALS_SQL,
    ),
    (
        "seller_compliance_scorecard",
        plans.seller_compliance_scorecard,
        plans.SELLER_COMPLIANCE_SCORECARD_SQL,
    ),
    ("monthly_compliance_close", plans.monthly_compliance_close, plans.MONTHLY_COMPLIANCE_CLOSE_SQL),
    ("seller_risk_escalations", plans.seller_risk_escalations, plans.SELLER_RISK_ESCALATIONS_SQL),
    ("payment_invoice_matching", plans.payment_invoice_matching, plans.PAYMENT_INVOICE_MATCHING_SQL),
    ("open_balance_aging", plans.open_balance_aging, plans.OPEN_BALANCE_AGING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck_for(root), sql))


def test_reconciliation_has_one_row_per_order(spark):
    df = plans.order_reconciliation(spark, data_dir("odd"))
    assert df.count() == df.select("order_id").distinct().count()


def test_tolerance_is_strict(spark):
    # Hand-made rows: one order off by exactly one cent, one by two cents, one with no sides.
    orders = spark.createDataFrame(
        [(1, 10, 100, "PLACED"), (2, 11, 100, "PLACED"), (3, 12, 101, "CANCELLED")],
        "order_id long, customer_id long, seller_id long, order_status string",
    ).selectExpr("*", "timestamp'2025-01-01 10:00:00' AS created_at", "created_at AS updated_at")
    pays = spark.createDataFrame(
        [(1, 1, Decimal("10.01"), "BRL", "APPROVED"), (2, 2, Decimal("10.02"), "BRL", "APPROVED"),
         (3, 2, Decimal("10.02"), "BRL", "APPROVED"), (4, 2, Decimal("10.02"), "BRL", "approved")],
        "payment_id long, order_id long, paid_amount decimal(18,2), currency string, payment_status string",
    ).selectExpr("*", "timestamp'2025-01-02 00:00:00' AS paid_at")
    invs = spark.createDataFrame(
        [(1, 1, Decimal("10.00"), "ISSUED"), (2, 2, Decimal("10.00"), "ISSUED")],
        "invoice_id long, order_id long, total_invoiced decimal(18,2), invoice_status string",
    )
    from tributo.operators.reconciliation import order_reconciliation

    rows = {r.order_id: r for r in order_reconciliation(orders, pays, invs).collect()}
    assert rows[1].is_discrepant == 0
    assert rows[2].total_paid == Decimal("20.040000")
    assert rows[2].is_discrepant == 1
    assert rows[3].total_paid == 0 and rows[3].is_discrepant == 0


def test_matched_amounts_add_up(spark):
    root = data_dir("odd")
    rows = plans.payment_invoice_matching(spark, root)
    pays = spark.read.parquet(f"{root}/payment.parquet").where("payment_status = 'APPROVED' AND paid_amount > 0").distinct()
    bills = spark.read.parquet(f"{root}/invoice.parquet").where("invoice_status = 'ISSUED' AND total_invoiced > 0").distinct()
    for side, own, amount in (("payment_id", pays, "paid_amount"), ("invoice_id", bills, "total_invoiced")):
        want = spark_rows(own.groupBy(side).agg({amount: "sum"}))
        assert spark_rows(rows.where(f"{side} IS NOT NULL").groupBy(side).agg({"amount": "sum"})) == want
    settled = "sum(CASE WHEN payment_id IS NOT NULL AND invoice_id IS NOT NULL THEN amount ELSE 0 END)"
    total = "sum(CASE WHEN {} IS NOT NULL THEN amount ELSE 0 END)"
    off = rows.groupBy("order_id").agg(F.expr(settled).alias("s"), F.expr(total.format("payment_id")).alias("p"), F.expr(total.format("invoice_id")).alias("i"))
    assert off.where("s != least(p, i)").isEmpty()
