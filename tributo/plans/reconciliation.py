"""Reconciliation jobs over a warehouse folder, and DuckDB statements of what they return.

Each job takes the session and the folder holding the landed tables, loads what it needs with
declared schemas and returns the report as a DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; the test suite compares both.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tributo.operators import reconciliation as rec
from tributo.operators import settlement
from tributo.sources.tables import load_table


def _inputs(spark: SparkSession, root: str):
    return (
        load_table(spark, root, "purchase_order"),
        load_table(spark, root, "payment"),
        load_table(spark, root, "invoice"),
    )


def order_reconciliation(spark: SparkSession, root: str, tolerance=Decimal("0.01")) -> DataFrame:
    return rec.order_reconciliation(*_inputs(spark, root), tolerance=tolerance)


def top_discrepancies_last_quarter(
    spark: SparkSession, root: str, as_of: str = "2026-01-15", months: int = 3, k: int = 10
) -> DataFrame:
    return rec.top_discrepancies(*_inputs(spark, root), as_of=as_of, months=months, k=k)


def payment_invoice_matching(spark: SparkSession, root: str) -> DataFrame:
    return settlement.payment_invoice_matching(load_table(spark, root, "payment"), load_table(spark, root, "invoice"))


def open_balance_aging(spark: SparkSession, root: str, last: str = "2025-12-31") -> DataFrame:
    return settlement.open_balance_aging(*_inputs(spark, root), last=last)


def discrepancy_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return rec.discrepancy_trend_monthly(rec.order_reconciliation(*_inputs(spark, root)))


def seller_risk_monthly(
    spark: SparkSession, root: str, high: float = 0.20, medium: float = 0.10
) -> DataFrame:
    recon = rec.order_reconciliation(*_inputs(spark, root))
    return rec.seller_risk_monthly(recon, high=high, medium=medium)


def invoice_coverage_monthly(spark: SparkSession, root: str) -> DataFrame:
    return rec.invoice_coverage_monthly(
        load_table(spark, root, "purchase_order"), load_table(spark, root, "invoice")
    )


def reconciliation_with_reversals(spark: SparkSession, root: str) -> DataFrame:
    return rec.reconciliation_with_reversals(*_inputs(spark, root))


def seller_compliance_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return rec.seller_compliance_scorecard(rec.order_balances(*_inputs(spark, root)))


def monthly_compliance_close(spark: SparkSession, root: str) -> DataFrame:
    return rec.monthly_compliance_close(rec.order_balances(*_inputs(spark, root)))


def seller_risk_escalations(spark: SparkSession, root: str) -> DataFrame:
    recon = rec.order_reconciliation(*_inputs(spark, root))
    return rec.seller_risk_escalations(rec.seller_risk_monthly(recon))


# Shared DuckDB building blocks: every approved payment and issued invoice is an entry of one ledger,
# and an order's entries are summed. The order itself adds an entry of zero, so none is left out.
ORDER_BALANCE_CTES = """
latest_order AS (
    SELECT *, created_at::DATE AS order_date FROM purchase_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, created_at DESC, seller_id DESC) = 1
),
ledger AS (
    SELECT order_id, paid_amount AS amount, 'payment' AS entry
    FROM (SELECT DISTINCT * FROM payment) WHERE payment_status = 'APPROVED'
    UNION ALL
    SELECT order_id, -total_invoiced, 'invoice'
    FROM (SELECT DISTINCT * FROM invoice) WHERE invoice_status = 'ISSUED'
    UNION ALL
    SELECT order_id, 0, 'order' FROM latest_order
),
balance AS (
    SELECT order_id, any_value(order_date) AS order_date, any_value(seller_id) AS seller_id,
           any_value(customer_id) AS customer_id,
           SUM(CASE entry WHEN 'invoice' THEN 0 ELSE amount END) AS total_paid,
           SUM(CASE entry WHEN 'invoice' THEN -amount ELSE 0 END) AS total_invoiced,
           SUM(amount) AS diff, ABS(SUM(amount)) AS abs_diff, (ABS(SUM(amount)) > 0.01)::INTEGER AS is_discrepant,
           bool_or(entry = 'payment') AS has_paid, bool_or(entry = 'invoice') AS has_invoice
    FROM ledger JOIN latest_order USING (order_id)
    GROUP BY order_id
)
"""

# Risk levels and the share of discrepant orders from which each holds.
RISK_LEVEL_CTE = """
risk_level AS (FROM (VALUES (0, 'Baixa', 0.0::DOUBLE), (1, 'Média', 0.1), (2, 'Alta', 0.2)) AS t(lvl, risk_bucket, from_rate))
"""

ORDER_RECONCILIATION_SQL = f"""
WITH {ORDER_BALANCE_CTES}
SELECT order_id, order_date, seller_id, customer_id, total_paid, total_invoiced, diff, abs_diff,
       is_discrepant
FROM balance
"""

TOP_DISCREPANCIES_LAST_QUARTER_SQL = f"""
WITH {ORDER_BALANCE_CTES}
SELECT order_id, total_paid, total_invoiced, diff, abs_diff FROM balance
WHERE order_date >= DATE '2025-10-01' AND order_date < DATE '2026-01-01'
ORDER BY abs_diff DESC, order_id LIMIT 10
"""

DISCREPANCY_TREND_MONTHLY_SQL = f"""
WITH {ORDER_BALANCE_CTES}
SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*) AS orders,
       SUM(is_discrepant) AS discrepant_orders,
       SUM(is_discrepant)::DOUBLE / COUNT(*) AS discrepant_rate,
       SUM(abs_diff) AS sum_abs_diff
FROM balance GROUP BY 1
"""

SELLER_RISK_MONTHLY_SQL = f"""
WITH {ORDER_BALANCE_CTES}, {RISK_LEVEL_CTE},
seller_month AS (
    SELECT date_trunc('month', order_date)::DATE AS month, seller_id, COUNT(*) AS orders,
           SUM(is_discrepant) AS discrepant_orders, SUM(abs_diff) AS sum_abs_diff,
           AVG(is_discrepant) AS discrepant_rate
    FROM balance GROUP BY ALL
)
SELECT s.* EXCLUDE (discrepant_rate), discrepant_rate, sum_abs_diff::DOUBLE / orders AS avg_abs_diff_per_order, risk_bucket
FROM seller_month s ASOF JOIN risk_level r ON s.discrepant_rate >= r.from_rate
"""

INVOICE_COVERAGE_MONTHLY_SQL = f"""
WITH {ORDER_BALANCE_CTES}
SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE has_invoice) AS invoiced_orders,
       (COUNT(*) FILTER (WHERE has_invoice))::DOUBLE / COUNT(*) AS invoice_coverage_rate
FROM balance GROUP BY 1
"""

RECONCILIATION_WITH_REVERSALS_SQL = f"""
WITH {ORDER_BALANCE_CTES},
rev AS (
    SELECT order_id,
           SUM(paid_amount) FILTER (WHERE payment_status = 'REFUNDED') AS total_refunded,
           SUM(paid_amount) FILTER (WHERE payment_status = 'CHARGEBACK') AS total_chargeback
    FROM (SELECT DISTINCT * FROM payment) GROUP BY order_id
),
j AS (
    SELECT b.order_id, b.total_paid, COALESCE(r.total_refunded, 0) AS total_refunded,
           COALESCE(r.total_chargeback, 0) AS total_chargeback, b.total_invoiced, b.diff
    FROM balance b LEFT JOIN rev r USING (order_id)
)
SELECT order_id, total_paid, total_refunded, total_chargeback,
       total_paid - total_refunded - total_chargeback AS net_paid, total_invoiced, diff,
       total_paid - total_refunded - total_chargeback - total_invoiced AS net_diff,
       CASE WHEN ABS(total_paid - total_refunded - total_chargeback - total_invoiced) > 0.01
            THEN 1 ELSE 0 END AS is_discrepant
FROM j
"""

SELLER_COMPLIANCE_SCORECARD_SQL = f"""
WITH {ORDER_BALANCE_CTES}
SELECT seller_id, COUNT(*) AS orders, SUM(is_discrepant) AS discrepant_orders,
       COUNT(*) FILTER (WHERE NOT has_invoice) AS uninvoiced_orders,
       COUNT(*) FILTER (WHERE NOT has_paid) AS unpaid_orders,
       SUM(abs_diff) AS sum_abs_diff, SUM(is_discrepant)::DOUBLE / COUNT(*) AS discrepant_rate
FROM balance GROUP BY seller_id
"""

MONTHLY_COMPLIANCE_CLOSE_SQL = f"""
WITH {ORDER_BALANCE_CTES}
SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*) AS orders,
       SUM(total_paid) AS approved_paid, SUM(total_invoiced) AS issued_invoiced,
       SUM(is_discrepant) AS discrepant_orders,
       COUNT(*) FILTER (WHERE has_invoice) AS invoiced_orders,
       COUNT(*) FILTER (WHERE NOT has_paid) AS unpaid_orders
FROM balance GROUP BY 1
"""

SELLER_RISK_ESCALATIONS_SQL = f"""
WITH {ORDER_BALANCE_CTES}, {RISK_LEVEL_CTE},
seller_month AS (
    SELECT seller_id, date_trunc('month', order_date)::DATE AS month, AVG(is_discrepant) AS discrepant_rate
    FROM balance GROUP BY ALL
),
rated AS (
    SELECT s.*, r.lvl, r.risk_bucket,
           lag({{'month': month, 'lvl': lvl, 'risk_bucket': risk_bucket}}) OVER (PARTITION BY seller_id ORDER BY month) AS before
    FROM seller_month s ASOF JOIN risk_level r ON s.discrepant_rate >= r.from_rate
)
SELECT seller_id, month, before.month AS previous_month, before.risk_bucket AS previous_bucket, risk_bucket, discrepant_rate
FROM rated WHERE lvl > before.lvl
"""

PAYMENT_INVOICE_MATCHING_SQL = """
WITH paid AS (
    SELECT order_id, payment_id, paid_amount AS own,
           SUM(paid_amount) OVER (PARTITION BY order_id ORDER BY paid_at, payment_id, paid_amount ROWS UNBOUNDED PRECEDING) AS upto
    FROM (SELECT DISTINCT * FROM payment WHERE payment_status = 'APPROVED' AND paid_amount > 0)
),
billed AS (
    SELECT order_id, invoice_id, total_invoiced AS own,
           SUM(total_invoiced) OVER (PARTITION BY order_id ORDER BY issue_date, invoice_id, total_invoiced ROWS UNBOUNDED PRECEDING) AS upto
    FROM (SELECT DISTINCT * FROM invoice WHERE invoice_status = 'ISSUED' AND total_invoiced > 0)
),
all_paid AS (SELECT order_id, MAX(upto) AS upto FROM paid GROUP BY 1),
all_billed AS (SELECT order_id, MAX(upto) AS upto FROM billed GROUP BY 1)
SELECT order_id, payment_id, invoice_id, least(p.upto, b.upto) - greatest(p.upto - p.own, b.upto - b.own) AS amount
FROM paid p JOIN billed b USING (order_id) WHERE p.upto > b.upto - b.own AND b.upto > p.upto - p.own
UNION ALL
SELECT order_id, payment_id, NULL, least(p.own, p.upto - COALESCE(b.upto, 0)) FROM paid p LEFT JOIN all_billed b USING (order_id) WHERE p.upto > COALESCE(b.upto, 0)
UNION ALL
SELECT order_id, NULL, invoice_id, least(b.own, b.upto - COALESCE(p.upto, 0)) FROM billed b LEFT JOIN all_paid p USING (order_id) WHERE b.upto > COALESCE(p.upto, 0)
"""

OPEN_BALANCE_AGING_SQL = """
WITH created AS (
    SELECT order_id, created_at::DATE AS created FROM purchase_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, created_at DESC) = 1
),
ends AS (SELECT last_day(m::DATE) AS month_end FROM range((SELECT date_trunc('month', MIN(created)) FROM created)::TIMESTAMP, TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)),
moves AS (
    SELECT order_id, paid_at::DATE AS day, paid_amount AS amount FROM (SELECT DISTINCT * FROM payment WHERE payment_status = 'APPROVED')
    UNION ALL
    SELECT order_id, issue_date, -total_invoiced FROM (SELECT DISTINCT * FROM invoice WHERE invoice_status = 'ISSUED')
),
open_orders AS (
    SELECT month_end, order_id, month_end - created AS age, SUM(amount) AS balance
    FROM created JOIN ends ON month_end >= created JOIN moves USING (order_id) WHERE day <= month_end
    GROUP BY ALL HAVING ABS(SUM(amount)) > 0.01
)
SELECT month_end, IF(balance > 0, 'PAID', 'INVOICED') AS side,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_bucket,
       COUNT(*) AS open_orders, SUM(ABS(balance)) AS open_amount
FROM open_orders GROUP BY ALL
"""
