"""Tax jobs over a warehouse folder, and DuckDB statements of what they return."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tributo.operators import tax
from tributo.sources.tables import load_table


def _lines(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return tax.taxed_lines(
        load_table(spark, root, "invoice"),
        load_table(spark, root, "invoice_item"),
        load_table(spark, root, "tax_calculation"),
        start,
        end,
    )


def taxed_lines(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root)


def effective_tax_rate_by_category(
    spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2026-01-01"
) -> DataFrame:
    return tax.effective_tax_rate(
        _lines(spark, root, start, end), load_table(spark, root, "item"), start, end, base="tax_row"
    )


def effective_tax_rate_by_category_line_base(
    spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2026-01-01"
) -> DataFrame:
    return tax.effective_tax_rate(
        _lines(spark, root, start, end), load_table(spark, root, "item"), start, end, base="line"
    )


def tax_rate_anomalies(
    spark: SparkSession, root: str, as_of: str = "2025-12-15", history_months: int = 12, k: int = 3
) -> DataFrame:
    first, _, end = tax.anomaly_months(as_of, history_months)
    return tax.tax_rate_anomalies(
        _lines(spark, root, first, end),
        load_table(spark, root, "item"),
        load_table(spark, root, "category"),
        as_of,
        history_months=history_months,
        k=k,
    )


def tax_rate_anomalies_min_net(
    spark: SparkSession,
    root: str,
    as_of: str = "2025-12-15",
    history_months: int = 12,
    k: int = 3,
    min_net_amount: Decimal = Decimal("1000.00"),
) -> DataFrame:
    first, _, end = tax.anomaly_months(as_of, history_months)
    return tax.tax_rate_anomalies(
        _lines(spark, root, first, end),
        load_table(spark, root, "item"),
        load_table(spark, root, "category"),
        as_of,
        history_months=history_months,
        k=k,
        min_net_amount=min_net_amount,
    )


def tax_incidents_by_category(spark: SparkSession, root: str) -> DataFrame:
    return tax.tax_incidents_by_category(
        _lines(spark, root), load_table(spark, root, "item"), load_table(spark, root, "category")
    )


def tax_rate_drift_by_jurisdiction(spark: SparkSession, root: str, history: int = 12) -> DataFrame:
    return tax.tax_rate_drift_by_jurisdiction(_lines(spark, root), history=history, frame="rows")


def tax_rate_drift_by_jurisdiction_calendar(
    spark: SparkSession, root: str, history: int = 12
) -> DataFrame:
    return tax.tax_rate_drift_by_jurisdiction(_lines(spark, root), history=history, frame="months")


def tax_amount_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return tax.tax_amount_mismatches(load_table(spark, root, "tax_calculation"))


def invoice_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return tax.invoice_total_mismatches(
        load_table(spark, root, "invoice"), load_table(spark, root, "invoice_item")
    )


def category_tree_tax_rollup(
    spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2026-01-01"
) -> DataFrame:
    return tax.category_tree_tax_rollup(
        _lines(spark, root, start, end),
        load_table(spark, root, "item"),
        load_table(spark, root, "category"),
        start,
        end,
    )


def missing_jurisdiction_taxes(spark: SparkSession, root: str) -> DataFrame:
    return tax.missing_jurisdiction_taxes(_lines(spark, root))


def tax_rate_corrections(spark: SparkSession, root: str, as_of: str = "2025-12-15", history_months: int = 12) -> DataFrame:
    first, _, end = tax.anomaly_months(as_of, history_months)
    return tax.tax_rate_corrections(_lines(spark, root, first, end), load_table(spark, root, "item"), as_of, history_months)


def monthly_tax_return(spark: SparkSession, root: str) -> DataFrame:
    return tax.monthly_tax_return(*[load_table(spark, root, t) for t in ("invoice", "invoice_item", "tax_calculation")])


def tax_rate_change_points(spark: SparkSession, root: str) -> DataFrame:
    return tax.tax_rate_change_points(_lines(spark, root), load_table(spark, root, "item"))


# Shared DuckDB building blocks: taxed rows of issued invoices and each item's category.
TAXED_LINE_CTES = """
taxed AS (
    SELECT t.invoice_id, t.invoice_item_id, l.order_id, l.item_id, h.issue_date, l.net_amount,
           t.tax_type, t.taxable_base, t.tax_rate, t.tax_amount, t.jurisdiction
    FROM (SELECT DISTINCT * FROM tax_calculation) t
    JOIN (SELECT DISTINCT * FROM invoice_item) l USING (invoice_id, invoice_item_id)
    JOIN (SELECT DISTINCT * FROM invoice WHERE invoice_status = 'ISSUED') h
      ON h.invoice_id = l.invoice_id AND h.order_id = l.order_id
),
item_cat AS (
    SELECT item_id, category_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY item_id ORDER BY updated_at DESC, category_id DESC) AS rn
        FROM item) WHERE rn = 1
)
"""

TAXED_LINES_SQL = f"WITH {TAXED_LINE_CTES} SELECT * FROM taxed"

EFFECTIVE_TAX_RATE_BY_CATEGORY_SQL = f"""
WITH {TAXED_LINE_CTES}
SELECT c.category_id, SUM(net_amount) AS net_amount, SUM(tax_amount) AS tax_amount,
       CASE WHEN SUM(net_amount) <> 0 THEN SUM(tax_amount)::DOUBLE / SUM(net_amount)::DOUBLE END
         AS effective_tax_rate
FROM taxed JOIN item_cat c USING (item_id)
WHERE issue_date >= DATE '2025-01-01' AND issue_date < DATE '2026-01-01'
GROUP BY c.category_id
"""

EFFECTIVE_TAX_RATE_BY_CATEGORY_LINE_BASE_SQL = f"""
WITH {TAXED_LINE_CTES},
per_line AS (
    SELECT invoice_id, invoice_item_id, item_id, MAX(net_amount) AS net_amount,
           SUM(tax_amount) AS tax_amount
    FROM taxed WHERE issue_date >= DATE '2025-01-01' AND issue_date < DATE '2026-01-01'
    GROUP BY ALL
)
SELECT c.category_id, SUM(net_amount) AS net_amount, SUM(tax_amount) AS tax_amount,
       CASE WHEN SUM(net_amount) <> 0 THEN SUM(tax_amount)::DOUBLE / SUM(net_amount)::DOUBLE END
         AS effective_tax_rate
FROM per_line JOIN item_cat c USING (item_id)
GROUP BY c.category_id
"""

_ANOMALY_BODY = """
per_cat AS (
    SELECT c.category_id,
           SUM(net_amount) FILTER (WHERE issue_date >= DATE '2025-11-01') AS lm_net,
           SUM(tax_amount) FILTER (WHERE issue_date >= DATE '2025-11-01') AS lm_tax,
           SUM(net_amount) FILTER (WHERE issue_date < DATE '2025-11-01') AS hist_net,
           SUM(tax_amount) FILTER (WHERE issue_date < DATE '2025-11-01') AS hist_tax
    FROM taxed JOIN item_cat c USING (item_id)
    WHERE issue_date >= DATE '2024-11-01' AND issue_date < DATE '2025-12-01'
    GROUP BY c.category_id
),
rates AS (
    SELECT category_id, lm_net,
           CASE WHEN lm_net <> 0 THEN lm_tax::DOUBLE / lm_net::DOUBLE END AS lm_tax_rate,
           CASE WHEN hist_net <> 0 THEN hist_tax::DOUBLE / hist_net::DOUBLE END AS hist_tax_rate
    FROM per_cat
)
SELECT r.category_id, k.category_name, lm_tax_rate, hist_tax_rate,
       COALESCE(lm_tax_rate, 0) - COALESCE(hist_tax_rate, 0) AS diff_rate,
       CASE WHEN hist_tax_rate <> 0
            THEN (COALESCE(lm_tax_rate, 0) - COALESCE(hist_tax_rate, 0)) / hist_tax_rate END
         AS pct_change
FROM rates r LEFT JOIN category k USING (category_id)
"""

TAX_RATE_ANOMALIES_SQL = f"""
WITH {TAXED_LINE_CTES}, {_ANOMALY_BODY}
ORDER BY ABS(diff_rate) DESC, r.category_id LIMIT 3
"""

TAX_RATE_ANOMALIES_MIN_NET_SQL = f"""
WITH {TAXED_LINE_CTES}, {_ANOMALY_BODY}
WHERE r.lm_net >= 1000.00
ORDER BY ABS(diff_rate) DESC, r.category_id LIMIT 3
"""

TAX_INCIDENTS_BY_CATEGORY_SQL = f"""
WITH {TAXED_LINE_CTES}
SELECT date_trunc('month', issue_date)::DATE AS month, COALESCE(k.category_name, 'UNK') AS category_name,
       tax_type, COUNT(*) AS incidents, COUNT(DISTINCT invoice_id) AS invoices
FROM taxed JOIN item_cat c USING (item_id) LEFT JOIN category k ON k.category_id = c.category_id
GROUP BY 1, 2, 3
"""

_JURISDICTION_RATES = """
jr AS (
    SELECT date_trunc('month', issue_date)::DATE AS month,
           COALESCE(jurisdiction, 'UNK') AS jurisdiction,
           CASE WHEN SUM(net_amount) <> 0
                THEN SUM(tax_amount)::DOUBLE / SUM(net_amount)::DOUBLE END AS tax_rate
    FROM taxed GROUP BY 1, 2
)
"""

TAX_RATE_DRIFT_BY_JURISDICTION_SQL = f"""
WITH {TAXED_LINE_CTES}, {_JURISDICTION_RATES},
h AS (
    SELECT *, AVG(tax_rate) OVER (PARTITION BY jurisdiction ORDER BY month
                                  ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS hist_tax_rate
    FROM jr
)
SELECT month, jurisdiction, tax_rate, hist_tax_rate, tax_rate - hist_tax_rate AS diff_rate,
       CASE WHEN hist_tax_rate <> 0 THEN (tax_rate - hist_tax_rate) / hist_tax_rate END AS pct_change
FROM h
"""

TAX_RATE_DRIFT_BY_JURISDICTION_CALENDAR_SQL = f"""
WITH {TAXED_LINE_CTES}, {_JURISDICTION_RATES},
h AS (
    SELECT a.month, a.jurisdiction, a.tax_rate, AVG(b.tax_rate) AS hist_tax_rate
    FROM jr a LEFT JOIN jr b
      ON a.jurisdiction = b.jurisdiction
     AND b.month >= a.month - INTERVAL 12 MONTH AND b.month < a.month
    GROUP BY 1, 2, 3
)
SELECT month, jurisdiction, tax_rate, hist_tax_rate, tax_rate - hist_tax_rate AS diff_rate,
       CASE WHEN hist_tax_rate <> 0 THEN (tax_rate - hist_tax_rate) / hist_tax_rate END AS pct_change
FROM h
"""

TAX_AMOUNT_MISMATCHES_SQL = """
SELECT invoice_id, invoice_item_id, tax_type, taxable_base, tax_rate, tax_amount,
       ROUND(taxable_base * tax_rate, 2) AS expected_amount,
       tax_amount - ROUND(taxable_base * tax_rate, 2) AS delta
FROM (SELECT DISTINCT * FROM tax_calculation)
WHERE taxable_base IS NOT NULL AND tax_rate IS NOT NULL AND tax_amount IS NOT NULL
  AND ABS(tax_amount - ROUND(taxable_base * tax_rate, 2)) > 0.01
"""

INVOICE_TOTAL_MISMATCHES_SQL = """
WITH g AS (
    SELECT invoice_id, SUM(gross_amount) AS lines_gross
    FROM (SELECT DISTINCT * FROM invoice_item) GROUP BY invoice_id
)
SELECT h.invoice_id, h.order_id, h.total_invoiced, COALESCE(g.lines_gross, 0) AS lines_gross,
       h.total_invoiced - COALESCE(g.lines_gross, 0) AS diff
FROM (SELECT DISTINCT * FROM invoice WHERE invoice_status = 'ISSUED') h
LEFT JOIN g USING (invoice_id)
WHERE ABS(h.total_invoiced - COALESCE(g.lines_gross, 0)) > 0.01
"""

CATEGORY_TREE_TAX_ROLLUP_SQL = f"""
WITH RECURSIVE {TAXED_LINE_CTES},
walk(category_id, cur, path, done) AS (
    SELECT category_id, category_id, [category_id], FALSE FROM category
    UNION ALL
    SELECT w.category_id,
           CASE WHEN p.category_id IS NULL OR list_contains(w.path, c.parent_id) THEN w.cur
                ELSE c.parent_id END,
           list_append(w.path, c.parent_id),
           p.category_id IS NULL OR list_contains(w.path, c.parent_id)
    FROM walk w JOIN category c ON c.category_id = w.cur
    LEFT JOIN category p ON p.category_id = c.parent_id
    WHERE NOT w.done
),
ends AS (
    SELECT category_id, cur, path FROM walk WHERE done
),
roots AS (
    SELECT category_id,
           CASE WHEN list_contains(path[1:-2], path[-1])
                THEN list_min(path[list_position(path, path[-1]):-2])
                ELSE cur END AS root_id
    FROM ends
)
SELECT r.root_id, k.category_name AS root_name, SUM(net_amount) AS net_amount,
       SUM(tax_amount) AS tax_amount,
       CASE WHEN SUM(net_amount) <> 0 THEN SUM(tax_amount)::DOUBLE / SUM(net_amount)::DOUBLE END
         AS effective_tax_rate
FROM taxed JOIN item_cat c USING (item_id) JOIN roots r ON r.category_id = c.category_id
LEFT JOIN category k ON k.category_id = r.root_id
WHERE issue_date >= DATE '2025-01-01' AND issue_date < DATE '2026-01-01'
GROUP BY 1, 2
"""

MISSING_JURISDICTION_TAXES_SQL = f"""
WITH {TAXED_LINE_CTES}
SELECT date_trunc('month', issue_date)::DATE AS month, tax_type, COUNT(*) AS tax_rows,
       COUNT(DISTINCT invoice_id) AS invoices, SUM(tax_amount) AS tax_amount
FROM taxed WHERE jurisdiction IS NULL OR trim(jurisdiction) = ''
GROUP BY 1, 2
"""

TAX_RATE_CORRECTIONS_SQL = f"""
WITH {TAXED_LINE_CTES},
dated AS (
    SELECT taxed.*, c.category_id, issue_date >= DATE '2025-11-01' AS is_last FROM taxed JOIN item_cat c USING (item_id)
    WHERE jurisdiction IS NOT NULL AND issue_date >= DATE '2024-11-01' AND issue_date < DATE '2025-12-01'
),
usual AS (
    SELECT tax_type, jurisdiction, category_id, tax_rate AS usual_rate FROM dated WHERE NOT is_last
    GROUP BY tax_type, jurisdiction, category_id, tax_rate
    QUALIFY row_number() OVER (PARTITION BY tax_type, jurisdiction, category_id ORDER BY COUNT(*) DESC, tax_rate) = 1
)
SELECT invoice_id, invoice_item_id, category_id, tax_type, jurisdiction, tax_rate, usual_rate, tax_amount,
       ROUND(taxable_base * usual_rate, 2) AS expected_amount, ROUND(taxable_base * usual_rate, 2) - tax_amount AS correction
FROM dated JOIN usual USING (tax_type, jurisdiction, category_id) WHERE is_last AND tax_rate <> usual_rate
"""

TAX_RATE_CHANGE_POINTS_SQL = f"""
WITH RECURSIVE {TAXED_LINE_CTES},
rates AS (
    SELECT *, row_number() OVER (PARTITION BY tax_type, jurisdiction, category_id ORDER BY month) AS k FROM (
        SELECT tax_type, COALESCE(jurisdiction, 'UNK') AS jurisdiction, category_id, date_trunc('month', issue_date)::DATE AS month,
               SUM(tax_amount)::DOUBLE / SUM(taxable_base)::DOUBLE AS rate
        FROM taxed JOIN item_cat USING (item_id) GROUP BY ALL HAVING SUM(taxable_base) <> 0)
),
told AS (
    SELECT tax_type, jurisdiction, category_id, month, k, rate, 1 AS months, rate AS total, 0.0::DOUBLE AS up, 0.0::DOUBLE AS down,
           NULL::DOUBLE AS level, FALSE AS changed
    FROM rates WHERE k = 1
    UNION ALL
    SELECT tax_type, jurisdiction, category_id, month, k, rate, IF(hit, 1, months + 1), IF(hit, rate, total + rate), IF(hit, 0, u), IF(hit, 0, d), l, hit
    FROM (SELECT *, u > 0.025 OR d > 0.025 AS hit FROM (
        SELECT r.*, t.months, t.total, t.total / t.months AS l, greatest(0, t.up + r.rate - t.total / t.months - 0.01) AS u,
               greatest(0, t.down + t.total / t.months - r.rate - 0.01) AS d
        FROM told t JOIN rates r ON r.tax_type = t.tax_type AND r.jurisdiction = t.jurisdiction AND r.category_id = t.category_id AND r.k = t.k + 1))
)
SELECT tax_type, jurisdiction, category_id, month, level AS rate_before, rate AS rate_after FROM told WHERE changed
"""

MONTHLY_TAX_RETURN_SQL = """
WITH booked AS (
    SELECT date_trunc('month', issue_date)::DATE AS issued, CASE invoice_status WHEN 'VOIDED' THEN date_trunc('month', h.updated_at)::DATE END AS voided,
           seller_party_id, COALESCE(jurisdiction, 'UNK') AS jurisdiction, tax_type, tax_amount
    FROM (SELECT DISTINCT * FROM tax_calculation) JOIN (SELECT DISTINCT * FROM invoice_item) l USING (invoice_id, invoice_item_id)
    JOIN (SELECT DISTINCT * FROM invoice WHERE invoice_status IN ('ISSUED', 'VOIDED')) h ON h.invoice_id = l.invoice_id AND h.order_id = l.order_id
)
SELECT month, seller_party_id, jurisdiction, tax_type, SUM(charged) AS tax_charged, SUM(reversed) AS tax_reversed, SUM(charged) - SUM(reversed) AS tax_due
FROM (
    SELECT issued AS month, * EXCLUDE (issued, voided, tax_amount), tax_amount AS charged, 0 AS reversed FROM booked WHERE voided IS NULL OR voided > issued
    UNION ALL
    SELECT voided, * EXCLUDE (issued, voided, tax_amount), 0, tax_amount FROM booked WHERE voided > issued)
GROUP BY ALL
"""
