from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows
from tributo.operators.tax import category_roots, tax_rate_change_points, tax_rate_corrections, taxed_lines
from tributo.plans import tax as plans

CASES = [
    ("taxed_lines", plans.taxed_lines, plans.TAXED_LINES_SQL),
    ("effective_tax_rate_by_category", plans.effective_tax_rate_by_category,
     plans.EFFECTIVE_TAX_RATE_BY_CATEGORY_SQL),
    ("effective_tax_rate_by_category_line_base", plans.effective_tax_rate_by_category_line_base,
     plans.EFFECTIVE_TAX_RATE_BY_CATEGORY_LINE_BASE_SQL),
    ("tax_rate_anomalies", plans.tax_rate_anomalies, plans.TAX_RATE_ANOMALIES_SQL),
    ("tax_rate_anomalies_min_net", plans.tax_rate_anomalies_min_net,
     plans.TAX_RATE_ANOMALIES_MIN_NET_SQL),
    ("tax_incidents_by_category", plans.tax_incidents_by_category, plans.TAX_INCIDENTS_BY_CATEGORY_SQL),
    ("tax_rate_drift_by_jurisdiction", plans.tax_rate_drift_by_jurisdiction,
     plans.TAX_RATE_DRIFT_BY_JURISDICTION_SQL),
    ("tax_rate_drift_by_jurisdiction_calendar", plans.tax_rate_drift_by_jurisdiction_calendar,
     plans.TAX_RATE_DRIFT_BY_JURISDICTION_CALENDAR_SQL),
    ("tax_amount_mismatches", plans.tax_amount_mismatches, plans.TAX_AMOUNT_MISMATCHES_SQL),
    ("invoice_total_mismatches", plans.invoice_total_mismatches, plans.INVOICE_TOTAL_MISMATCHES_SQL),
    ("category_tree_tax_rollup", plans.category_tree_tax_rollup, plans.CATEGORY_TREE_TAX_ROLLUP_SQL),
    ("tax_rate_corrections", plans.tax_rate_corrections, plans.TAX_RATE_CORRECTIONS_SQL),
    ("tax_rate_change_points", plans.tax_rate_change_points, plans.TAX_RATE_CHANGE_POINTS_SQL),
    ("monthly_tax_return", plans.monthly_tax_return, plans.MONTHLY_TAX_RETURN_SQL),
    ("missing_jurisdiction_taxes", plans.missing_jurisdiction_taxes,
     plans.MISSING_JURISDICTION_TAXES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck_for(root), sql), rel=1e-7)


def test_category_roots_handles_chains_orphans_and_cycles(spark):
    cats = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 7), (7, 5), (8, 7)],
        "category_id long, parent_id long",
    )
    roots = {r.category_id: r.root_id for r in category_roots(cats).collect()}
    assert roots == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5, 8: 5}


def test_two_tax_rows_double_the_net_on_the_tax_row_base(spark):
    from tributo.operators.tax import effective_tax_rate

    lines = spark.createDataFrame(
        [(1, 1, 10, "2025-02-01", 100.0, 18.0), (1, 1, 10, "2025-02-01", 100.0, 2.0)],
        "invoice_id long, invoice_item_id long, item_id long, issue_date string, "
        "net_amount double, tax_amount double",
    ).selectExpr("invoice_id", "invoice_item_id", "item_id", "cast(issue_date as date) issue_date",
                 "cast(net_amount as decimal(24,6)) net_amount",
                 "cast(tax_amount as decimal(24,6)) tax_amount")
    item = spark.createDataFrame([(10, 7)], "item_id long, category_id long").selectExpr(
        "*", "timestamp'2025-01-01 00:00:00' AS updated_at")
    row = effective_tax_rate(lines, item, "2025-01-01", "2026-01-01").first()
    assert row.effective_tax_rate == pytest.approx(0.10)
    row = effective_tax_rate(lines, item, "2025-01-01", "2026-01-01", base="line").first()
    assert row.effective_tax_rate == pytest.approx(0.20)


def test_lines_of_a_period_are_the_same_as_those_picked_from_all(spark):
    tables = [spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("invoice", "invoice_item", "tax_calculation")]
    start, end = "2025-01-01", "2025-07-01"
    of_all = taxed_lines(*tables).where(f"issue_date >= '{start}' AND issue_date < '{end}'")
    of_period = taxed_lines(*tables, start, end)
    assert_same_rows(spark_rows(of_period), spark_rows(of_all))
    assert of_period.count() > 0


def _taxed(spark, *rows):
    """(item, month, rate, rows): tax rows of 100.00 each, charged at the rate."""
    lines = [(k, n, i, f"{month}-10", "ICMS", 100.0, rate, 100 * rate, "BR-SP") for k, (i, month, rate, times) in enumerate(rows) for n in range(times)]
    money = [f"cast({c} as decimal(24,6)) {c}" for c in ("taxable_base", "tax_rate", "tax_amount")]
    return spark.createDataFrame(
        lines, "invoice_id long, invoice_item_id long, item_id long, d string, tax_type string, taxable_base double, tax_rate double, tax_amount double, jurisdiction string"
    ).selectExpr("*", "cast(d as date) issue_date").drop("d").selectExpr("invoice_id", "invoice_item_id", "item_id", "issue_date", "tax_type", "jurisdiction", *money)


def _items(spark):
    return spark.createDataFrame([(10, 7), (11, 7), (12, 8)], "item_id long, category_id long").selectExpr("*", "timestamp'2025-01-01 00:00:00' AS updated_at")


def test_usual_rate_is_the_lowest_of_the_most_frequent(spark):
    lines = _taxed(spark, (10, "2025-01", 0.18, 2), (11, "2025-03", 0.12, 2), (11, "2024-10", 0.12, 9), (10, "2025-05", 0.07, 1),
                   (10, "2025-11", 0.18, 1), (11, "2025-11", 0.12, 3), (12, "2025-11", 0.5, 1), (99, "2025-11", 0.5, 1))
    got = tax_rate_corrections(lines, _items(spark), "2025-12-15").collect()
    assert [(r.invoice_id, float(r.usual_rate), float(r.expected_amount), float(r.correction)) for r in got] == [(4, 0.12, 12.0, -6.0)]


def test_a_jump_is_dated_and_a_steady_rate_gives_none(spark):
    months = [f"2024-{m:02}" for m in range(1, 13)]
    steady = [(12, m, 0.18, 1) for m in months]
    jumps = [(10, m, 0.12 if k in (5, 6, 7) else 0.18, 1) for k, m in enumerate(months) if k != 3]
    got = tax_rate_change_points(_taxed(spark, *steady, *jumps), _items(spark)).orderBy("month").collect()
    assert [(r.category_id, str(r.month), round(r.rate_before, 9), round(r.rate_after, 9)) for r in got] == [(7, "2024-06-01", 0.18, 0.12), (7, "2024-09-01", 0.12, 0.18)]
