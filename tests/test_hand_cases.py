"""Small hand-computed cases for the rules most easily got wrong. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tributo.operators import alerts as alert_ops
from tributo.operators import gaps, history, reconciliation, tax
from tributo.sources.alert_landing import listed_ids, resolve_alert_details
from tributo.sources.schemas import ALERTS_TEXT_DDL, TABLE_DDL

T0 = dt.datetime(2025, 1, 10, 12, 0, 0)


def frame(spark, name, rows, ddl=None):
    ddl = ddl or TABLE_DDL[name]
    cols = [c.split()[0] for c in ddl.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl)


def order(spark, rows):
    base = {"seller_id": 1, "customer_id": 9, "order_status": "PLACED", "created_at": T0, "updated_at": T0}
    return frame(spark, "purchase_order", [{**base, **r} for r in rows])


def payment(spark, rows):
    base = {"currency": "BRL", "payment_status": "APPROVED", "paid_at": T0}
    return frame(spark, "payment", [{**base, **r} for r in rows])


def invoice(spark, rows):
    base = {"seller_party_id": 1, "issue_date": T0.date(), "invoice_status": "ISSUED", "created_at": T0, "updated_at": T0}
    return frame(spark, "invoice", [{**base, **r} for r in rows])


D = Decimal


def test_reconciliation_counts_only_approved_and_issued(spark):
    o = order(spark, [{"order_id": 1}])
    p = payment(spark, [
        {"payment_id": 1, "order_id": 1, "paid_amount": D("60")},
        {"payment_id": 2, "order_id": 1, "paid_amount": D("40")},
        {"payment_id": 3, "order_id": 1, "paid_amount": D("30"), "payment_status": "REFUNDED"},
    ])
    i = invoice(spark, [
        {"invoice_id": 1, "order_id": 1, "total_invoiced": D("70")},
        {"invoice_id": 2, "order_id": 1, "total_invoiced": D("30")},
        {"invoice_id": 3, "order_id": 1, "total_invoiced": D("50"), "invoice_status": "VOIDED"},
    ])
    r = reconciliation.order_reconciliation(o, p, i).first()
    assert (r.total_paid, r.total_invoiced, r.is_discrepant) == (D("100"), D("100"), 0)


def test_last_quarter_window_edges(spark):
    days = [dt.datetime(2025, 7, 31), dt.datetime(2025, 8, 1), dt.datetime(2025, 10, 31), dt.datetime(2025, 11, 1)]
    o = order(spark, [{"order_id": k + 1, "created_at": d, "updated_at": d} for k, d in enumerate(days)])
    empty_p, empty_i = payment(spark, []), invoice(spark, [])
    got = {r.order_id for r in reconciliation.top_discrepancies(o, empty_p, empty_i, "2025-11-09").collect()}
    assert got == {2, 3}


def test_risk_buckets(spark):
    recon = spark.createDataFrame(
        [(s * 100 + k, dt.date(2025, 1, 5), s, 1 if k < d else 0, D("0"))
         for s, d in ((1, 2), (2, 1), (3, 0)) for k in range(10)],
        "order_id long, order_date date, seller_id long, is_discrepant int, abs_diff decimal(24,6)",
    )
    got = {r.seller_id: r.risk_bucket for r in reconciliation.seller_risk_monthly(recon).collect()}
    assert got == {1: "Alta", 2: "Média", 3: "Baixa"}


def _lines(spark, rows):
    return spark.createDataFrame(
        [(k, 1, cat, d, D(str(net)), D(str(t)), j) for k, (cat, d, net, t, j) in enumerate(rows)],
        "invoice_id long, invoice_item_id long, item_id long, issue_date date, net_amount decimal(24,6), "
        "tax_amount decimal(24,6), jurisdiction string",
    )


def _items(spark, ids):
    return spark.createDataFrame([(i, i, T0) for i in ids], "item_id long, category_id long, updated_at timestamp")


def _categories(spark, names):
    return spark.createDataFrame(list(names.items()), "category_id long, category_name string")


def test_anomaly_ranking_and_vanished_category(spark):
    hist, lm = dt.date(2025, 3, 1), dt.date(2025, 11, 5)
    lines = _lines(spark, [
        (1, hist, 100, 18, "BR-SP"), (1, lm, 100, 25, "BR-SP"),   # books: 0.18 -> 0.25
        (2, hist, 100, 18, "BR-SP"), (2, lm, 100, 1, "BR-SP"),    # games: 0.18 -> 0.01
        (3, hist, 100, 18, "BR-SP"),                              # only in history
    ])
    out = tax.tax_rate_anomalies(lines, _items(spark, [1, 2, 3]), _categories(spark, {1: "Livros", 2: "Jogos"}),
                                 "2025-12-15", k=3).collect()
    assert [r.category_id for r in out] == [3, 2, 1]
    gone = out[0]
    assert gone.lm_tax_rate is None and gone.category_name is None
    assert gone.diff_rate == pytest.approx(-0.18) and gone.pct_change == pytest.approx(-1.0)
    assert out[1].diff_rate == pytest.approx(-0.17)


def test_drift_rows_versus_calendar_months(spark):
    lines = _lines(spark, [(1, dt.date(2023, 1, 10), 100, 10, "BR-RJ"), (1, dt.date(2025, 1, 10), 100, 20, "BR-RJ")])
    rows = {r.month: r for r in tax.tax_rate_drift_by_jurisdiction(lines, frame="rows").collect()}
    months = {r.month: r for r in tax.tax_rate_drift_by_jurisdiction(lines, frame="months").collect()}
    assert rows[dt.date(2025, 1, 1)].hist_tax_rate == pytest.approx(0.10)
    assert months[dt.date(2025, 1, 1)].hist_tax_rate is None


def test_uninvoiced_order_amount(spark):
    o = order(spark, [{"order_id": 1}])
    items = frame(spark, "order_item", [
        {"order_id": 1, "order_item_id": 1, "item_id": 5, "quantity": 2, "unit_price": D("10"), "discount_amount": D("1"),
         "created_at": T0, "updated_at": T0},
        {"order_id": 1, "order_item_id": 2, "item_id": 6, "quantity": 1, "unit_price": D("5"), "created_at": T0,
         "updated_at": T0},
    ])
    rows = gaps.orders_without_invoice(o, items, invoice(spark, []), "2025-06-30").collect()
    assert len(rows) == 1 and rows[0].amount_hint == D("24") and rows[0].details_json == '{"order_status":"PLACED"}'


def test_line_missing_from_issued_invoice_and_untaxed_invoices(spark):
    o = order(spark, [{"order_id": 1}, {"order_id": 2}])
    items = frame(spark, "order_item", [
        {"order_id": 1, "order_item_id": n, "item_id": 5, "quantity": 1, "unit_price": D("10"), "created_at": T0,
         "updated_at": T0} for n in (1, 2)])
    inv = invoice(spark, [{"invoice_id": 10, "order_id": 1, "total_invoiced": D("20")},
                          {"invoice_id": 20, "order_id": 2, "total_invoiced": D("5")}])
    lines = frame(spark, "invoice_item", [
        {"invoice_id": 10, "invoice_item_id": n, "order_id": 1, "order_item_id": n, "item_id": 5, "quantity": 1,
         "net_amount": D("10"), "gross_amount": D("10"), "created_at": T0, "updated_at": T0} for n in (1,)])
    missing = gaps.order_items_not_invoiced(items, o, lines, inv, "2025-06-30").collect()
    assert [(r.order_id, r.order_item_id) for r in missing] == [(1, 2)]
    lines2 = frame(spark, "invoice_item", [
        {"invoice_id": 10, "invoice_item_id": n, "order_id": 1, "order_item_id": n, "item_id": 5, "quantity": 1,
         "net_amount": D("10"), "gross_amount": D("10"), "created_at": T0, "updated_at": T0} for n in (1, 2)])
    taxes = frame(spark, "tax_calculation", [{"invoice_id": 10, "invoice_item_id": 1, "tax_type": "ICMS",
                                              "taxable_base": D("10"), "tax_rate": D("0.18"), "tax_amount": D("1.8"),
                                              "created_at": T0}])
    untaxed = gaps.invoices_without_tax(inv, o, lines2, taxes, "2025-06-30").collect()
    assert [r.invoice_id for r in untaxed] == [20]


def test_end_of_day_cutoff_second(spark):
    cut = dt.datetime(2025, 11, 1, 2, 59, 59)
    scd = frame(spark, "item_scd", [
        {"item_id": 1, "seller_id": 1, "category_id": 1, "status": "OLD", "price": D("1"), "currency": "BRL",
         "valid_from": dt.datetime(2025, 1, 1), "valid_to": cut, "is_current": False},
        {"item_id": 1, "seller_id": 1, "category_id": 1, "status": "NEW", "price": D("2"), "currency": "BRL",
         "valid_from": cut, "valid_to": None, "is_current": True},
        {"item_id": 2, "seller_id": 1, "category_id": 1, "status": "OLD", "price": D("1"), "currency": "BRL",
         "valid_from": dt.datetime(2025, 1, 1), "valid_to": cut + dt.timedelta(milliseconds=500), "is_current": False},
        {"item_id": 2, "seller_id": 1, "category_id": 1, "status": "NEW", "price": D("2"), "currency": "BRL",
         "valid_from": cut + dt.timedelta(milliseconds=500), "valid_to": None, "is_current": True},
    ])
    got = {r.item_id: r.status for r in history.items_as_of(scd, "2025-10-31").collect()}
    assert got == {1: "NEW", 2: "OLD"}
    ranged = {(r.snapshot_date, r.item_id): r.status for r in history.items_as_of_range(scd, "2025-10-30", "2025-11-01").collect()}
    assert ranged[(dt.date(2025, 10, 31), 1)] == "NEW" and ranged[(dt.date(2025, 10, 31), 2)] == "OLD"


def _pages(spark, bodies):
    return spark.createDataFrame([(50 * k, 1, 200, b, T0) for k, b in enumerate(bodies)], TABLE_DDL["alert_pages"])


def test_listing_stops_at_first_empty_page(spark):
    pages = _pages(spark, ['{"data":["a","b"]}', '{"data":[]}', '{"data":["c"]}'])
    assert [r.alert_id for r in listed_ids(pages).orderBy("page_offset", "pos").collect()] == ["a", "b"]


def test_deciding_response_outcomes(spark):
    pages = _pages(spark, ['{"data":["a","b","c","d"]}'])
    responses = spark.createDataFrame([
        ("a", 1, 503, "", T0), ("a", 2, 200, '{"alert_id":"a"}', T0),
        ("b", 1, 404, '{"detail":"not found"}', T0),
        ("c", 1, 500, "", T0), ("c", 2, 500, "", T0),
        ("d", 1, 200, "{}", T0),
    ], TABLE_DDL["alert_responses"])
    got = {r.alert_id: r.outcome for r in resolve_alert_details(listed_ids(pages), responses).collect()}
    assert got == {"a": "ok", "b": "not_found", "c": "failed", "d": "empty"}


def test_payload_typing(spark):
    bodies = [
        '{"monetary_exposure": 12.5, "assigned_to": "Ana"}',
        '{"monetary_exposure": "12.5", "assigned_to": {"name": "Bia"}}',
        '{"monetary_exposure": "12.500,00", "sla_hours": "48", "has_invoice_linked": "TRUE"}',
        '{"monetary_exposure": true, "sla_hours": 24.5, "has_invoice_linked": "yes"}',
        '{"sla_hours": 72}',
    ]
    df = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    rows = alert_ops.flatten_alerts(df, F.col("body"), keep=("k",)).orderBy("k").collect()
    assert [r.monetary_exposure for r in rows] == [12.5, 12.5, None, 1.0, None]
    assert [r.assigned_to_name for r in rows] == [None, "Bia", None, None, None]
    assert [r.sla_hours for r in rows] == [None, None, 48, None, 72]
    assert [r.has_invoice_linked for r in rows] == [None, None, True, None, None]


def test_empty_summary_and_small_percentile(spark):
    empty = spark.createDataFrame([], ALERTS_TEXT_DDL)
    row = alert_ops.alert_summary(empty).first()
    assert (row.total_alerts, row.assigned_present, row.monetary_exposure_mean, row.monetary_exposure_p95) == (0, 0, 0.0, 0.0)
    four = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 10.0)], "monetary_exposure double")
    assert alert_ops.exposure_percentile(four, 95).first().value == pytest.approx(8.95)


def test_backlog_with_and_without_opening_balance(spark):
    alerts = spark.createDataFrame(
        [tuple([None] * 4 + ["2025-09-01T10:00:00+00:00", "2025-12-01T10:00:00Z"] + [None] * 9)], ALERTS_TEXT_DDL
    )
    plain = alert_ops.alert_flow_daily(alerts, "2026-01-09").orderBy("day").collect()
    opened = alert_ops.alert_flow_daily(alerts, "2026-01-09", opening_balance=True).orderBy("day").collect()
    assert plain[-1].backlog_open == -1 and opened[-1].backlog_open == 0
    assert len(plain) == 91


def test_overlaps_of_an_item_with_many_versions(spark):
    import itertools
    import random

    rng = random.Random(5)
    rows = []
    for k in range(400):
        start = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 60))
        end = None if k % 97 == 0 else start + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 200]))
        rows.append({"item_id": 7, "seller_id": 1, "category_id": 1, "status": "ACTIVE", "price": D(str(k)),
                     "currency": "BRL", "valid_from": start, "valid_to": end, "is_current": end is None})
    scd = frame(spark, "item_scd", rows)

    def overlap(a, b):
        def live(r):
            return r["valid_to"] is None or r["valid_to"] > r["valid_from"]
        far = dt.datetime(9999, 1, 1)
        return live(a) and live(b) and a["valid_from"] < (b["valid_to"] or far) and b["valid_from"] < (a["valid_to"] or far)

    expected = sum(1 for a, b in itertools.combinations(rows, 2) if overlap(a, b))
    got = history.item_history_health(scd).first()
    assert got.overlapping_pairs == expected and got.versions == 400
