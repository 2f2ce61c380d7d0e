from __future__ import annotations

import datetime as dt
import json
import os
import random
import re
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import alert_reference as ref
from tests.conftest import assert_same_rows, data_dir, normalized_rows, spark_rows
from tributo.operators import alerts as ops
from tributo.plans import alerts as plans
from tributo.sources import alert_csv
from tributo.operators.payload_profile import fields_of
from tributo.operators.reconciliation import order_balances
from tributo.plans import exposure
from tributo.sources.tables import load_table
from tributo.sources.alert_landing import body_outcome, listed_ids, select_alert_ids

SCALES = ["sf0.01", "odd"]


def _landed(scale):
    root = data_dir(scale)
    return (
        pd.read_parquet(os.path.join(root, "alert_pages.parquet")),
        pd.read_parquet(os.path.join(root, "alert_responses.parquet")),
    )


@pytest.fixture(scope="module")
def reference():
    out = {}
    for scale in SCALES:
        pages, responses = _landed(scale)
        ids = ref.listing(pages)
        out[scale] = {"ids": ids, "resolved": ref.resolve(ids, responses), "alerts": ref.alerts(pages, responses)}
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_select_alert_ids(spark, scale, reference):
    got = [r.alert_id for r in plans.select_alert_ids(spark, data_dir(scale)).orderBy("position").collect()]
    assert got == reference[scale]["ids"][:150]
    everything = plans.select_alert_ids(spark, data_dir(scale), limit=None).orderBy("position").collect()
    assert [r.alert_id for r in everything] == reference[scale]["ids"]
    assert [r.position for r in everything] == list(range(len(everything)))


@pytest.mark.parametrize("scale", SCALES)
def test_resolve_alert_details(spark, scale, reference):
    got = {r.alert_id: (r.outcome, r.attempt, r.body) for r in plans.resolve_alert_details(spark, data_dir(scale)).collect()}
    assert got == reference[scale]["resolved"]
    assert set(o for o, _, _ in got.values()) >= {"ok", "failed", "not_found", "empty", "malformed"}


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_alerts(spark, scale, reference):
    assert_same_rows(spark_rows(plans.normalize_alerts(spark, data_dir(scale))), normalized_rows(reference[scale]["alerts"]))


def _frame(rows):
    return pd.DataFrame(rows, columns=ref.FIELDS)


@pytest.mark.parametrize("scale", SCALES)
def test_summary_and_percentile(spark, scale, reference):
    a = _frame(reference[scale]["alerts"])
    row = plans.alert_summary(spark, data_dir(scale)).first()
    owner = a.assigned_to_name.fillna("")
    exposures = [v for v in a.monetary_exposure if v is not None and v == v]
    assert row.total_alerts == len(a)
    assert row.assigned_present == int((owner != "").sum())
    assert row.assigned_missing == int((owner == "").sum())
    assert row.unresolved_count == int((a.resolution_date.fillna("") == "").sum())
    assert row.monetary_exposure_mean == pytest.approx(round(sum(exposures) / len(exposures), 2), abs=0.011)
    assert row.monetary_exposure_p95 == pytest.approx(ref.percentile(exposures, 95))
    p = plans.exposure_percentile(spark, data_dir(scale)).first()
    assert (p.p, p.value) == (95, pytest.approx(ref.percentile(exposures, 95)))


def test_percentile_interpolates_and_is_zero_when_empty(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, None]], "monetary_exposure double")
    assert ops.exposure_percentile(df, 50).first().value == pytest.approx(2.5)
    assert ops.exposure_percentile(df, 95).first().value == pytest.approx(3.85)
    assert ops.exposure_percentile(df.where("false"), 95).first().value == 0.0


@pytest.mark.parametrize("scale", SCALES)
def test_distributions_and_wide_summary(spark, scale, reference):
    a = _frame(reference[scale]["alerts"])
    got = {(r.dimension, r.value): r.alerts for r in plans.alert_distributions(spark, data_dir(scale)).collect()}
    expected = {}
    for dim, col in (("status", "status"), ("type", "type_of_alert"), ("impact", "impact_level")):
        for value, n in Counter(a[col]).items():
            expected[(dim, value)] = n
    assert got == expected
    wide_df = plans.alert_summary_wide(spark, data_dir(scale))
    wide = dict(zip(wide_df.columns, wide_df.first()))
    counts = {k: v for k, v in wide.items() if k.split("_")[0] in ("status", "type", "impact")}
    for dim in ("status", "type", "impact"):
        mine = sorted(v for k, v in counts.items() if k.startswith(dim + "_"))
        assert mine == sorted(n for (d, _), n in expected.items() if d == dim)


@pytest.mark.parametrize("scale", SCALES)
def test_alert_flow_daily(spark, scale, reference):
    a = _frame(reference[scale]["alerts"])
    created = Counter(ref.instant(x).date() for x in a.creation_date if ref.instant(x))
    resolved = Counter(ref.instant(x).date() for x in a.resolution_date if ref.instant(x))
    end = dt.date(2026, 1, 9)
    days = [end - dt.timedelta(days=90 - i) for i in range(91)]
    for opening in (False, True):
        job = plans.alert_flow_daily_opening_balance if opening else plans.alert_flow_daily
        rows = job(spark, data_dir(scale)).orderBy("day").collect()
        assert [r.day for r in rows] == days
        backlog = 0
        if opening:
            backlog = sum(n for d, n in created.items() if d < days[0]) - sum(n for d, n in resolved.items() if d < days[0])
        for r in rows:
            backlog += created[r.day] - resolved[r.day]
            assert (r.created_cnt, r.resolved_cnt, r.backlog_open) == (created[r.day], resolved[r.day], backlog)


@pytest.mark.parametrize("scale", SCALES)
def test_alert_status_sla(spark, scale, reference):
    a = _frame(reference[scale]["alerts"])
    as_of = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    expected = {}
    for r in a.itertuples():
        n, b = expected.get(r.status, (0, 0))
        c = ref.instant(r.creation_date)
        e = ref.instant(r.resolution_date) or as_of
        breach = r.sla_hours is not None and r.sla_hours == r.sla_hours and c is not None and (e - c) > dt.timedelta(hours=int(r.sla_hours))
        expected[r.status] = (n + 1, b + int(breach))
    got = {r.status: (r.alerts, r.sla_breached) for r in plans.alert_status_sla(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_owner_backlog(spark, scale, reference):
    a = _frame(reference[scale]["alerts"])
    open_ = a[a.resolution_date.fillna("") == ""]
    expected = {}
    for r in open_.itertuples():
        owner = r.assigned_to_name if r.assigned_to_name else None
        n, c, x = expected.get(owner, (0, 0, 0.0))
        exp = r.monetary_exposure if r.monetary_exposure is not None and r.monetary_exposure == r.monetary_exposure else 0.0
        expected[owner] = (n + 1, c + int(r.impact_level == "critical"), x + exp)
    got = {r.assigned_to_name: (r.open_alerts, r.critical_alerts, r.exposure_at_stake)
           for r in plans.alert_owner_backlog(spark, data_dir(scale)).collect()}
    assert set(got) == set(expected)
    for k in got:
        assert got[k][:2] == expected[k][:2]
        assert got[k][2] == pytest.approx(expected[k][2])


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_stay_within_rank_error(spark, scale, reference):
    a = _frame(reference[scale]["alerts"])
    for r in plans.approx_exposure_quantiles(spark, data_dir(scale)).collect():
        xs = sorted(v for t, v in zip(a.type_of_alert, a.monetary_exposure)
                    if (t == r.type_of_alert or (t is None and r.type_of_alert is None)) and v is not None and v == v)
        assert r.alerts_with_exposure == len(xs)
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank = sum(1 for x in xs if x <= value)
            assert abs(rank - q * len(xs)) <= 0.01 * len(xs) + 1
            assert xs[0] <= value <= xs[-1]


@pytest.mark.parametrize("scale", SCALES)
def test_csv_round_trip(spark, scale, reference):
    out = tempfile.mkdtemp(prefix="alerts-csv-")
    text = plans.export_alerts_csv(spark, data_dir(scale), out_dir=out)
    assert os.path.isdir(os.path.join(out, "compliance_alerts_20260110"))
    alerts = reference[scale]["alerts"]
    assert text.count() == len(alerts)

    def as_text(v):
        if v is None or (isinstance(v, float) and v != v) or v == "":
            return None
        if isinstance(v, bool):
            return "True" if v else "False"
        return repr(v) if isinstance(v, float) else str(v)

    assert_same_rows(spark_rows(text), normalized_rows([tuple(as_text(v) for v in r) for r in alerts]))
    # A rerun on the same day replaces the file.
    again = plans.export_alerts_csv(spark, data_dir(scale), out_dir=out)
    assert again.count() == len(alerts)
    typed = plans.read_alerts_csv(spark, data_dir(scale), out_dir=out)
    assert dict(typed.dtypes)["creation_date"] == "timestamp"
    assert typed.count() == len(alerts)


def test_csv_quotes_commas_quotes_and_line_breaks(spark):
    # Made-up alert values chosen to exercise the CSV quoting rules.
    df = spark.createDataFrame(
        [("A-1", 'say "hi", then\nleave', True, 1.5), ("A-2", " padded ", None, None)],
        "alert_id string, type_of_alert string, has_invoice_linked boolean, monetary_exposure double",
    )
    out = tempfile.mkdtemp(prefix="csv-")
    path = f"{out}/x"
    alert_csv.as_csv_text(df).write.options(**alert_csv.CSV_OPTIONS).csv(path)
    back = alert_csv.read_csv_text(spark, path, df.columns).orderBy("alert_id").collect()
    assert tuple(back[0]) == ("A-1", 'say "hi", then\nleave', "True", "1.5")
    assert tuple(back[1]) == ("A-2", " padded ", None, None)


def test_summary_export_and_extraction_run(spark, reference):
    out = tempfile.mkdtemp(prefix="extract-")
    got = plans.alert_extraction_run(spark, data_dir("sf0.01"), out_dir=out)
    pages, responses = _landed("sf0.01")
    ids = ref.listing(pages)
    decided = ref.resolve(ids, responses)
    expected = [ref.flatten(decided[i][2]) for i in ids if decided[i][0] in ("ok", "malformed")]
    assert_same_rows(spark_rows(got), normalized_rows(expected))
    for name in ("compliance_alerts_20260110", "compliance_summary_20260110", "failed_alert_ids_20260110"):
        assert os.path.isdir(os.path.join(out, name))
    summary = plans.export_summary_csv(spark, data_dir("sf0.01"), out_dir=out).collect()
    assert len(summary) == 1


def test_missing_page_fails_the_listing(spark):
    # Made-up list pages: offset 50 only ever failed, so the listing cannot go on past it.
    pages = spark.createDataFrame(
        [(0, 1, 200, '{"data":["A","B"]}'), (50, 1, 503, ""), (100, 1, 200, '{"data":[]}')],
        "page_offset long, attempt int, http_status int, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    with pytest.raises(PySparkException):
        listed_ids(pages).collect()
    assert [r.alert_id for r in select_alert_ids(pages, limit=2).collect()] == ["A", "B"]
    with pytest.raises(PySparkException):
        select_alert_ids(pages, limit=3).collect()


@pytest.mark.parametrize("scale", SCALES)
def test_missing_invoice_crosscheck(spark, scale, reference):
    root = data_dir(scale)
    orders = set(pd.read_parquet(os.path.join(root, "purchase_order.parquet")).order_id)
    inv = pd.read_parquet(os.path.join(root, "invoice.parquet"))
    issued = set(inv[inv.invoice_status == "ISSUED"].order_id)
    expected = {}
    for r in _frame(reference[scale]["alerts"]).itertuples():
        if r.type_of_alert != "MISSING_INVOICE" or r.alert_id is None or r.alert_id in expected:
            continue
        ref_ = r.order_id
        oid = int(ref_[1:]) if isinstance(ref_, str) and len(ref_) > 1 and ref_[0] == "O" and ref_[1:].isdigit() else None
        exists = oid in orders
        expected[r.alert_id] = (ref_, oid, exists, exists and oid in issued, r.status)
    got = {r.alert_id: (r.order_ref, r.order_id, r.order_exists, r.has_issued_invoice, r.alert_status)
           for r in plans.missing_invoice_alert_crosscheck(spark, root).collect()}
    assert got == expected


def test_exact_percentiles_match_a_sort(spark):
    import random

    from tributo.functions.quantiles import exact_percentiles

    rng = random.Random(3)
    # Made-up values: many ties on one value plus a spread, to stress the rank search.
    values = [5000.0] * 3000 + [round(rng.uniform(0, 50000), 2) for _ in range(7000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    ps = [0, 1, 37.5, 50, 95, 99.9, 100]
    found = exact_percentiles(df, "x", ps)
    for p in ps:
        assert found[p] == pytest.approx(ref.percentile(values, p)), p
    assert exact_percentiles(df.where("x < 0"), "x", [50]) == {50: 0.0}


def test_bodies_with_more_than_one_value_are_malformed(spark):
    from tributo.sources.alert_landing import body_outcome, select_alert_ids

    # Made-up bodies for the test.
    bodies = {'{"a":1}': "ok", '{"a":1} trailing': "malformed", '{"a":1}{"b":2}': "malformed", '{"a":1},2': "malformed",
              "\n\t": "empty", " {} ": "empty", "[1]": "malformed", None: "empty", "<p>": "malformed", ' {"a":1}\n': "ok"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", body_outcome("body")).collect()
    assert {r[0]: r[1] for r in rows} == bodies
    pages = spark.createDataFrame(
        [(0, 1, 200, '{"data":["A"]}', None), (50, 1, 200, '{"data":["B"]} x', None)],
        "page_offset long, attempt int, http_status int, body string, fetched_at timestamp")
    assert [r["alert_id"] for r in select_alert_ids(pages).collect()] == ["A"]


def test_instants_need_a_date_and_numbers_are_written_plainly(spark):
    from pyspark.sql import functions as F

    from tributo.functions.columns import iso_instant
    from tributo.sources.alert_csv import plain_number

    times = spark.createDataFrame([("12:30:00",), ("2025-01-02T03:04:05Z",), ("",), (None,)], "t string")
    assert [r[0] is not None for r in times.select(iso_instant("t")).collect()] == [False, True, False, False]
    numbers = {12345678.9: "12345678.9", 1e7: "10000000.0", 0.5: "0.5", 49982.05: "49982.05", -2.5e9: "-2500000000.0",
               0.00012345678901234: "0.00012345678901234", 1e-13: "0.0000000000001", -1.5e-4: "-0.00015", 12345678901.234567: "12345678901.234568", 2.5e20: "250000000000000000000.0"}
    df = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", plain_number(F.col("x")))
    assert {r[0]: r[1] for r in df.collect()} == numbers
    assert all(float(text) == x for x, text in numbers.items())


def test_text_in_a_body_never_passes_for_its_end(spark):
    # Made-up bodies that try to close the envelope which they are parsed in.
    bodies = {'{"a":1}': "ok", ' {"a":1} ': "ok", '{"a":1},"end"] x': "malformed", '{"a":1},"x"],["x"': "malformed", '{"a":1} {"b":2}': "malformed", '{"a":1},2': "malformed"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", body_outcome("body").alias("outcome")).collect()
    assert {r.body: r.outcome for r in rows} == bodies


@pytest.mark.parametrize("scale", SCALES)
def test_discrepancies_without_alert(spark, scale, reference):
    balances = order_balances(*[load_table(spark, data_dir(scale), t) for t in ("purchase_order", "payment", "invoice")]).where("is_discrepant = 1").collect()
    raised = set()
    for a in (dict(zip(ref.FIELDS, r)) for r in reference[scale]["alerts"]):
        if a["order_id"] and re.fullmatch("O[0-9]+", a["order_id"]):
            raised.add((int(a["order_id"][1:]), a["type_of_alert"]))
    want = {(b.order_id, t) for b in balances for t in ["INVOICE_AMOUNT_MISMATCH" if b.has_issued_invoice else "MISSING_INVOICE"] if (b.order_id, t) not in raised}
    got = [(r.order_id, r.expected_alert) for r in plans.discrepancies_without_alert(spark, data_dir(scale)).collect()]
    assert len(got) == len(want) and set(got) == want and 0 < len(want)


def test_only_an_alert_of_the_fitting_type_covers_an_order(spark):
    balances = spark.createDataFrame([(k, None, 1, 5, 0, 5, k > 2, int(k < 6)) for k in range(1, 7)],
                                     "order_id long, order_date date, seller_id long, total_paid int, total_invoiced int, abs_diff int, has_issued_invoice boolean, is_discrepant int")
    alerts = spark.createDataFrame([("MISSING_INVOICE", "O1"), ("INVOICE_AMOUNT_MISMATCH", "O2"), ("INVOICE_AMOUNT_MISMATCH", "O003"), ("INVOICE_AMOUNT_MISMATCH", "O4x"),
                                    ("INVOICE_AMOUNT_MISMATCH", "O5\n"), (None, None), ("MISSING_INVOICE", "O" + "9" * 40)], "type_of_alert string, order_id string")
    assert {r.order_id for r in ops.discrepancies_without_alert(balances, alerts).collect()} == {2, 4, 5}


@pytest.mark.parametrize("scale", SCALES)
def test_payload_profile(spark, scale, reference):
    want, times = Counter(), {}
    fetched = {(r.alert_id, r.attempt): r.fetched_at for r in load_table(spark, data_dir(scale), "alert_responses").where("http_status = 200").collect()}

    def walk(value, path):
        if path:
            yield path, {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        if isinstance(value, dict):
            for k, v in value.items():
                yield from walk(v, f"{path}.{k}" if path else k)
        if isinstance(value, list):
            for v in value:
                yield from walk(v, f"{path}[]")

    for alert, (outcome, attempt, body) in reference[scale]["resolved"].items():
        for field in set(walk(json.loads(body), "")) if outcome == "ok" else ():
            want[field] += 1
            times.setdefault(field, []).append(fetched[alert, attempt])
    got = {(r.path, r.json_type): (r.alerts, r.first_seen, r.last_seen) for r in plans.alert_payload_profile(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys() and {f: g[0] for f, g in got.items()} == want
    assert sum(got[f][1:] != (min(t), max(t)) for f, t in times.items()) <= 1


def test_fields_of_nested_payloads():
    assert fields_of('{"a": [[1, {"b.c": null}], true], "": {"\\u00e9": 1.5}}') == {
        ("a", "array"), ("a[]", "array"), ("a[]", "boolean"), ("a[][]", "number"), ("a[][]", "object"), ("a[][].b.c", "null"), ("", "object"), (".é", "number")}


def test_stored_exposures_answer_any_period(spark, tmp_path):
    rng = random.Random(1)
    rows = [(f"2025-{m:02}-10T00:00:00Z", rng.lognormvariate(5, 2)) for m in (1, 2, 3, 7) for _ in range(4000 if m != 7 else 3)] + [("", 1.0), ("2025-01-01", None)]
    alerts = spark.createDataFrame(rows, "creation_date string, monetary_exposure double")
    early = F.col("creation_date") < "2025-02-05"
    path = str(tmp_path)
    assert exposure.add_exposures(spark, path, alerts.where(~early), "late months") and exposure.add_exposures(spark, path, alerts.where(early), "early months")
    assert not exposure.add_exposures(spark, path, alerts.where(early), "early months")
    log = {r.batch_id: r.parts for r in exposure.summary_store(spark, path).log().collect()}
    assert log["early months"] == ["2025-01-01"]
    got = exposure.exposure_by_period(exposure.summary_store(spark, path).read()).collect()
    assert len(got) == 12
    for r in got:
        months = {(r.month.month - k) for k in range(r.months_covered)}
        xs = sorted(x for d, x in rows if x is not None and d and int(d[5:7]) in months)
        assert r.alerts == len(xs)
        for p, q in exposure.PERCENTILES.items():
            below, upto = sum(x < r[p] for x in xs), sum(x <= r[p] for x in xs)
            assert below - max(0.01 * len(xs), 1) <= q * len(xs) <= upto + max(0.01 * len(xs), 1)
