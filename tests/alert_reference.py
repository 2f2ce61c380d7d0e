"""A plain-Python restatement of the alert rules, used as the brute-force check of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

FIELDS = [
    "alert_id", "type_of_alert", "status", "assigned_to_name", "creation_date", "resolution_date",
    "impact_level", "sla_hours", "jurisdiction", "category", "tax_code", "monetary_exposure",
    "has_invoice_linked", "order_id", "invoice_id",
]
TEXT = [f for f in FIELDS if f not in ("assigned_to_name", "sla_hours", "monetary_exposure", "has_invoice_linked")]


class Repeated(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated()
    return dict(pairs)


def parse(body):
    try:
        return json.loads(body, object_pairs_hook=_no_repeats)
    except (ValueError, TypeError):
        return None


def listing(pages: pd.DataFrame) -> list[str]:
    out = []
    for offset in sorted(pages.page_offset.unique()):
        ok = pages[(pages.page_offset == offset) & (pages.http_status == 200)].sort_values(["attempt", "fetched_at"])
        if ok.empty:
            raise RuntimeError(f"page {offset} has no successful attempt")
        doc = parse(ok.iloc[0].body)
        ids = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(ids, list) or not ids:
            break
        out.extend(str(i) for i in ids)
    return out


def resolve(ids, responses: pd.DataFrame) -> dict[str, tuple]:
    rs = responses.drop_duplicates()
    out = {}
    for alert_id in dict.fromkeys(ids):
        mine = rs[(rs.alert_id == alert_id) & rs.http_status.isin([200, 404])].sort_values(["attempt", "fetched_at"])
        if mine.empty:
            out[alert_id] = ("failed", None, None)
            continue
        row = mine.iloc[0]
        if row.http_status == 404:
            out[alert_id] = ("not_found", int(row.attempt), None)
            continue
        body = row.body
        doc = parse(body)
        if body is None or body.strip() == "" or doc == {}:
            out[alert_id] = ("empty", int(row.attempt), None)
        elif isinstance(doc, dict):
            out[alert_id] = ("ok", int(row.attempt), body)
        else:
            out[alert_id] = ("malformed", int(row.attempt), body)
    return out


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _exposure(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", v):
        return float(v)
    return None


def _sla(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return int(v) if float(v).is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def _linked(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v.lower() in ("true", "false"):
        return v.lower() == "true"
    return None


def flatten(body) -> tuple:
    doc = parse(body) if body is not None else None
    if not isinstance(doc, dict):
        return tuple([None] * len(FIELDS))
    row = {f: _text(doc.get(f)) for f in TEXT}
    owner = doc.get("assigned_to")
    row["assigned_to_name"] = _text(owner.get("name")) if isinstance(owner, dict) else None
    row["sla_hours"] = _sla(doc.get("sla_hours"))
    row["monetary_exposure"] = _exposure(doc.get("monetary_exposure"))
    row["has_invoice_linked"] = _linked(doc.get("has_invoice_linked"))
    return tuple(row[f] for f in FIELDS)


def alerts(pages, responses) -> list[tuple]:
    decided = resolve(listing(pages), responses)
    return [flatten(body) for outcome, _, body in decided.values() if outcome in ("ok", "malformed")]


def percentile(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return 0.0
    r = (len(xs) - 1) * p / 100
    lo, hi = math.floor(r), math.ceil(r)
    return xs[lo] + (xs[hi] - xs[lo]) * (r - lo)


def instant(text):
    if text is None or text.strip() == "":
        return None
    try:
        t = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)
