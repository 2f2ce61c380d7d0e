"""Compliance alerts: flattening landed JSON payloads, and the alert reports.

Payloads drift: numbers arrive as text, flags as strings, the owner as a plain string instead
of an object, dates with different offsets. Each payload is parsed once into a VARIANT and
every field is read with ``try_variant_get`` plus an explicit type test, so a bad field turns
into NULL and no row is ever rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributo.functions.columns import iso_instant, json_document, json_envelope, latest_per_key, ratio
from tributo.functions.quantiles import exact_percentiles
from tributo.sources.schemas import ALERT_COLUMNS

TEXT_FIELDS = (
    "alert_id",
    "type_of_alert",
    "status",
    "creation_date",
    "resolution_date",
    "impact_level",
    "jurisdiction",
    "category",
    "tax_code",
    "order_id",
    "invoice_id",
)

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
# Numeric text read as an exposure: digits with an optional decimal point and exponent.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


# Fields read from a payload, with the typing applied to each.
TYPED_FIELDS = {"sla_hours": "int", "monetary_exposure": "exposure", "has_invoice_linked": "flag"}


def _is_number(kind: Column) -> Column:
    return F.regexp_extract(kind, r"^([A-Z]+)", 1).isin(*_NUMBER_TYPES)


def _text(value: Column, kind: Column) -> Column:
    """A string as is, another scalar as its JSON text, an object or array as NULL."""
    return F.when(
        ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY") & (kind != "VOID"),
        F.try_variant_get(value, "$", "string"),
    )


def _exposure(value: Column, kind: Column) -> Column:
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), 1.0).otherwise(0.0))
        .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def _sla_hours(value: Column, kind: Column) -> Column:
    exact = F.try_variant_get(value, "$", "decimal(38,6)")
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(_is_number(kind) & (exact == F.floor(exact)), exact.try_cast("int"))
        .when((kind == "STRING") & text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("int"))
    )


def _linked(value: Column, kind: Column) -> Column:
    text = F.lower(F.try_variant_get(value, "$", "string"))
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when((kind == "STRING") & text.isin("true", "false"), text == "true")
    )


def flatten_alerts(df: DataFrame, body: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the fifteen alert columns of each row's JSON payload.

    The work is staged in three projections: the payload is parsed once; each field's value and
    type name are extracted once; the typed columns are then derived from those. Spark keeps
    such projections apart when merging them would repeat an expensive expression, so no
    payload is parsed more than once.
    """
    fields = list(TEXT_FIELDS) + list(TYPED_FIELDS) + ["assigned_to", "assigned_to.name"]
    parsed = df.select(*keep, json_envelope(body).alias("_e")).select(*keep, json_document("_e").alias("_v"))
    extracted = parsed.select(
        *keep,
        *[F.try_variant_get("_v", f"$.{f}", "variant").alias(f"_v_{i}") for i, f in enumerate(fields)],
    ).select(
        *keep,
        *[c for i in range(len(fields)) for c in (F.col(f"_v_{i}"), F.schema_of_variant(f"_v_{i}").alias(f"_k_{i}"))],
    )
    pos = {f: i for i, f in enumerate(fields)}

    def pair(f):
        return F.col(f"_v_{pos[f]}"), F.col(f"_k_{pos[f]}")

    cols = {f: _text(*pair(f)) for f in TEXT_FIELDS}
    owner_value, owner_kind = pair("assigned_to")
    cols["assigned_to_name"] = F.when(owner_kind.startswith("OBJECT"), _text(*pair("assigned_to.name")))
    cols["sla_hours"] = _sla_hours(*pair("sla_hours"))
    cols["monetary_exposure"] = _exposure(*pair("monetary_exposure"))
    cols["has_invoice_linked"] = _linked(*pair("has_invoice_linked"))
    return extracted.select(*keep, *[cols[name].alias(name) for name in ALERT_COLUMNS])


def normalize_alerts(resolved: DataFrame) -> DataFrame:
    """One flat alert per resolved id whose outcome is ``ok`` or ``malformed``.

    A malformed payload gives a row with all fifteen columns NULL; the id is not carried over
    from the listing, as the payload is what the row reports.
    """
    rows = resolved.where(F.col("outcome").isin("ok", "malformed"))
    return flatten_alerts(rows, F.when(F.col("outcome") == "ok", F.col("body")))


def alert_distributions(alerts: DataFrame) -> DataFrame:
    """Counts by status, type and impact level; NULL is a group of its own."""
    long = alerts.select(
        F.explode(
            F.array(
                F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
                F.struct(F.lit("type").alias("dimension"), F.col("type_of_alert").alias("value")),
                F.struct(F.lit("impact").alias("dimension"), F.col("impact_level").alias("value")),
            )
        ).alias("d")
    ).select("d.dimension", "d.value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("alerts"))


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def exposure_p(alerts: DataFrame, p: float) -> float:
    """Exact interpolated percentile ``p`` of monetary exposure; 0.0 without values."""
    return exact_percentiles(alerts, "monetary_exposure", [p])[p]


SUMMARY_DDL = (
    "total_alerts BIGINT, assigned_present BIGINT, assigned_missing BIGINT, unresolved_count BIGINT, "
    "monetary_exposure_mean DOUBLE, monetary_exposure_p95 DOUBLE"
)


def _summary_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(_present("assigned_to_name")).alias("assigned_present"),
        F.count_if(~_present("assigned_to_name")).alias("assigned_missing"),
        F.count_if(~_present("resolution_date")).alias("unresolved_count"),
        F.coalesce(F.round(F.avg("monetary_exposure"), 2), F.lit(0.0)).alias("monetary_exposure_mean"),
    ]


def alert_summary(alerts: DataFrame) -> DataFrame:
    """One row: totals, owners present and missing, unresolved, exposure mean and p95.

    The result is a single row, so it is computed here: the counts and the mean in one
    aggregation, the exact p95 by a distributed two-pass search (see
    ``tributo.functions.quantiles``), all over one cached copy of the alerts.
    """
    cached = alerts.cache()
    try:
        row = cached.agg(*_summary_aggs()).first()
        p95 = exposure_p(cached, 95)
    finally:
        cached.unpersist()
    return alerts.sparkSession.createDataFrame([(*row, float(p95))], SUMMARY_DDL)


def exposure_percentile(alerts: DataFrame, p: int = 95) -> DataFrame:
    """One row: ``p`` and the exact interpolated percentile of monetary exposure."""
    value = exposure_p(alerts, p)
    return alerts.sparkSession.createDataFrame([(int(p), float(value))], "p INT, value DOUBLE")


WIDE_PREFIXES = (("status", "status"), ("type", "type_of_alert"), ("impact", "impact_level"))


def unique_name(name: str, taken: set[str]) -> str:
    """``name``, or ``name_2``, ``name_3``... when it clashes with a taken name.

    Spark resolves column names without regard to case, so values such as ``LOW`` and ``low``
    would otherwise give two columns that cannot be told apart.
    """
    candidate, n = name, 1
    while candidate.lower() in taken:
        n += 1
        candidate = f"{name}_{n}"
    taken.add(candidate.lower())
    return candidate


def alert_summary_wide(alerts: DataFrame) -> DataFrame:
    """alert_summary plus one count column per observed value: ``status_<v>``, ``type_<v>``,
    ``impact_<v>`` (a NULL value is named ``None``), sorted by value within each prefix. Values
    that differ only in case get a numbered suffix after the first.

    The result is one row: the value counts come from the distribution aggregate (one row per
    observed value), computed with the summary over one cached copy of the alerts.
    """
    cached = alerts.cache()
    try:
        dist = (
            alert_distributions(cached)
            .orderBy("dimension", F.col("value").asc_nulls_first())
            .collect()
        )
        p95 = exposure_p(cached, 95)
        names = [c.split()[0] for c in SUMMARY_DDL.split(", ")]
        taken = {c.lower() for c in names}
        values = {(r.dimension, r.value): r.alerts for r in dist}
        row = list(cached.agg(*_summary_aggs()).first()) + [float(p95)]
    finally:
        cached.unpersist()
    ddl = [SUMMARY_DDL]
    for prefix, _ in WIDE_PREFIXES:
        for (dimension, value), n in values.items():
            if dimension != prefix:
                continue
            name = unique_name(f"{prefix}_{'None' if value is None else value}", taken)
            ddl.append(f"`{name}` BIGINT")
            row.append(int(n))
    return alerts.sparkSession.createDataFrame([tuple(row)], ", ".join(ddl))


def daily_events(alerts: DataFrame) -> DataFrame:
    """Created and resolved alert counts per UTC day, from one pass over the alerts.

    Each alert becomes up to two events (its creation day and its resolution day); one
    aggregation then counts both kinds. Unparsable instants give no event.
    """
    events = alerts.select(
        F.explode(
            F.array(
                F.struct(F.to_date(iso_instant("creation_date")).alias("day"), F.lit(1).alias("c"), F.lit(0).alias("r")),
                F.struct(F.to_date(iso_instant("resolution_date")).alias("day"), F.lit(0).alias("c"), F.lit(1).alias("r")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        events.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("c").cast("bigint").alias("created_cnt"), F.sum("r").cast("bigint").alias("resolved_cnt"))
    )


def alert_flow_daily(alerts: DataFrame, as_of, days: int = 90, opening_balance: bool = False) -> DataFrame:
    """Created and resolved alerts per UTC day over ``days + 1`` days ending at ``as_of``.

    Backlog is the running sum of created minus resolved from the first day; with
    ``opening_balance`` it starts from alerts created minus resolved before the window. The
    calendar has ``days + 1`` rows, so the unpartitioned running window stays tiny.
    """
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, days)
    flows = daily_events(alerts)
    calendar = alerts.sparkSession.range(1).select(F.explode(F.sequence(start, end)).alias("day"))
    daily = calendar.join(F.broadcast(flows.where(F.col("day").between(start, end))), "day", "left").select(
        "day",
        F.coalesce("created_cnt", F.lit(0)).cast("bigint").alias("created_cnt"),
        F.coalesce("resolved_cnt", F.lit(0)).cast("bigint").alias("resolved_cnt"),
    )
    running = F.sum(F.col("created_cnt") - F.col("resolved_cnt")).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if not opening_balance:
        return daily.withColumn("backlog_open", running.cast("bigint"))
    before = flows.where(F.col("day") < start).agg(
        (F.coalesce(F.sum("created_cnt"), F.lit(0)) - F.coalesce(F.sum("resolved_cnt"), F.lit(0))).alias("opening")
    )
    return daily.crossJoin(F.broadcast(before)).select(
        "day", "created_cnt", "resolved_cnt", (F.col("opening") + running).cast("bigint").alias("backlog_open")
    )


def alert_status_sla(alerts: DataFrame, as_of) -> DataFrame:
    """Per status: alerts and SLA breaches (resolution, or ``as_of`` when open, minus creation
    strictly above ``sla_hours``)."""
    created = iso_instant("creation_date")
    closed = F.coalesce(iso_instant("resolution_date"), F.lit(as_of).cast("timestamp"))
    elapsed = F.unix_micros(closed) - F.unix_micros(created)
    breached = (
        F.col("sla_hours").isNotNull()
        & created.isNotNull()
        & (elapsed > F.col("sla_hours").cast("bigint") * F.lit(3_600_000_000))
    )
    return (
        alerts.groupBy("status")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_if(breached).alias("sla_breached"))
        .withColumn("breach_rate", ratio("sla_breached", "alerts"))
    )


def alert_owner_backlog(alerts: DataFrame) -> DataFrame:
    """Open workload per owner (empty and NULL owners together as NULL)."""
    owner = F.when(_present("assigned_to_name"), F.col("assigned_to_name"))
    return (
        alerts.where(~_present("resolution_date"))
        .groupBy(owner.alias("assigned_to_name"))
        .agg(
            F.count(F.lit(1)).alias("open_alerts"),
            F.count_if(F.col("impact_level") == "critical").alias("critical_alerts"),
            F.coalesce(F.sum("monetary_exposure"), F.lit(0.0)).alias("exposure_at_stake"),
        )
    )


def approx_exposure_quantiles(alerts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of exposure per alert type, with a bounded-memory sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose rank error is at most
    1 / accuracy of the group's size, so even a dominant type is summarised in fixed memory.
    """
    return (
        alerts.where(F.col("monetary_exposure").isNotNull())
        .groupBy("type_of_alert")
        .agg(
            F.count(F.lit(1)).alias("alerts_with_exposure"),
            F.percentile_approx("monetary_exposure", [0.5, 0.95, 0.99], accuracy).alias("q"),
        )
        .select(
            "type_of_alert",
            "alerts_with_exposure",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def missing_invoice_alert_crosscheck(
    alerts: DataFrame, purchase_order: DataFrame, invoice: DataFrame
) -> DataFrame:
    """MISSING_INVOICE alerts checked against the warehouse: does the order exist, is it invoiced."""
    picked = (
        alerts.where((F.col("type_of_alert") == "MISSING_INVOICE") & F.col("alert_id").isNotNull())
        .select("alert_id", F.col("order_id").alias("order_ref"), F.col("status").alias("alert_status"))
        .transform(latest_per_key, ["alert_id"], [F.asc("order_ref"), F.asc("alert_status")])
        .withColumn(
            "order_id",
            F.when(
                F.col("order_ref").rlike("^O[0-9]+$"),
                F.substring("order_ref", 2, 1 << 20).try_cast("bigint"),
            ),
        )
    )
    known = purchase_order.select("order_id").distinct().withColumn("order_exists", F.lit(True))
    issued = (
        invoice.where(F.col("invoice_status") == "ISSUED")
        .select("order_id")
        .distinct()
        .withColumn("issued", F.lit(True))
    )
    return (
        picked.join(known, "order_id", "left")
        .join(issued, "order_id", "left")
        .select(
            "alert_id",
            "order_ref",
            "order_id",
            F.coalesce("order_exists", F.lit(False)).alias("order_exists"),
            (F.coalesce("order_exists", F.lit(False)) & F.coalesce("issued", F.lit(False))).alias(
                "has_issued_invoice"
            ),
            "alert_status",
        )
    )


def discrepancies_without_alert(balances: DataFrame, alerts: DataFrame) -> DataFrame:
    """Discrepant orders for which no alert of the fitting type was raised, whatever its status.

    An order without an issued invoice calls for a MISSING_INVOICE alert, any other for an
    INVOICE_AMOUNT_MISMATCH. An alert names its order as ``O`` and the id's digits; other references count for nothing.
    """
    expected = F.when(F.col("has_issued_invoice"), "INVOICE_AMOUNT_MISMATCH").otherwise("MISSING_INVOICE")
    orders = balances.where("is_discrepant = 1").withColumn("expected_alert", expected)
    raised = alerts.where(F.col("order_id").rlike(r"^O[0-9]+\z")).select(
        F.substring("order_id", 2, 1_000_000).try_cast("bigint").alias("order_id"), F.col("type_of_alert").alias("expected_alert")
    )
    return orders.join(raised.distinct(), ["order_id", "expected_alert"], "left_anti").select(
        "order_id", "order_date", "seller_id", "total_paid", "total_invoiced", "abs_diff", "expected_alert"
    )
