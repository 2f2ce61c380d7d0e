"""Effective tax rates, their drift and anomalies, and tax consistency checks.

Every rate is ``sum(tax_amount) / sum(net_amount)`` over *taxed rows*: a tax row of an issued
invoice joined to its invoice line and header. A line with two tax rows brings its net amount
twice unless the line base is asked for.

Rows are aggregated per item before they meet the item table: the best-selling item carries
about a tenth of all lines, and partial aggregation collapses it to one row per map partition
instead of sending all of its rows to one join task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributo.functions.columns import (
    MONEY,
    exact,
    latest_per_key,
    money,
    money_zero,
    month_start,
    ratio,
)

UNKNOWN = "UNK"


def taxed_lines(
    invoice: DataFrame, invoice_item: DataFrame, tax_calculation: DataFrame, start=None, end=None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per tax row of an issued invoice, with the line's amounts and the issue date.

    Lines meet tax rows on (invoice_id, invoice_item_id) and headers on (invoice_id, order_id),
    so a line whose order disagrees with its header drops out. Identical input rows count once;
    otherwise a row appears once per matching combination. With ``start`` and ``end``, only lines
    and tax rows of invoices issued in [start, end) are read further than their invoice id. ``keep``
    names further header columns to return.
    """
    issued = invoice.where(exact("invoice_status", "ISSUED"))
    if start is not None:
        issued = _in_range(issued, start, end)
        ids = issued.select("invoice_id").distinct()
        invoice_item = invoice_item.join(ids, "invoice_id", "left_semi")
        tax_calculation = tax_calculation.join(ids, "invoice_id", "left_semi")
    taxes = tax_calculation.dropDuplicates()
    lines = invoice_item.dropDuplicates().select(
        "invoice_id", "invoice_item_id", "order_id", "item_id", "net_amount"
    )
    headers = issued.dropDuplicates().select("invoice_id", "order_id", "issue_date", *keep)
    return (
        taxes.join(lines, ["invoice_id", "invoice_item_id"])
        .join(headers, ["invoice_id", "order_id"])
        .select(
            "invoice_id",
            "invoice_item_id",
            "order_id",
            "item_id",
            "issue_date",
            money("net_amount").alias("net_amount"),
            "tax_type",
            money("taxable_base").alias("taxable_base"),
            money("tax_rate").alias("tax_rate"),
            money("tax_amount").alias("tax_amount"),
            "jurisdiction",
            *keep,
        )
    )


def item_categories(item: DataFrame) -> DataFrame:
    """item_id -> category_id from each item's latest row (ties: largest category_id)."""
    return latest_per_key(
        item, ["item_id"], [F.col("updated_at").desc(), F.col("category_id").desc()]
    ).select("item_id", "category_id")


def _in_range(lines: DataFrame, start, end) -> DataFrame:
    return lines.where(
        (F.col("issue_date") >= F.lit(start).cast("date"))
        & (F.col("issue_date") < F.lit(end).cast("date"))
    )


def _with_category(per_item: DataFrame, item: DataFrame) -> DataFrame:
    return per_item.join(item_categories(item), "item_id")


def effective_tax_rate(
    lines: DataFrame, item: DataFrame, start, end, base: str = "tax_row"
) -> DataFrame:
    """Per category: net, tax and their ratio for issue dates in [start, end).

    ``base="tax_row"`` counts a line's net once per tax row; ``base="line"`` counts each
    invoice line (invoice_id, invoice_item_id) once.
    """
    rows = _in_range(lines, start, end)
    if base == "line":
        rows = rows.groupBy("invoice_id", "invoice_item_id", "item_id").agg(
            F.max("net_amount").alias("net_amount"), F.sum("tax_amount").alias("tax_amount")
        )
    elif base != "tax_row":
        raise ValueError(f"unknown base {base!r}")
    per_item = rows.groupBy("item_id").agg(
        F.sum("net_amount").alias("net_amount"), F.sum("tax_amount").alias("tax_amount")
    )
    return (
        _with_category(per_item, item)
        .groupBy("category_id")
        .agg(
            F.sum("net_amount").cast(MONEY).alias("net_amount"),
            F.sum("tax_amount").cast(MONEY).alias("tax_amount"),
        )
        .withColumn("effective_tax_rate", ratio("tax_amount", "net_amount"))
    )


def anomaly_months(as_of, history_months: int = 12) -> tuple[Column, Column, Column]:
    """First days of the history, of the month before ``as_of``'s month, and of that month."""
    end = F.trunc(F.lit(as_of).cast("date"), "MM")
    return F.add_months(end, -1 - history_months), F.add_months(end, -1), end


def tax_rate_anomalies(
    lines: DataFrame,
    item: DataFrame,
    category: DataFrame,
    as_of,
    history_months: int = 12,
    k: int = 3,
    min_net_amount: Decimal | None = None,
) -> DataFrame:
    """Categories whose last-month rate moved most against the trailing history rate.

    Last month is the month before ``as_of``'s month; history is the ``history_months`` months
    before that. Both periods come from one scan with conditional sums. A category seen in one
    period only is kept, its missing rate counting as 0 in ``diff_rate``. With
    ``min_net_amount``, only categories whose last-month net reaches the floor are ranked.
    """
    hist_start, lm_start, lm_end = anomaly_months(as_of, history_months)
    rows = lines.where((F.col("issue_date") >= hist_start) & (F.col("issue_date") < lm_end))
    in_lm = F.col("issue_date") >= lm_start
    per_item = rows.groupBy("item_id").agg(
        F.sum(F.when(in_lm, F.col("net_amount"))).alias("lm_net"),
        F.sum(F.when(in_lm, F.col("tax_amount"))).alias("lm_tax"),
        F.sum(F.when(~in_lm, F.col("net_amount"))).alias("hist_net"),
        F.sum(F.when(~in_lm, F.col("tax_amount"))).alias("hist_tax"),
    )
    per_cat = (
        _with_category(per_item, item)
        .groupBy("category_id")
        .agg(*[F.sum(c).alias(c) for c in ("lm_net", "lm_tax", "hist_net", "hist_tax")])
        .withColumn("lm_tax_rate", ratio("lm_tax", "lm_net"))
        .withColumn("hist_tax_rate", ratio("hist_tax", "hist_net"))
    )
    if min_net_amount is not None:
        per_cat = per_cat.where(F.col("lm_net") >= F.lit(Decimal(min_net_amount)))
    names = F.broadcast(category.select("category_id", "category_name").dropDuplicates(["category_id"]))
    diff = F.coalesce("lm_tax_rate", F.lit(0.0)) - F.coalesce("hist_tax_rate", F.lit(0.0))
    return (
        per_cat.withColumn("diff_rate", diff)
        .withColumn(
            "pct_change",
            F.when(F.col("hist_tax_rate") != 0, F.col("diff_rate") / F.col("hist_tax_rate")),
        )
        .join(names, "category_id", "left")
        .orderBy(F.abs("diff_rate").desc(), F.col("category_id").asc())
        .limit(k)
        .select(
            "category_id", "category_name", "lm_tax_rate", "hist_tax_rate", "diff_rate", "pct_change"
        )
    )


def tax_incidents_by_category(lines: DataFrame, item: DataFrame, category: DataFrame) -> DataFrame:
    """Per issue month, category name and tax type: tax rows and distinct invoices.

    Categories are named through a broadcast of the fixed-size category table; an id with no
    category row is ``UNK`` and equal names of different ids merge.
    """
    per_item = lines.groupBy(
        month_start("issue_date").alias("month"), "item_id", "tax_type", "invoice_id"
    ).agg(F.count(F.lit(1)).alias("rows"))
    names = F.broadcast(category.select("category_id", "category_name").dropDuplicates(["category_id"]))
    return (
        _with_category(per_item, item)
        .join(names, "category_id", "left")
        .withColumn("category_name", F.coalesce("category_name", F.lit(UNKNOWN)))
        .groupBy("month", "category_name", "tax_type")
        .agg(
            F.sum("rows").cast("bigint").alias("incidents"),
            F.count_distinct("invoice_id").alias("invoices"),
        )
    )


def jurisdiction_monthly_rates(lines: DataFrame) -> DataFrame:
    """Per issue month and jurisdiction (NULL as ``UNK``): summed tax, net and their ratio."""
    return (
        lines.groupBy(
            month_start("issue_date").alias("month"),
            F.coalesce("jurisdiction", F.lit(UNKNOWN)).alias("jurisdiction"),
        )
        .agg(
            F.count(F.lit(1)).alias("tax_rows"),
            F.sum("net_amount").cast(MONEY).alias("net_amount"),
            F.sum("tax_amount").cast(MONEY).alias("tax_amount"),
        )
        .withColumn("tax_rate", ratio("tax_amount", "net_amount"))
    )


def tax_rate_drift_by_jurisdiction(
    lines: DataFrame, history: int = 12, frame: str = "rows"
) -> DataFrame:
    """Monthly jurisdiction rate against the plain mean of its earlier monthly rates.

    ``frame="rows"`` averages the previous ``history`` months that have rows (reaching further
    back over gaps); ``frame="months"`` averages the calendar months 1 to ``history`` before.
    The window sees one row per jurisdiction and month, so it stays small at any data size.
    """
    rates = jurisdiction_monthly_rates(lines).withColumn(
        "month_index", F.year("month") * 12 + F.month("month")
    )
    if frame == "rows":
        w = Window.partitionBy("jurisdiction").orderBy("month").rowsBetween(-history, -1)
    elif frame == "months":
        w = Window.partitionBy("jurisdiction").orderBy("month_index").rangeBetween(-history, -1)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    return (
        rates.withColumn("hist_tax_rate", F.avg("tax_rate").over(w))
        .withColumn("diff_rate", F.col("tax_rate") - F.col("hist_tax_rate"))
        .withColumn(
            "pct_change",
            F.when(F.col("hist_tax_rate") != 0, F.col("diff_rate") / F.col("hist_tax_rate")),
        )
        .select("month", "jurisdiction", "tax_rate", "hist_tax_rate", "diff_rate", "pct_change")
    )


def tax_amount_mismatches(tax_calculation: DataFrame, tolerance=Decimal("0.01")) -> DataFrame:
    """Tax rows whose amount differs by more than ``tolerance`` from round(base * rate, 2)."""
    expected = F.round(F.col("taxable_base") * F.col("tax_rate"), 2)
    return (
        tax_calculation.where(
            F.col("taxable_base").isNotNull()
            & F.col("tax_rate").isNotNull()
            & F.col("tax_amount").isNotNull()
        )
        .dropDuplicates()
        .withColumn("expected_amount", expected.cast(MONEY))
        .withColumn("delta", (money("tax_amount") - F.col("expected_amount")).cast(MONEY))
        .where(F.abs("delta") > F.lit(tolerance))
        .select(
            "invoice_id",
            "invoice_item_id",
            "tax_type",
            money("taxable_base").alias("taxable_base"),
            money("tax_rate").alias("tax_rate"),
            money("tax_amount").alias("tax_amount"),
            "expected_amount",
            "delta",
        )
    )


def invoice_total_mismatches(
    invoice: DataFrame, invoice_item: DataFrame, tolerance=Decimal("0.01")
) -> DataFrame:
    """Issued invoices whose total differs by more than ``tolerance`` from their lines' gross."""
    gross = (
        invoice_item.dropDuplicates()
        .groupBy("invoice_id")
        .agg(F.sum(money("gross_amount")).alias("lines_gross"))
    )
    headers = invoice.where(exact("invoice_status", "ISSUED")).dropDuplicates()
    return (
        headers.join(gross, "invoice_id", "left")
        .withColumn("lines_gross", F.coalesce("lines_gross", money_zero()).cast(MONEY))
        .withColumn("diff", (money("total_invoiced") - F.col("lines_gross")).cast(MONEY))
        .where(F.abs("diff") > F.lit(tolerance))
        .select(
            "invoice_id",
            "order_id",
            money("total_invoiced").alias("total_invoiced"),
            "lines_gross",
            "diff",
        )
    )


def category_roots(category: DataFrame) -> DataFrame:
    """category_id -> root_id, following parent_id while the parent exists.

    A NULL or unknown parent ends the chain; a cycle ends at its smallest member. The category
    table has a fixed, small size, so each step is a join against its broadcast and the walk
    ends after at most one step per category; most trees end after two or three.
    """
    cats = category.select("category_id", "parent_id").dropDuplicates(["category_id"])
    parents = F.broadcast(
        cats.select(F.col("category_id").alias("cur"), F.col("parent_id").alias("next"))
    )
    known = F.broadcast(cats.select(F.col("category_id").alias("next"), F.lit(True).alias("known")))
    state = cats.select(
        "category_id",
        F.col("category_id").alias("cur"),
        F.array("category_id").alias("path"),
        F.lit(None).cast("bigint").alias("root_id"),
    )
    limit = cats.count()
    for _ in range(limit + 1):
        active = state.where(F.col("root_id").isNull())
        if active.isEmpty():
            break
        done = state.where(F.col("root_id").isNotNull())
        stepped = active.join(parents, "cur", "left").join(known, "next", "left")
        ends = F.col("next").isNull() | F.col("known").isNull()
        cycle_at = F.array_position("path", F.col("next"))
        in_cycle = F.slice("path", cycle_at.cast("int"), F.size("path"))
        stepped = stepped.select(
            "category_id",
            F.when(ends, F.col("cur")).otherwise(F.col("next")).alias("cur"),
            F.array_append("path", F.col("next")).alias("path"),
            F.when(ends, F.col("cur"))
            .when(cycle_at > 0, F.array_min(in_cycle))
            .alias("root_id"),
        )
        # A reliable checkpoint keeps the plan from growing with every step of the walk.
        state = done.unionByName(stepped).checkpoint(eager=True)
    return state.select("category_id", "root_id")


def category_tree_tax_rollup(
    lines: DataFrame, item: DataFrame, category: DataFrame, start, end
) -> DataFrame:
    """Effective tax rate per top-level category over issue dates in [start, end)."""
    per_item = _in_range(lines, start, end).groupBy("item_id").agg(
        F.sum("net_amount").alias("net_amount"), F.sum("tax_amount").alias("tax_amount")
    )
    roots = F.broadcast(category_roots(category))
    names = F.broadcast(
        category.select(F.col("category_id").alias("root_id"), F.col("category_name").alias("root_name"))
        .dropDuplicates(["root_id"])
    )
    return (
        _with_category(per_item, item)
        .join(roots, "category_id")
        .groupBy("root_id")
        .agg(
            F.sum("net_amount").cast(MONEY).alias("net_amount"),
            F.sum("tax_amount").cast(MONEY).alias("tax_amount"),
        )
        .join(names, "root_id", "left")
        .withColumn("effective_tax_rate", ratio("tax_amount", "net_amount"))
        .select("root_id", "root_name", "net_amount", "tax_amount", "effective_tax_rate")
    )


def missing_jurisdiction_taxes(lines: DataFrame) -> DataFrame:
    """Tax on issued invoices with a NULL or blank jurisdiction, per issue month and tax type."""
    return (
        lines.where(F.col("jurisdiction").isNull() | (F.trim("jurisdiction") == ""))
        .groupBy(month_start("issue_date").alias("month"), "tax_type")
        .agg(
            F.count(F.lit(1)).alias("tax_rows"),
            F.count_distinct("invoice_id").alias("invoices"),
            F.sum("tax_amount").cast(MONEY).alias("tax_amount"),
        )
    )


def tax_rate_corrections(lines: DataFrame, item: DataFrame, as_of, history_months: int = 12) -> DataFrame:
    """Tax rows of the month before ``as_of``'s charged at another rate than usual, with the amount to correct.

    The usual rate of a tax type, jurisdiction and category is the one on most of its rows in the
    ``history_months`` months before, the lowest of equally frequent ones. Rows without a jurisdiction,
    of unknown items or without history are left out. Rates are counted per item first, so a best-seller
    is one row per rate before it meets its category.
    """
    first, last_month, end = anomaly_months(as_of, history_months)
    known = lines.where(F.col("jurisdiction").isNotNull() & (F.col("issue_date") >= first) & (F.col("issue_date") < end))
    group = ["tax_type", "jurisdiction", "category_id"]
    per_item = known.where(F.col("issue_date") < last_month).groupBy("tax_type", "jurisdiction", "item_id", "tax_rate").agg(F.count(F.lit(1)).alias("rows"))
    counted = _with_category(per_item, item).groupBy(*group, "tax_rate").agg(F.sum("rows").alias("rows"))
    usual = counted.groupBy(*group).agg(F.max_by("tax_rate", F.struct("rows", -F.col("tax_rate"))).alias("usual_rate"))
    # Stored amounts and rates are narrow enough for an exact product, which is then rounded once.
    expected = F.round(F.col("taxable_base").cast("decimal(18,2)") * F.col("usual_rate").cast("decimal(12,6)"), 2)
    return (
        _with_category(known.where(F.col("issue_date") >= last_month), item)
        .join(usual, group)
        .where(F.col("tax_rate") != F.col("usual_rate"))
        .withColumn("expected_amount", money(expected))
        .select(
            "invoice_id", "invoice_item_id", "category_id", "tax_type", "jurisdiction", "tax_rate", "usual_rate", "tax_amount", "expected_amount",
            money(F.col("expected_amount") - F.col("tax_amount")).alias("correction"),
        )
    )


def monthly_tax_return(invoice: DataFrame, invoice_item: DataFrame, tax_calculation: DataFrame) -> DataFrame:
    """Tax charged, reversed and due per month, seller, jurisdiction (NULL as ``UNK``) and tax type.

    Tax is charged in the month of issue. An invoice voided in a later month stays charged there and is
    reversed in the month it was voided, so earlier months never change; one voided within its month counts nowhere.
    """
    issued, voided = month_start("issue_date"), F.when(exact("invoice_status", "VOIDED"), month_start("updated_at"))
    headers = (
        invoice.where(F.col("invoice_status").isin("ISSUED", "VOIDED")).dropDuplicates()
        .select("invoice_id", "order_id", "seller_party_id", issued.alias("issued"), voided.alias("voided"))
        .where(F.col("voided").isNull() | (F.col("voided") > F.col("issued")))
    )
    lines = invoice_item.dropDuplicates().select("invoice_id", "invoice_item_id", "order_id")
    taxes = tax_calculation.dropDuplicates().join(lines, ["invoice_id", "invoice_item_id"]).join(headers, ["invoice_id", "order_id"])
    amount, none = money("tax_amount"), money_zero()
    charge = F.struct(F.col("issued").alias("month"), amount.alias("charged"), none.alias("reversed"))
    reversal = F.struct(F.col("voided").alias("month"), none.alias("charged"), amount.alias("reversed"))
    booked = taxes.select(
        "seller_party_id", F.coalesce("jurisdiction", F.lit(UNKNOWN)).alias("jurisdiction"), "tax_type",
        F.inline(F.when(F.col("voided").isNull(), F.array(charge)).otherwise(F.array(charge, reversal))),
    )
    totals = booked.groupBy("month", "seller_party_id", "jurisdiction", "tax_type").agg(
        money(F.sum("charged")).alias("tax_charged"), money(F.sum("reversed")).alias("tax_reversed")
    )
    return totals.withColumn("tax_due", money(F.col("tax_charged") - F.col("tax_reversed")))


def _tell_month(told: Column, month: Column, slack: float, limit: float) -> Column:
    """One step of the cumulative-sum test: ``told`` after a month with its rate."""
    rate, level = month["rate"], told["total"] / told["months"]
    up = F.greatest(F.lit(0.0), told["up"] + rate - level - slack)
    down = F.greatest(F.lit(0.0), told["down"] + level - rate - slack)

    def state(months, total, up, down, changes):
        return F.struct(months.alias("months"), total.alias("total"), up.alias("up"), down.alias("down"), changes.alias("changes"))

    zero = F.lit(0.0)
    change = F.array(F.struct(month["month"].alias("month"), level.alias("rate_before"), rate.alias("rate_after")))
    return (
        F.when(told["months"] == 0, state(F.lit(1), rate, zero, zero, told["changes"]))
        .when((up > limit) | (down > limit), state(F.lit(1), rate, zero, zero, F.concat(told["changes"], change)))
        .otherwise(state(told["months"] + 1, told["total"] + rate, up, down, told["changes"]))
    )


def tax_rate_change_points(lines: DataFrame, item: DataFrame, slack: float = 0.01, limit: float = 0.025) -> DataFrame:
    """Months in which the rate charged for a tax type, jurisdiction and category moved to another level.

    A month's rate is summed tax over summed base. It is held against the mean of the months since the
    last change; differences beyond ``slack`` add up, upwards and downwards, and once either sum exceeds ``limit`` the
    month is a change and both start anew. A series is one value per month, so it is folded in one go.
    """
    series = ["tax_type", "jurisdiction", "category_id"]
    per_item = lines.groupBy(
        "tax_type", F.coalesce("jurisdiction", F.lit(UNKNOWN)).alias("jurisdiction"), "item_id", month_start("issue_date").alias("month")
    ).agg(F.sum("tax_amount").alias("tax"), F.sum("taxable_base").alias("base"))
    rates = _with_category(per_item, item).groupBy(*series, "month").agg(F.sum("tax").alias("tax"), F.sum("base").alias("base"))
    rates = rates.withColumn("rate", ratio("tax", "base")).where(F.col("rate").isNotNull())
    told = rates.groupBy(*series).agg(F.array_sort(F.collect_list(F.struct("month", "rate"))).alias("months"))
    nothing = F.from_json(F.lit('{"months": 0, "total": 0, "up": 0, "down": 0, "changes": []}'),
                          "months int, total double, up double, down double, changes array<struct<month: date, rate_before: double, rate_after: double>>")
    changes = F.aggregate("months", nothing, lambda told, month: _tell_month(told, month, slack, limit), lambda told: told["changes"])
    return told.select(*series, F.inline(changes))
