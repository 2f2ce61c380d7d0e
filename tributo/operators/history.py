"""Item history: end-of-day snapshots, fingerprints, day-over-day changes and history health.

A version ``[valid_from, valid_to)`` is in force at the end of day ``d`` when it covers the
instant ``d 23:59:59.000`` in the business time zone. For a range of days each version is
expanded into exactly the days it covers (a ``sequence`` per row, then ``explode``), so the
cost follows the output size and no version is compared with every day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributo.functions.columns import MONEY, latest_per_key
from tributo.functions.ordered import nearest_value

BUSINESS_TZ = "America/Sao_Paulo"
SNAPSHOT_COLUMNS = ("snapshot_date", "item_id", "seller_id", "category_id", "price", "status")


def end_of_day(d: Column, tz: str = BUSINESS_TZ) -> Column:
    """The UTC instant of ``d`` 23:59:59.000 in local time ``tz``."""
    local = F.to_timestamp(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" 23:59:59")))
    return F.to_utc_timestamp(local, tz)


def _in_force(cutoff: Column) -> Column:
    return (F.col("valid_from") <= cutoff) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > cutoff)
    )


def _snapshot_select(df: DataFrame, date_col: Column) -> DataFrame:
    return df.select(
        date_col.alias("snapshot_date"),
        "item_id",
        "seller_id",
        "category_id",
        F.col("price").cast(MONEY).alias("price"),
        "status",
    )


def items_as_of(item_scd: DataFrame, snapshot_date, tz: str = BUSINESS_TZ) -> DataFrame:
    """Versions in force at the end of ``snapshot_date``; every status, ``is_current`` ignored.

    The cutoff is a literal, so the predicate is pushed into the scan. Overlapping versions
    give several rows for one item.
    """
    d = F.lit(snapshot_date).cast("date")
    rows = item_scd.where(_in_force(end_of_day(d, tz))).dropDuplicates()
    return _snapshot_select(rows, d)


def items_as_of_range(item_scd: DataFrame, start, end, tz: str = BUSINESS_TZ) -> DataFrame:
    """Versions in force at the end of every day from ``start`` to ``end``, both included.

    Each distinct version lists the days whose cutoff it may cover (its local start and end
    dates, widened by a day for clock changes), clipped to the range; the exact cutoff test
    then keeps the right ones.
    """
    first = F.lit(start).cast("date")
    last = F.lit(end).cast("date")
    local_from = F.to_date(F.from_utc_timestamp("valid_from", tz))
    local_to = F.to_date(F.from_utc_timestamp("valid_to", tz))
    lo = F.greatest(F.date_sub(local_from, 1), first)
    hi = F.least(F.coalesce(F.date_add(local_to, 1), last), last)
    rows = (
        item_scd.where(
            (F.col("valid_from") <= end_of_day(last, tz))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > end_of_day(first, tz)))
        )
        .dropDuplicates()
        .withColumn("lo", lo)
        .withColumn("hi", hi)
        .where(F.col("lo") <= F.col("hi"))
        .withColumn("snapshot_date", F.explode(F.sequence("lo", "hi")))
        .where(_in_force(end_of_day(F.col("snapshot_date"), tz)))
    )
    return _snapshot_select(rows, F.col("snapshot_date"))


def row_hash(
    item_id="item_id",
    seller_id="seller_id",
    category_id="category_id",
    price="price",
    status="status",
    snapshot_date="snapshot_date",
) -> Column:
    """Lower-case hex SHA-256 of the row's compact JSON.

    Keys in the order item_id, seller_id, category_id, price, status, snapshot_date; ids as JSON
    numbers, the price as text with six decimals, the date as YYYY-MM-DD. Equal rows give equal
    hashes and the date is part of the hash.
    """
    doc = F.to_json(
        F.struct(
            F.col(item_id).alias("item_id"),
            F.col(seller_id).alias("seller_id"),
            F.col(category_id).alias("category_id"),
            F.col(price).cast(MONEY).cast("string").alias("price"),
            F.col(status).alias("status"),
            F.date_format(snapshot_date, "yyyy-MM-dd").alias("snapshot_date"),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.sha2(doc, 256)


def fingerprint_snapshot(snapshot: DataFrame) -> DataFrame:
    """Adds ``row_hash`` to each snapshot row."""
    return snapshot.withColumn("row_hash", row_hash())


def audit_rows(snapshot: DataFrame, run_id: str, inserted_at) -> DataFrame:
    """Snapshot rows stamped with the run and fingerprinted, in the audit table's column order."""
    return snapshot.select(
        *SNAPSHOT_COLUMNS,
        F.lit(run_id).alias("run_id"),
        F.lit(inserted_at).cast("timestamp").alias("inserted_at"),
        row_hash().alias("row_hash"),
    )


def _state_changes(before: DataFrame, after: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Per item: sizes of its two sets of ``key_cols`` values and whether the sets differ.

    Set equality is decided by counting, never by collecting an item's members together.
    """
    tagged = (
        before.select("item_id", *key_cols, F.lit(1).alias("b"), F.lit(0).alias("a"))
        .unionByName(after.select("item_id", *key_cols, F.lit(0).alias("b"), F.lit(1).alias("a")))
        .groupBy("item_id", *key_cols)
        .agg(F.max("b").alias("b"), F.max("a").alias("a"))
    )
    per_item = tagged.groupBy("item_id").agg(
        F.sum("b").cast("bigint").alias("versions_before"),
        F.sum("a").cast("bigint").alias("versions_after"),
        F.sum(F.col("a") * F.col("b")).cast("bigint").alias("common"),
    )
    unchanged = (F.col("versions_before") == F.col("common")) & (
        F.col("versions_after") == F.col("common")
    )
    return (
        per_item.where(~unchanged)
        .withColumn(
            "change_type",
            F.when(F.col("versions_before") == 0, "ADDED")
            .when(F.col("versions_after") == 0, "REMOVED")
            .otherwise("CHANGED"),
        )
        .select("item_id", "change_type", "versions_before", "versions_after")
    )


def snapshot_day_over_day_changes(
    item_scd: DataFrame, before, after, tz: str = BUSINESS_TZ
) -> DataFrame:
    """Items whose set of (seller, category, price, status) in force differs between two days."""
    both = items_as_of_range(item_scd, before, after, tz)
    b = F.lit(before).cast("date")
    a = F.lit(after).cast("date")
    state = ["seller_id", "category_id", "price", "status"]
    return _state_changes(
        both.where(F.col("snapshot_date") == b), both.where(F.col("snapshot_date") == a), state
    )


def snapshot_rerun_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items whose fingerprints differ between two runs of the audit snapshot for one date."""
    return _state_changes(before, after, ["row_hash"])


def item_history_health(item_scd: DataFrame) -> DataFrame:
    """Items with overlapping versions, or not exactly one current and one open version.

    Overlapping pairs are counted with a sweep over each item's start and end events: at each
    start, the versions already started minus those already ended are the ones it overlaps.
    No pair of versions is ever materialised, and the running counts are taken per item and day
    plus per-item day offsets, so no single task has to sort an item's whole history.
    """
    rows = item_scd.dropDuplicates()
    counts = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
    )
    live = rows.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    events = live.select("item_id", F.col("valid_from").alias("t"), F.lit(1).alias("is_start")).unionByName(
        live.where(F.col("valid_to").isNotNull()).select(
            "item_id", F.col("valid_to").alias("t"), F.lit(0).alias("is_start")
        )
    ).withColumn("day", F.to_date("t"))
    # Running counts in two levels: within each (item, day), then offsets from the item's
    # earlier days. An item with very many versions is spread over its days instead of being
    # sorted whole in one task; the offset window sees one row per item and day.
    local = Window.partitionBy("item_id", "day").orderBy("t", "is_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swept = events.withColumn("local_starts", F.sum("is_start").over(local)).withColumn(
        "local_ends", F.sum(1 - F.col("is_start")).over(local)
    )
    earlier = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        events.groupBy("item_id", "day")
        .agg(F.sum("is_start").alias("day_starts"), F.sum(1 - F.col("is_start")).alias("day_ends"))
        .withColumn("starts_before", F.coalesce(F.sum("day_starts").over(earlier), F.lit(0)))
        .withColumn("ends_before", F.coalesce(F.sum("day_ends").over(earlier), F.lit(0)))
        .select("item_id", "day", "starts_before", "ends_before")
    )
    pairs = (
        swept.where(F.col("is_start") == 1)
        .join(offsets, ["item_id", "day"])
        .groupBy("item_id")
        .agg(
            F.sum(
                F.col("starts_before") + F.col("local_starts") - 1 - F.col("ends_before") - F.col("local_ends")
            ).cast("bigint").alias("overlapping_pairs")
        )
    )
    return (
        counts.join(pairs, "item_id", "left")
        .withColumn("overlapping_pairs", F.coalesce("overlapping_pairs", F.lit(0).cast("bigint")))
        .where(
            (F.col("overlapping_pairs") > 0)
            | (F.col("current_rows") != 1)
            | (F.col("open_rows") != 1)
        )
        .select("item_id", "versions", "overlapping_pairs", "current_rows", "open_rows")
    )


def item_current_state_mismatch(item: DataFrame, item_scd: DataFrame) -> DataFrame:
    """Items whose current row disagrees with the latest open version of their history."""
    current = latest_per_key(
        item,
        ["item_id"],
        [F.col("updated_at").desc(), F.col("category_id").desc(), F.col("price").desc()],
    ).select(
        "item_id",
        F.col("seller_id").alias("item_seller_id"),
        F.col("category_id").alias("item_category_id"),
        F.col("price").cast(MONEY).alias("item_price"),
        F.col("status").alias("item_status"),
    )
    version = latest_per_key(
        item_scd.where(F.col("valid_to").isNull()),
        ["item_id"],
        [F.col("valid_from").desc(), F.col("price").desc()],
    ).select(
        "item_id",
        F.col("seller_id").alias("scd_seller_id"),
        F.col("category_id").alias("scd_category_id"),
        F.col("price").cast(MONEY).alias("scd_price"),
        F.col("status").alias("scd_status"),
        F.lit(True).alias("has_version"),
    )
    same = (
        F.col("item_seller_id").eqNullSafe(F.col("scd_seller_id"))
        & F.col("item_category_id").eqNullSafe(F.col("scd_category_id"))
        & F.col("item_price").eqNullSafe(F.col("scd_price"))
        & F.col("item_status").eqNullSafe(F.col("scd_status"))
    )
    return (
        current.join(version, "item_id", "left")
        .where(F.col("has_version").isNull() | ~same)
        .select(
            "item_id",
            "item_seller_id",
            "scd_seller_id",
            "item_category_id",
            "scd_category_id",
            "item_price",
            "scd_price",
            "item_status",
            "scd_status",
        )
    )


ITEM_STATE = ("seller_id", "category_id", "status", "price", "currency")


def versioned_changes(changes: DataFrame) -> DataFrame:
    """Changes of items with what each means for the item's history: ``starts`` and ``ended_at``.

    Per item and ``changed_at`` the row that landed last stands. An upsert starts a version unless the
    standing change before it left the same state (NULL equals NULL); after a deletion it always does.
    ``ended_at`` is when the next version starts or the item is deleted. Items with very many changes
    are sorted day by day.
    """
    standing = latest_per_key(
        changes, ["item_id", "changed_at"], [F.col("landed_at").desc(), F.col("op").asc(), *[F.col(c).desc_nulls_last() for c in ITEM_STATE]]
    ).withColumn("_day", F.to_date("changed_at"))
    deletes = F.coalesce(F.col("op") == "DELETE", F.lit(False))
    state = F.when(~deletes, F.struct(*ITEM_STATE))
    told = nearest_value(standing, ["item_id"], "_day", "changed_at", F.struct(state.alias("state")), "_before")
    marked = told.withColumn("starts", ~deletes & ~F.coalesce(F.col("_before.state").eqNullSafe(state), F.lit(False))).drop("_before")
    turns = F.when(deletes | F.col("starts"), F.col("changed_at"))
    return nearest_value(marked, ["item_id"], "_day", "changed_at", turns, "ended_at", after=True).drop("_day")


def item_versions(versioned: DataFrame) -> DataFrame:
    """The type 2 history that ``versioned_changes`` describes: versions never overlap, at most one is current."""
    return versioned.where("starts").select(
        "item_id", "seller_id", "category_id", "status", F.col("price").cast(MONEY).alias("price"), "currency",
        F.col("changed_at").alias("valid_from"), F.col("ended_at").alias("valid_to"), F.col("ended_at").isNull().alias("is_current"),
    )
