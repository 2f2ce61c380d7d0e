"""The price and status an item had when it was sold, for every order line.

Versions of an item may overlap, so they are first cut into stretches in which one version holds.
Each line then takes the last stretch that began before it. Both are laid in one order by item and
day, so no line is compared with all versions of its item, and the lines of a best-seller are spread
over its days.
"""

from __future__ import annotations

import datetime as dt
import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributo.functions.columns import money
from tributo.functions.ordered import nearest_value

_NEVER = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
_STRETCH = "item_id long, valid_from timestamp, valid_to timestamp, price decimal(24,6), status string"


def _cut_overlaps(versions: pa.Table) -> pa.Table:
    """Stretches of versions that overlap; ``place`` says which of two versions holds (the larger)."""
    rows = sorted(versions.to_pylist(), key=lambda r: r["valid_from"])
    moments = sorted({r["valid_from"] for r in rows} | {r["valid_to"] for r in rows if r["valid_to"]})
    out, begun, running = [], 0, []
    for at, until in zip(moments, [*moments[1:], None]):
        while begun < len(rows) and rows[begun]["valid_from"] <= at:
            heapq.heappush(running, (-rows[begun]["place"], begun))
            begun += 1
        while running and (rows[running[0][1]]["valid_to"] or _NEVER) <= at:
            heapq.heappop(running)
        if running:
            held = rows[running[0][1]]
            out.append({**{c: held[c] for c in ("item_id", "price", "status")}, "valid_from": at, "valid_to": until})
    names = ["item_id", "valid_from", "valid_to", "price", "status"]
    return pa.Table.from_pylist(out, schema=pa.schema([versions.schema.field(n) for n in names]))


def disjoint_versions(item_scd: DataFrame) -> DataFrame:
    """The version that holds at each time, as stretches that don't overlap.

    Of several versions in force the one that began last holds, then the one with the highest price,
    then the one whose status sorts first. Only versions that overlap others are gathered, with those
    that they overlap. An item's versions are sorted in one task.
    """
    live = item_scd.select("item_id", "valid_from", "valid_to", money("price").alias("price"), "status").distinct()
    live = live.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    told = Window.partitionBy("item_id").orderBy("valid_from", "price", F.col("status").desc())
    reach = F.max(F.coalesce("valid_to", F.lit(_NEVER))).over(told.rowsBetween(Window.unboundedPreceding, -1))
    placed = live.withColumn("place", F.row_number().over(told)).withColumn("apart", F.coalesce(F.col("valid_from") >= reach, F.lit(True)))
    placed = placed.withColumn("cluster", F.sum(F.col("apart").cast("int")).over(told.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("alone", F.col("apart") & F.coalesce(F.lead("apart").over(told), F.lit(True)))
    overlapping = placed.where(~F.col("alone")).groupBy("item_id", "cluster").applyInArrow(_cut_overlaps, _STRETCH)
    return placed.where("alone").select(*overlapping.columns).unionByName(overlapping)


def order_line_sale_terms(order_item: DataFrame, item_scd: DataFrame) -> DataFrame:
    """One row per distinct order line with the price and status of its item at ``created_at``.

    Both are NULL, and so is ``price_gap``, if no version was in force. ``is_current`` is ignored, so later
    changes to an item never alter the terms of earlier sales.
    """
    lines = order_item.dropDuplicates().select(
        "item_id", F.struct(F.col("created_at").alias("at"), F.lit(1).alias("is_line")).alias("moment"),
        F.struct("order_id", "order_item_id", "unit_price").alias("line"),
    )
    terms = disjoint_versions(item_scd).select(
        "item_id", F.struct(F.col("valid_from").alias("at"), F.lit(0).alias("is_line")).alias("moment"), F.struct("price", "status", "valid_to").alias("terms"),
    )
    both = lines.unionByName(terms, allowMissingColumns=True).withColumn("day", F.to_date("moment.at"))
    found = nearest_value(both, ["item_id"], "day", "moment", F.col("terms"), "last").where(F.col("line").isNotNull())
    in_force = F.col("last.valid_to").isNull() | (F.col("last.valid_to") > F.col("moment.at"))
    held = found.withColumn("held", F.when(F.col("last").isNotNull() & in_force, F.col("last")))
    return held.select(
        "line.order_id", "line.order_item_id", "item_id", money("line.unit_price").alias("unit_price"), F.col("held.price").alias("price_at_sale"),
        F.col("held.status").alias("status_at_sale"), (money("line.unit_price") - F.col("held.price")).cast("decimal(24,6)").alias("price_gap"),
    )
