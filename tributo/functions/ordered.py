"""Looks up neighbouring rows in order without sorting all rows of a busy key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_value(
    df: DataFrame, keys: Sequence[str], period: str, order: str, value: Column, name: str, after: bool = False
) -> DataFrame:
    """Adds the last non-null ``value`` among the rows before each one (or the first after it) as ``name``.

    Only rows with the same ``keys`` count, in the order of the column ``order``; rows that tie in it
    must not matter to each other. ``period`` is a column that never falls as ``order`` rises, such as its
    day. Rows are sorted within their key and period; what earlier periods leave behind is carried over
    by one row for each key and period. Keys and period must not be NULL.
    """
    direction = F.desc if after else F.asc
    earlier = (Window.unboundedPreceding, -1)
    near = Window.partitionBy(*keys, period).orderBy(direction(order)).rowsBetween(*earlier)
    far = Window.partitionBy(*keys).orderBy(direction(period)).rowsBetween(*earlier)
    told = df.withColumn("_value", value)
    pick = F.min_by if after else F.max_by
    edges = told.groupBy(*keys, period).agg(pick("_value", F.when(F.col("_value").isNotNull(), F.col(order))).alias("_edge"))
    carried = edges.select(*keys, period, F.last("_edge", ignorenulls=True).over(far).alias("_far"))
    inside = told.withColumn("_near", F.last("_value", ignorenulls=True).over(near)).drop("_value")
    return inside.join(carried, [*keys, period]).withColumn(name, F.coalesce("_near", "_far")).drop("_near", "_far")
