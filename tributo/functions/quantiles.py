"""Exact percentiles with linear interpolation, without sorting or holding every value in one task.

For rank r = (n - 1) * p / 100 the result is v[floor(r)] + (v[ceil(r)] - v[floor(r)]) * frac(r)
over the sorted non-NULL values. Distinct values are counted and range-partitioned, so each
partition holds a run of the sorted order. The partitions' totals tell where each rank lies, and
a running count inside just those partitions finds its value. The same steps run at every size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributo.session import fresh_dir


def exact_percentiles(df: DataFrame, column: str, ps: Sequence[float]) -> dict[float, float]:
    """``{p: value}`` for each percentile ``p`` (0-100) of ``column``; 0.0 for every p without values."""
    spark = df.sparkSession
    path = fresh_dir(spark, "percentiles")
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    # Written once, so that the partitions' bounds stay the same for both passes.
    (
        values.groupBy("x").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("x")
        .withColumn("part", F.spark_partition_id()).write.parquet(path)
    )
    runs = spark.read.parquet(path)
    totals = runs.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    count = sum(r.n for r in totals)
    if not count:
        return {p: 0.0 for p in ps}

    places: dict[int, tuple[int, int]] = {}
    for rank in sorted({f((count - 1) * p / 100.0) for p in ps for f in (math.floor, math.ceil)}):
        before = 0
        for r in totals:
            if rank < before + r.n:
                places[rank] = (r.part, rank - before)
                break
            before += r.n
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("x"))
    near = runs.where(F.col("part").isin(sorted({part for part, _ in places.values()}))).withColumn("upto", upto)
    found = near.agg(*[
        F.min(F.when((F.col("part") == part) & (F.col("upto") > at), F.col("x"))).alias(f"r{rank}")
        for rank, (part, at) in places.items()
    ]).first()
    out = {}
    for p in ps:
        rank = (count - 1) * p / 100.0
        low, high = found[f"r{math.floor(rank)}"], found[f"r{math.ceil(rank)}"]
        out[p] = low + (high - low) * (rank - math.floor(rank))
    return out
