"""Builds and writes the analytical star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.operators.marts import FACT_PARTITIONS, star_schema
from tributo.session import fresh_dir
from tributo.sources.tables import load_tables

STAR_INPUTS = (
    "category", "party", "item_scd", "purchase_order", "order_item", "payment", "invoice",
    "invoice_item", "tax_calculation",
)


def write_star_schema(tables: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Writes every star table under ``target``; facts are partitioned by month."""
    paths = {}
    for name, df in star_schema(tables).items():
        path = f"{target.rstrip('/')}/{name}"
        writer = df
        if name in FACT_PARTITIONS:
            # Range partitioning on (month, first key) splits a busy month across tasks while
            # each task still writes into only one or two month folders.
            writer = df.withColumn("month", F.trunc(F.col(FACT_PARTITIONS[name]), "MM"))
            key = df.columns[0]
            (
                writer.repartitionByRange("month", key)
                .sortWithinPartitions("month", key)
                .write.mode("overwrite")
                .partitionBy("month")
                .parquet(path)
            )
        else:
            writer.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def star_schema_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the star schema (to a new folder unless ``target`` is given); one row per table
    with its kind, written row count and column count."""
    target = target or fresh_dir(spark, "star")
    paths = write_star_schema(load_tables(spark, root, STAR_INPUTS), target)
    parts = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.lit("fact" if name.startswith("f_") else "dimension").alias("kind"),
                "rows",
                F.lit(len(df.columns)).alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
