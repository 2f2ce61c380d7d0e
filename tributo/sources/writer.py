"""Writers for the warehouse layout and the item audit table.

Fact tables are stored partitioned by a business date, one folder per date, with rows sorted
by their key inside each file so that Parquet row-group statistics skip most of a file for a
key lookup. Rows are range-partitioned on (date, key) before the write: a busy date is split
across several tasks, and each task writes to only a few date folders.

The audit table is replaced one date at a time: the run overwrites exactly that date's folder,
so a run whose snapshot is empty still clears the date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.sources.schemas import AUDIT_ITEM_DAILY_DDL, CLUSTER_KEYS, PARTITION_DATE

PARTITION_COLUMN = "partition_date"
AUDIT_PARTITION = "snapshot_date"


def with_layout_columns(df: DataFrame, name: str) -> DataFrame:
    """Adds the partition date, and a zero discount when the input has no discount column."""
    if name == "order_item" and "discount_amount" not in df.columns:
        df = df.withColumn("discount_amount", F.lit(0).cast("decimal(18,2)"))
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(PARTITION_DATE[name])))


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Writes one fact table under ``root/name``, partitioned by its business date.

    The table is created when absent. With ``mode="overwrite"`` only the dates present in
    ``df`` are replaced; other dates stay as they are.
    """
    keys = CLUSTER_KEYS[name]
    path = f"{root.rstrip('/')}/{name}"
    laid_out = with_layout_columns(df, name)
    (
        laid_out.repartitionByRange(PARTITION_COLUMN, *keys)
        .sortWithinPartitions(PARTITION_COLUMN, *keys)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    return path


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def audit_partition_path(target: str, snapshot_date: str) -> str:
    return f"{target.rstrip('/')}/{AUDIT_PARTITION}={snapshot_date}"


def replace_audit_date(rows: DataFrame, target: str, snapshot_date: str) -> None:
    """Replaces the audit table's rows of one date with ``rows`` (a static partition overwrite).

    ``rows`` must hold only that date. Writing an empty frame leaves the date empty.
    """
    (
        rows.drop(AUDIT_PARTITION)
        .sortWithinPartitions("item_id")
        .write.mode("overwrite")
        .parquet(audit_partition_path(target, snapshot_date))
    )


def replace_audit_dates(rows: DataFrame, target: str, dates: Iterable[str]) -> None:
    """Replaces several dates at once: one write for the dates that have rows, and an empty
    overwrite for each date of ``dates`` that has none."""
    dates = list(dates)
    present = {
        r[0].isoformat()
        for r in rows.select(AUDIT_PARTITION).distinct().collect()
    }
    (
        rows.repartitionByRange(AUDIT_PARTITION, "item_id")
        .sortWithinPartitions(AUDIT_PARTITION, "item_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(AUDIT_PARTITION)
        .parquet(target)
    )
    for d in dates:
        if d not in present:
            replace_audit_date(rows.limit(0), target, d)


def read_audit(spark: SparkSession, target: str) -> DataFrame:
    """The audit table with its declared schema (the date comes from the folder names)."""
    return (
        spark.read.schema(AUDIT_ITEM_DAILY_DDL)
        .option("basePath", target)
        .parquet(target)
        .select(*[f.split()[0] for f in AUDIT_ITEM_DAILY_DDL.split(", ")])
    )
