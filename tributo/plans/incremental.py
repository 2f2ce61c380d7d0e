"""Incremental maintenance: the latest order per id, the per-order reconciliation and the item history.

All stores take batches of newly arrived rows. A batch is merged once: its id is recorded in
the store's commit log, so replaying it (after a crash or by mistake) changes nothing. Raw
rows are kept per batch, and only the orders a batch touches are recomputed; payments or
invoices that arrive before their order wait in the raw store and count when it arrives.

Order ids rise over time, so both the order table and the raw rows are laid out in blocks of ids:
a batch reads and rewrites the blocks of its own orders, however long the history grows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.functions.columns import latest_per_key
from tributo.operators.history import item_versions, versioned_changes
from tributo.operators.reconciliation import order_reconciliation
from tributo.sources.schemas import TABLE_DDL
from tributo.sources.versioned import VersionedTable, part_text

ORDER_COLUMNS = ("order_id", "customer_id", "seller_id", "order_status", "created_at", "updated_at")
RECON_COLUMNS = (
    "order_id", "order_date", "seller_id", "customer_id", "total_paid", "total_invoiced", "diff",
    "abs_diff", "is_discrepant",
)
ORDERS_PER_BLOCK = 1_000_000
# The stored reconciliation also keeps its partition, the order month.
RECON_DDL = (
    "order_id BIGINT, order_date DATE, seller_id BIGINT, customer_id BIGINT, "
    "total_paid DECIMAL(24,6), total_invoiced DECIMAL(24,6), diff DECIMAL(24,6), "
    "abs_diff DECIMAL(24,6), is_discrepant INT, order_month DATE"
)


def order_block() -> Column:
    return F.expr(f"order_id DIV {ORDERS_PER_BLOCK}")


def latest_order_rows(orders: DataFrame) -> DataFrame:
    """One row per order_id: latest updated_at, then latest created_at, then the largest
    order_status, customer_id and seller_id (NULL lowest)."""
    return latest_per_key(
        orders.select(*ORDER_COLUMNS),
        ["order_id"],
        [
            F.col("updated_at").desc(),
            F.col("created_at").desc(),
            F.col("order_status").desc_nulls_last(),
            F.col("customer_id").desc_nulls_last(),
            F.col("seller_id").desc_nulls_last(),
        ],
    )


def order_store(spark: SparkSession, path: str) -> VersionedTable:
    """The latest order rows, partitioned by block of ids."""
    return VersionedTable(spark, path, TABLE_DDL["purchase_order"], partition_by=order_block())


def merge_latest_orders(spark: SparkSession, path: str, batch: DataFrame, batch_id: str) -> bool:
    """Merges a batch of order rows into the stored table (a new version); False if already merged."""
    store = order_store(spark, path)
    if store.has_batch(batch_id):
        return False
    blocks = store.part_values(batch)
    store.commit(latest_order_rows(store.read(blocks).unionByName(batch.select(*ORDER_COLUMNS))), batch_id, blocks)
    return True


def recon_store(spark: SparkSession, root: str) -> VersionedTable:
    """The stored reconciliation, partitioned by order month: a batch rewrites only the months
    of the orders it touches."""
    return VersionedTable(spark, f"{root.rstrip('/')}/recon", RECON_DDL, partition_by="order_month")


def stored_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return recon_store(spark, root).read().select(*RECON_COLUMNS)


def _raw(spark: SparkSession, root: str, name: str, batches: DataFrame, blocks: list[int]) -> DataFrame:
    """The landed rows of the given batches, read from the given blocks of order ids only."""
    ddl = TABLE_DDL[name]
    try:
        rows = spark.read.schema(f"{ddl}, batch_id STRING, block BIGINT").parquet(f"{root.rstrip('/')}/raw/{name}")
    except AnalysisException:
        return spark.createDataFrame([], ddl)
    return rows.where(F.col("block").isin(blocks)).join(batches, "batch_id", "left_semi").drop("batch_id", "block")


def merge_reconciliation_batch(
    spark: SparkSession,
    root: str,
    batch_id: str,
    purchase_order: DataFrame | None = None,
    payment: DataFrame | None = None,
    invoice: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> bool:
    """Merges one batch of arrived rows into the stored reconciliation under ``root``.

    ``purchase_order``, ``payment`` and ``invoice`` hold the batch's new rows (any may be
    missing). Orders come from the raw store, or from ``orders`` when a maintained order table
    is given instead. Returns False when the batch was merged before.
    """
    store = recon_store(spark, root)
    if store.has_batch(batch_id):
        return False
    touched = []
    for name, df in (("purchase_order", purchase_order), ("payment", payment), ("invoice", invoice)):
        if df is None:
            continue
        landed = f"{root.rstrip('/')}/raw/{name}/batch_id={batch_id}"
        rows = df.select(*[c.split()[0] for c in TABLE_DDL[name].split(", ")]).withColumn("block", order_block())
        rows.write.mode("overwrite").partitionBy("block").parquet(landed)
        touched.append(spark.read.schema("order_id BIGINT").parquet(landed).select("order_id"))
    if not touched:
        return False
    ids = touched[0]
    for t in touched[1:]:
        ids = ids.unionByName(t)
    ids = ids.where(F.col("order_id").isNotNull()).distinct()
    blocks = [r[0] for r in ids.select(order_block()).distinct().collect()]
    merged = store.log().select("batch_id").union(spark.createDataFrame([(batch_id,)], "batch_id STRING"))
    order_rows = orders if orders is not None else _raw(spark, root, "purchase_order", merged, blocks)
    touched_orders = order_rows.join(ids, "order_id", "left_semi")
    fresh = order_reconciliation(
        touched_orders,
        _raw(spark, root, "payment", merged, blocks).join(ids, "order_id", "left_semi"),
        _raw(spark, root, "invoice", merged, blocks).join(ids, "order_id", "left_semi"),
    ).withColumn("order_month", F.trunc("order_date", "MM"))
    # Every version of a touched order names a month its stored row may sit in.
    months = sorted(
        r[0] for r in touched_orders.select(part_text(F.trunc(F.to_date("created_at"), "MM"))).distinct().collect()
    )
    kept = store.read(months).join(ids, "order_id", "left_anti")
    store.commit(kept.unionByName(fresh.select(*kept.columns)), batch_id, months)
    return True


ITEM_CHANGE_COLUMNS = tuple(c.split()[0] for c in TABLE_DDL["item_change"].split(", "))
ITEMS_PER_BLOCK = 1_000_000


def item_change_store(spark: SparkSession, path: str) -> VersionedTable:
    """The standing changes of all items with the version that each starts, in blocks of item ids."""
    block = F.expr(f"item_id DIV {ITEMS_PER_BLOCK}")
    return VersionedTable(spark, path, f"{TABLE_DDL['item_change']}, starts BOOLEAN, ended_at TIMESTAMP", partition_by=block)


def merge_item_changes(spark: SparkSession, path: str, batch: DataFrame, batch_id: str) -> bool:
    """Merges a batch of landed item changes into the stored history; False if it was merged before.

    Changes may land late, repeated or corrected, in any order of batches: the versions of the
    items in a batch are worked out anew from all of their standing changes, so what a late change
    splits, shortens or joins comes out as if it had been there from the start. Other items' rows are
    copied, and blocks without an item of the batch are not read.
    """
    store = item_change_store(spark, path)
    if store.has_batch(batch_id):
        return False
    batch = batch.select(*ITEM_CHANGE_COLUMNS)
    blocks = store.part_values(batch)
    stored, ids = store.read(blocks), batch.select("item_id").distinct()
    known = stored.join(ids, "item_id", "left_semi").select(*ITEM_CHANGE_COLUMNS)
    fresh = versioned_changes(known.unionByName(batch))
    kept = stored.join(ids, "item_id", "left_anti")
    store.commit(kept.unionByName(fresh.select(*kept.columns)), batch_id, blocks)
    return True


def stored_item_history(spark: SparkSession, path: str) -> DataFrame:
    """The type 2 history after all merged batches."""
    return item_versions(item_change_store(spark, path).read())
