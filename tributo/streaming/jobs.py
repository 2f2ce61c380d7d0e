"""Structured Streaming jobs over landed files.

Every job reads a folder of landed Parquet files as a stream with the table's declared
schema and keeps its results current micro-batch by micro-batch. Progress lives in the
checkpoint folder; each micro-batch is merged under its batch id, and the stores record the
ids they merged, so a restarted query that replays its last micro-batch changes nothing.
No watermark is set: late rows of any age still count.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributo.functions.columns import iso_instant, money_zero
from tributo.operators.alerts import flatten_alerts
from tributo.operators.history import BUSINESS_TZ, end_of_day
from tributo.operators.reconciliation import order_reconciliation
from tributo.operators.tax import taxed_lines
from tributo.plans.incremental import merge_reconciliation_batch, stored_reconciliation
from tributo.sources.alert_landing import body_outcome, deciding_responses
from tributo.sources.schemas import ALERT_COLUMNS, ALERTS_TEXT_DDL, TABLE_DDL
from tributo.sources.versioned import VersionedTable, part_text


def landed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, read with ``name``'s declared schema."""
    reader = spark.readStream.schema(TABLE_DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _columns(name: str) -> list[str]:
    return [c.split()[0] for c in TABLE_DDL[name].split(", ")]


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _raw_rows(
    spark: SparkSession, root: str, name: str, store: VersionedTable, batch_id: str, ddl: str, blocks: list[str] | None = None
) -> DataFrame:
    """The landed rows (of ``blocks`` only, when given) of the batches that ``store`` has merged, and of the given one."""
    try:
        rows = spark.read.schema(f"{ddl}, batch_id STRING, block STRING").parquet(f"{root.rstrip('/')}/raw/{name}")
    except AnalysisException:
        return spark.createDataFrame([], ddl)
    if blocks is not None:
        rows = rows.where(F.col("block").isin(blocks))
    batches = store.log().select("batch_id").union(spark.createDataFrame([(batch_id,)], "batch_id STRING"))
    return rows.join(batches, "batch_id", "left_semi").drop("batch_id", "block")


def _land_raw(batch: DataFrame, root: str, name: str, batch_id: str, block: Column | None = None) -> DataFrame:
    """Writes a batch's rows as they came, in one folder for each ``block`` if given."""
    path = f"{root.rstrip('/')}/raw/{name}/batch_id={batch_id}"
    if block is None:
        batch.write.mode("overwrite").parquet(path)
    else:
        batch.withColumn("block", part_text(block)).write.mode("overwrite").partitionBy("block").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


# Payments and invoices reconciled per order.


def start_payment_reconciliation(
    payments: DataFrame, invoices: DataFrame, orders: DataFrame, root: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Reconciles streamed payments and invoices against the order table, per micro-batch.

    The two streams are unioned into one, so one query owns the store. Each micro-batch lands
    its raw rows and recomputes only the orders it touches (see ``merge_reconciliation_batch``).
    """
    pay_cols, inv_cols = _columns("payment"), _columns("invoice")
    events = payments.withColumn("_kind", F.lit("payment")).unionByName(
        invoices.withColumn("_kind", F.lit("invoice")), allowMissingColumns=True
    )
    spark = payments.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_reconciliation_batch(
            spark,
            root,
            f"stream-{batch_id:010d}",
            payment=batch.where(F.col("_kind") == "payment").select(*pay_cols),
            invoice=batch.where(F.col("_kind") == "invoice").select(*inv_cols),
            orders=orders,
        )

    return _start(events, handle, checkpoint, available_now, "payment_reconciliation")


def payment_reconciliation_result(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    """The maintained reconciliation; orders no payment or invoice has touched yet show zeros."""
    stored = stored_reconciliation(spark, root)
    untouched = orders.join(stored.select("order_id"), "order_id", "left_anti")
    zeros = order_reconciliation(
        untouched,
        spark.createDataFrame([], TABLE_DDL["payment"]),
        spark.createDataFrame([], TABLE_DDL["invoice"]),
    )
    return stored.unionByName(zeros).select(
        "order_id", "total_paid", "total_invoiced", "diff", "abs_diff", "is_discrepant"
    )


# Alerts upserted from detail responses, with their daily flow.

ALERT_STORE_DDL = f"response_id STRING, {ALERTS_TEXT_DDL}"
FLOW_DDL = "day DATE, created_cnt BIGINT, resolved_cnt BIGINT"
ALERT_BLOCKS = 64


def _alert_block(alert_id: str) -> Column:
    return F.crc32(F.col(alert_id)) % ALERT_BLOCKS


def alert_store(spark: SparkSession, root: str) -> VersionedTable:
    """The alerts by the id that their responses landed under, in blocks by a checksum of it."""
    return VersionedTable(spark, f"{root.rstrip('/')}/alerts", ALERT_STORE_DDL, partition_by=_alert_block("response_id"))


def flow_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/alert_flow", FLOW_DDL)


def _day_counts(alerts: DataFrame, sign: int) -> DataFrame:
    created = alerts.select(F.to_date(iso_instant("creation_date")).alias("day"), F.lit(sign).alias("c"), F.lit(0).alias("r"))
    resolved = alerts.select(F.to_date(iso_instant("resolution_date")).alias("day"), F.lit(0).alias("c"), F.lit(sign).alias("r"))
    return created.unionByName(resolved).where(F.col("day").isNotNull())


def merge_alert_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> None:
    """Upserts the alerts decided by the responses of one batch, and moves the daily flow.

    Per alert id touched by the batch, all of its responses so far are ranked again, so a
    lower attempt that lands late replaces a decision made from a higher one. Alerts and landed
    responses lie in blocks, and blocks without an alert of the batch are neither read nor written. The flow table
    moves by the difference between the touched alerts' old and new rows; it is committed
    before the alerts, so a replay after a crash between the two never counts twice.
    """
    alerts, flow = alert_store(spark, root), flow_store(spark, root)
    if alerts.has_batch(batch_id):
        return
    ddl = TABLE_DDL["alert_responses"]
    landed = _land_raw(batch.select(*_columns("alert_responses")), root, "alert_responses", batch_id, _alert_block("alert_id"))
    ids = landed.select("alert_id").distinct()
    blocks = sorted(r[0] for r in ids.select(part_text(_alert_block("alert_id"))).distinct().collect())
    responses = _raw_rows(spark, root, "alert_responses", alerts, batch_id, ddl, blocks).join(ids, "alert_id", "left_semi")
    decided = deciding_responses(responses)
    fresh = flatten_alerts(
        decided.where((F.col("http_status") == 200) & (body_outcome("body") == "ok")).withColumnRenamed(
            "alert_id", "response_id"
        ),
        F.col("body"),
        keep=("response_id",),
    )
    before = alerts.read(blocks)
    old_touched = before.join(ids.withColumnRenamed("alert_id", "response_id"), "response_id", "left_semi")
    if not flow.has_batch(batch_id):
        delta = _day_counts(fresh, 1).unionByName(_day_counts(old_touched, -1))
        moved = (
            flow.read().select("day", F.col("created_cnt").alias("c"), F.col("resolved_cnt").alias("r"))
            .unionByName(delta)
            .groupBy("day")
            .agg(F.sum("c").cast("bigint").alias("created_cnt"), F.sum("r").cast("bigint").alias("resolved_cnt"))
            .where((F.col("created_cnt") != 0) | (F.col("resolved_cnt") != 0))
        )
        flow.commit(moved, batch_id)
    kept = before.join(ids.withColumnRenamed("alert_id", "response_id"), "response_id", "left_anti")
    alerts.commit(kept.unionByName(fresh), batch_id, blocks)


def start_alert_ingest(responses: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = responses.sparkSession
    return _start(
        responses,
        lambda batch, batch_id: merge_alert_batch(spark, root, batch, f"stream-{batch_id:010d}"),
        checkpoint,
        available_now,
        "alert_ingest",
    )


def ingested_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alert_store(spark, root).read().select(*ALERT_COLUMNS)


def alert_flow(spark: SparkSession, root: str) -> DataFrame:
    """Daily created and resolved counts with the running backlog over all days so far."""
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flow_store(spark, root).read().withColumn(
        "backlog_open", F.sum(F.col("created_cnt") - F.col("resolved_cnt")).over(running).cast("bigint")
    )


# End-of-day item snapshot kept current from streamed history rows.


def start_item_snapshot(
    versions: DataFrame, snapshot_date, out_path: str, checkpoint: str, tz: str = BUSINESS_TZ,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends each newly seen version in force at the end of ``snapshot_date`` to ``out_path``.

    Repeats are removed by streaming deduplication over the whole row, whose state holds only
    the versions in force on that date. The file sink commits each micro-batch exactly once.
    """
    d = F.lit(snapshot_date).cast("date")
    cutoff = end_of_day(d, tz)
    in_force = versions.where(
        (F.col("valid_from") <= cutoff) & (F.col("valid_to").isNull() | (F.col("valid_to") > cutoff))
    ).dropDuplicates()
    rows = in_force.select(
        d.alias("snapshot_date"), "item_id", "seller_id", "category_id",
        F.col("price").cast("decimal(24,6)").alias("price"), "status",
    )
    writer = rows.writeStream.queryName("item_snapshot").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Monthly tax totals per jurisdiction kept from streamed tax rows.

CONTRIB_DDL = (
    "invoice_id BIGINT, month DATE, jurisdiction STRING, tax_rows BIGINT, "
    "net_amount DECIMAL(24,6), tax_amount DECIMAL(24,6)"
)


def contribution_store(spark: SparkSession, root: str) -> VersionedTable:
    """Per-invoice contributions, partitioned by issue month: a micro-batch rewrites only the
    months named by the issued headers of the invoices it touches."""
    return VersionedTable(spark, f"{root.rstrip('/')}/tax_contributions", CONTRIB_DDL, partition_by="month")


def merge_tax_batch(
    spark: SparkSession, root: str, batch: DataFrame, batch_id: str, invoice: DataFrame, invoice_item: DataFrame
) -> None:
    """Recomputes the per-invoice contributions of the invoices a batch touches.

    Touched are the batch's invoices and the invoices whose landed tax rows did not match a line
    and an issued header yet but now have an issued header, so rows waiting for their header or
    line count once those arrive. Totals are the sum of the contributions.
    """
    store = contribution_store(spark, root)
    if store.has_batch(batch_id):
        return
    ddl = TABLE_DDL["tax_calculation"]
    landed = _land_raw(batch.select(*_columns("tax_calculation")), root, "tax_calculation", batch_id)
    all_rows = _raw_rows(spark, root, "tax_calculation", store, batch_id, ddl)
    before = store.read()
    issued = invoice.where(F.col("invoice_status") == "ISSUED").select("invoice_id").distinct()
    # Invoices whose tax rows matched nothing so far are looked at again only once an issued
    # header for them exists; rows of invoices never issued stay aside without cost.
    waiting = (
        all_rows.select("invoice_id").distinct()
        .join(before.select("invoice_id").distinct(), "invoice_id", "left_anti")
        .join(issued, "invoice_id", "left_semi")
    )
    ids = landed.select("invoice_id").unionByName(waiting).distinct()
    lines = taxed_lines(
        invoice.join(ids, "invoice_id", "left_semi"),
        invoice_item.join(ids, "invoice_id", "left_semi"),
        all_rows.join(ids, "invoice_id", "left_semi"),
    )
    fresh = lines.groupBy(
        "invoice_id",
        F.trunc("issue_date", "MM").alias("month"),
        F.coalesce("jurisdiction", F.lit("UNK")).alias("jurisdiction"),
    ).agg(
        F.count(F.lit(1)).alias("tax_rows"),
        F.sum("net_amount").cast("decimal(24,6)").alias("net_amount"),
        F.sum("tax_amount").cast("decimal(24,6)").alias("tax_amount"),
    )
    # Every contribution of a touched invoice, old or new, comes from one of its issued headers.
    months = sorted(
        r[0]
        for r in invoice.where(F.col("invoice_status") == "ISSUED")
        .join(ids, "invoice_id", "left_semi")
        .select(part_text(F.trunc("issue_date", "MM")))
        .distinct()
        .collect()
    )
    kept = store.read(months).join(ids, "invoice_id", "left_anti")
    store.commit(kept.unionByName(fresh.select(*kept.columns)), batch_id, months)


def start_jurisdiction_tax_totals(
    taxes: DataFrame, invoice: DataFrame, invoice_item: DataFrame, root: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    spark = taxes.sparkSession
    return _start(
        taxes,
        lambda batch, batch_id: merge_tax_batch(spark, root, batch, f"stream-{batch_id:010d}", invoice, invoice_item),
        checkpoint,
        available_now,
        "jurisdiction_tax_totals",
    )


def jurisdiction_tax_totals(spark: SparkSession, root: str) -> DataFrame:
    return (
        contribution_store(spark, root)
        .read()
        .groupBy("month", "jurisdiction")
        .agg(
            F.sum("tax_rows").cast("bigint").alias("tax_rows"),
            F.coalesce(F.sum("net_amount"), money_zero()).cast("decimal(24,6)").alias("net_amount"),
            F.coalesce(F.sum("tax_amount"), money_zero()).cast("decimal(24,6)").alias("tax_amount"),
        )
    )
