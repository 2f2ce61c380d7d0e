"""Reports each alert the moment its SLA runs out unresolved, from the stream of alert responses.

The watch keeps one row per alert id: the response that decides so far, with its deadline. Each micro-batch
merges the landed responses into that table and appends an event for every alert whose standing changed. A
micro-batch runs at every trigger, with or without new rows, and reports what fell due since the last events,
so a breach is reported when it falls due. A response that lands late and decides anew corrects a reported
breach or withdraws it by a further event. Events and rows are written under their micro-batch's number, so
one that is repeated after a stop neither loses nor repeats an event.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributo.functions.columns import iso_instant, latest_per_key
from tributo.operators.alerts import flatten_alerts
from tributo.sources.alert_landing import body_outcome
from tributo.sources.versioned import NO_VALUE, VersionedTable

BREACH_COLUMNS = ("alert_id", "due_at", "impact_level", "assigned_to_name", "monetary_exposure")
# ``turn`` is the micro-batch that reported the event and ``clock_us`` its time.
EVENT_DDL = (
    "response_id STRING, turn BIGINT, clock_us BIGINT, breached BOOLEAN, alert_id STRING, due_us BIGINT, impact_level STRING, "
    "assigned_to_name STRING, monetary_exposure DOUBLE"
)
WATCH_DDL = (
    "response_id STRING, attempt INT, fetched_us BIGINT, http_status INT, body STRING, due_us BIGINT, met BOOLEAN, "
    "alert_id STRING, impact_level STRING, assigned_to_name STRING, monetary_exposure DOUBLE"
)
WATCH_BLOCKS = 64
_ORDER = ["attempt", "fetched_us", "http_status", "body"]
_REPORTED = ["alert_id", "impact_level", "assigned_to_name", "monetary_exposure"]


def deadlines(responses: DataFrame) -> DataFrame:
    """Responses that can decide an alert, with its deadline and whether it was resolved by then.

    Without a deadline (``due_us`` is NULL) an alert never falls due: a 404, a payload that is no alert, or one
    without a date of creation or SLA hours.
    """
    deciding = responses.where(F.col("http_status").isin(200, 404)).withColumnRenamed("alert_id", "response_id")
    payload = F.when((F.col("http_status") == 200) & (body_outcome("body") == "ok"), F.col("body"))
    flat = flatten_alerts(deciding, payload, keep=("response_id", "attempt", "fetched_at", "http_status", "body"))
    due = F.unix_micros(iso_instant("creation_date")) + F.col("sla_hours").cast("bigint") * 3_600_000_000
    return flat.select(
        "response_id", "attempt", F.unix_micros("fetched_at").alias("fetched_us"), "http_status", F.coalesce("body", F.lit("")).alias("body"),
        due.alias("due_us"), F.coalesce(F.unix_micros(iso_instant("resolution_date")) <= due, F.lit(False)).alias("met"), *_REPORTED,
    )


def watched_alerts(spark: SparkSession, out_path: str) -> VersionedTable:
    """The deciding response of every alert so far, in blocks by a checksum of its id."""
    return VersionedTable(spark, f"{out_path.rstrip('/')}/_alerts", WATCH_DDL, partition_by=F.crc32("response_id") % WATCH_BLOCKS)


def _breach(clock_us: int) -> Column:
    """What is to be told of an alert at a time: its breach, or NULL."""
    return F.when(~F.col("met") & (F.col("due_us") < clock_us), F.struct("due_us", *_REPORTED))


def _last_told(spark: SparkSession, out_path: str, turn: int) -> int:
    """The time of the last events before ``turn``. Alerts due before it have been told, and no others."""
    try:
        events = spark.read.schema(EVENT_DDL).parquet(out_path)
    except AnalysisException:
        return 0
    return events.where(F.col("turn") < turn).agg(F.max("clock_us")).first()[0] or 0


def watch_batch(spark: SparkSession, out_path: str, responses: DataFrame, turn: int, clock_us: int) -> None:
    """Merges one micro-batch of landed responses and appends the events that it and the clock bring about.

    The events are written before the merge is recorded, so a micro-batch that stopped in between writes them anew.
    """
    alerts, batch_id = watched_alerts(spark, out_path), f"{turn:010d}"
    if alerts.has_batch(batch_id):
        return
    told_us = _last_told(spark, out_path, turn)
    clock_us = max(clock_us, told_us)
    responses = responses.where(F.col("http_status").isin(200, 404))
    blocks = alerts.part_values(responses.select(F.col("alert_id").alias("response_id")))
    # Of the blocks without a new response only what fell due since the last events is read.
    others = alerts.read([b for b in (*map(str, range(WATCH_BLOCKS)), NO_VALUE) if b not in blocks])
    standing = others.where(F.col("due_us").between(told_us, clock_us - 1)).withColumn("told", _breach(told_us))
    if blocks:
        rows = alerts.read(blocks).withColumn("told", _breach(told_us)).unionByName(deadlines(responses), allowMissingColumns=True)
        first = F.min(F.struct(*_ORDER, "due_us", "met", *_REPORTED)).alias("first")
        merged = rows.groupBy("response_id").agg(first, F.max("told").alias("told")).select("response_id", "first.*", "told").persist()
        standing = standing.unionByName(merged)
    events = standing.withColumn("now", _breach(clock_us)).where(~F.col("now").eqNullSafe(F.col("told"))).select(
        "response_id", F.lit(turn).cast("bigint").alias("turn"), F.lit(clock_us).cast("bigint").alias("clock_us"),
        F.col("now").isNotNull().alias("breached"), "due_us", *_REPORTED,
    )
    if blocks or not events.isEmpty():
        events.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")
    if blocks:
        alerts.commit(merged.drop("told"), batch_id, blocks)
        merged.unpersist()


def start_breach_watch(
    responses: DataFrame, out_path: str, checkpoint: str, clock: dt.datetime | None = None, available_now: bool = True, every: str = "1 minute",
) -> StreamingQuery:
    """Appends an event to ``out_path`` for every breach, correction and withdrawal.

    ``clock`` is the time at which the watch starts, for replays; left out, it is the machine's. With ``available_now``
    the query ends when all landed rows are merged, else it looks for new rows and due alerts ``every`` so often.
    """
    ahead = 0 if clock is None else int((clock.timestamp() - time.time()) * 1e6)
    spark = responses.sparkSession
    # Spark runs a micro-batch only once some source has moved on. A counter always does; none of its rows pass.
    beat = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load().where("value < 0")
    beat = beat.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in responses.schema])

    def handle(batch: DataFrame, batch_id: int) -> None:
        watch_batch(spark, out_path, batch, batch_id + 1, int(time.time() * 1e6) + ahead)

    writer = responses.unionByName(beat).writeStream.queryName("breach_watch").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def reported_breaches(spark: SparkSession, out_path: str) -> DataFrame:
    """The breaches that stand: of each alert the last event, unless it withdrew the breach."""
    last = latest_per_key(spark.read.schema(EVENT_DDL).parquet(out_path), ["response_id"], [F.col("turn").desc()])
    # ``alert_id`` is the id that the responses were landed under.
    return last.where("breached").select(
        F.col("response_id").alias("alert_id"), F.timestamp_micros("due_us").alias("due_at"), *BREACH_COLUMNS[2:]
    )
