"""Item history jobs: snapshots, the audit table and history checks, plus DuckDB statements."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributo.operators import history, sale_terms
from tributo.session import fresh_dir
from tributo.sources.tables import load_table
from tributo.sources.writer import read_audit, replace_audit_date, replace_audit_dates

SNAPSHOT_DATE = "2025-03-15"


def items_as_of(spark: SparkSession, root: str, snapshot_date: str = SNAPSHOT_DATE) -> DataFrame:
    return history.items_as_of(load_table(spark, root, "item_scd"), snapshot_date)


def items_as_of_range(
    spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2025-03-31"
) -> DataFrame:
    return history.items_as_of_range(load_table(spark, root, "item_scd"), start, end)


def order_line_sale_terms(spark: SparkSession, root: str) -> DataFrame:
    return sale_terms.order_line_sale_terms(load_table(spark, root, "order_item"), load_table(spark, root, "item_scd"))


def snapshot_fingerprint(spark: SparkSession, root: str, snapshot_date: str = SNAPSHOT_DATE) -> DataFrame:
    return history.fingerprint_snapshot(items_as_of(spark, root, snapshot_date))


def rebuild_daily_snapshot(
    item_scd: DataFrame, target: str, snapshot_date: str, run_id: str, inserted_at
) -> None:
    """Replaces one date of the audit table at ``target`` with the versions in force then.

    Other dates are untouched; a rerun changes only ``run_id`` and ``inserted_at``.
    """
    rows = history.audit_rows(history.items_as_of(item_scd, snapshot_date), run_id, inserted_at)
    replace_audit_date(rows, target, snapshot_date)


def daily_item_audit_snapshot(
    spark: SparkSession,
    root: str,
    snapshot_date: str = SNAPSHOT_DATE,
    run_id: str = "run-20250315-01",
    inserted_at: str = "2025-03-16 06:00:00",
    target: str | None = None,
) -> DataFrame:
    """Rebuilds one audit date (in a new table folder unless ``target`` is given) and reads it back."""
    target = target or fresh_dir(spark, "audit_item_daily")
    rebuild_daily_snapshot(
        load_table(spark, root, "item_scd"), target, snapshot_date, run_id, inserted_at
    )
    return read_audit(spark, target).where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))


def _days(start: str, end: str) -> list[str]:
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def completed_dates(spark: SparkSession, target: str) -> set[str]:
    """Dates a backfill into ``target`` has recorded as done."""
    try:
        done = spark.read.parquet(f"{target.rstrip('/')}/_progress")
    except AnalysisException:
        return set()
    return {r.snapshot_date.isoformat() for r in done.select("snapshot_date").distinct().collect()}


def backfill_audit(
    spark: SparkSession,
    item_scd: DataFrame,
    target: str,
    start: str,
    end: str,
    run_id: str,
    inserted_at,
    chunk_days: int = 31,
) -> list[str]:
    """Backfills the audit table for every date of [start, end], resumable after a stop.

    Dates are processed in chunks: one pass over the history per chunk expands every version
    into the chunk's days it covers, and one write replaces those date folders. A chunk's dates
    are recorded under ``_progress`` only after its write finished, so a restarted backfill
    begins at the first date not recorded and a rerun of a finished date rewrites the same rows.
    Returns the dates written by this call.
    """
    done = completed_dates(spark, target)
    todo = [d for d in _days(start, end) if d not in done]
    written = []
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i : i + chunk_days]
        span = history.items_as_of_range(item_scd, chunk[0], chunk[-1]).where(
            F.col("snapshot_date").isin([dt.date.fromisoformat(d) for d in chunk])
        )
        replace_audit_dates(history.audit_rows(span, run_id, inserted_at), target, chunk)
        spark.createDataFrame([(dt.date.fromisoformat(d),) for d in chunk], "snapshot_date date").coalesce(
            1
        ).write.mode("append").parquet(f"{target.rstrip('/')}/_progress")
        written.extend(chunk)
    return written


def audit_snapshot_backfill(
    spark: SparkSession,
    root: str,
    start: str = "2025-01-01",
    end: str = "2025-03-31",
    run_id: str = "backfill-2025q1",
    inserted_at: str = "2025-04-01 06:00:00",
    target: str | None = None,
) -> DataFrame:
    target = target or fresh_dir(spark, "audit_item_daily")
    backfill_audit(spark, load_table(spark, root, "item_scd"), target, start, end, run_id, inserted_at)
    return read_audit(spark, target).where(
        F.col("snapshot_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def snapshot_day_over_day_changes(
    spark: SparkSession, root: str, before: str = "2025-03-14", after: str = "2025-03-15"
) -> DataFrame:
    return history.snapshot_day_over_day_changes(load_table(spark, root, "item_scd"), before, after)


def trim_overlaps(item_scd: DataFrame) -> DataFrame:
    """History with overlaps repaired: a version ends no later than its item's next version starts.

    The next start is found in two levels: within the version's (item, day), and otherwise the
    first start of the item's next day with a start, from a per-item window over one row per
    day. No task sorts an item's whole history.
    """
    rows = item_scd.dropDuplicates().withColumn("_day", F.to_date("valid_from"))
    in_day = Window.partitionBy("item_id", "_day").orderBy("valid_from")
    days = (
        rows.groupBy("item_id", "_day")
        .agg(F.min("valid_from").alias("_first"))
        .withColumn("_next_day_first", F.lead("_first").over(Window.partitionBy("item_id").orderBy("_day")))
        .select("item_id", "_day", "_next_day_first")
    )
    nxt = F.coalesce(F.col("_next_in_day"), F.col("_next_day_first"))
    return (
        rows.withColumn("_next_in_day", F.lead("valid_from").over(in_day))
        .join(days, ["item_id", "_day"])
        .withColumn(
            "valid_to",
            F.when(nxt.isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > nxt)), nxt).otherwise(
                F.col("valid_to")
            ),
        )
        .drop("_day", "_next_in_day", "_next_day_first")
    )


def snapshot_rerun_diff(
    spark: SparkSession, root: str, snapshot_date: str = SNAPSHOT_DATE
) -> DataFrame:
    """Items whose audit rows change when a date is rerun after the history's overlaps are repaired.

    The first run reads the history as landed; the rerun reads it with overlapping versions
    trimmed. Both runs are written to the same audit table, one after the other, and the first
    run's rows are kept aside in their own folder for the comparison.
    """
    scd = load_table(spark, root, "item_scd")
    target = fresh_dir(spark, "audit_item_daily")
    first_copy = fresh_dir(spark, "audit_first_run")
    rebuild_daily_snapshot(scd, target, snapshot_date, "run-1", "2025-03-16 06:00:00")
    read_audit(spark, target).write.mode("overwrite").parquet(first_copy)
    rebuild_daily_snapshot(trim_overlaps(scd), target, snapshot_date, "run-2", "2025-03-17 06:00:00")
    before = spark.read.parquet(first_copy)
    after = read_audit(spark, target)
    return history.snapshot_rerun_diff(before, after)


def item_history_health(spark: SparkSession, root: str) -> DataFrame:
    return history.item_history_health(load_table(spark, root, "item_scd"))


def item_current_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return history.item_current_state_mismatch(
        load_table(spark, root, "item"), load_table(spark, root, "item_scd")
    )


def _cutoff_sql(d: str) -> str:
    return f"(TIMESTAMP '{d} 23:59:59' AT TIME ZONE 'America/Sao_Paulo')"


_IN_FORCE_SQL = """
SELECT DATE '{d}' AS snapshot_date, item_id, seller_id, category_id, price, status
FROM (SELECT DISTINCT * FROM item_scd)
WHERE valid_from <= {c} AND (valid_to IS NULL OR valid_to > {c})
"""

ITEMS_AS_OF_SQL = _IN_FORCE_SQL.format(d=SNAPSHOT_DATE, c=_cutoff_sql(SNAPSHOT_DATE))

ITEMS_AS_OF_RANGE_SQL = """
SELECT d.snapshot_date, s.item_id, s.seller_id, s.category_id, s.price, s.status
FROM (SELECT DISTINCT * FROM item_scd) s
JOIN (SELECT CAST(x AS DATE) AS snapshot_date,
             (CAST(CAST(x AS DATE) AS VARCHAR) || ' 23:59:59')::TIMESTAMP
                 AT TIME ZONE 'America/Sao_Paulo' AS cutoff
      FROM generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY) t(x)) d
  ON s.valid_from <= d.cutoff AND (s.valid_to IS NULL OR s.valid_to > d.cutoff)
"""

SNAPSHOT_FINGERPRINT_SQL = f"""
SELECT *, sha256('{{"item_id":' || COALESCE(item_id::VARCHAR, 'null')
          || ',"seller_id":' || COALESCE(seller_id::VARCHAR, 'null')
          || ',"category_id":' || COALESCE(category_id::VARCHAR, 'null')
          || ',"price":"' || CAST(CAST(price AS DECIMAL(24,6)) AS VARCHAR)
          || '","status":' || to_json(status)::VARCHAR
          || ',"snapshot_date":"' || strftime(snapshot_date, '%Y-%m-%d') || '"}}') AS row_hash
FROM ({ITEMS_AS_OF_SQL})
"""

SNAPSHOT_DAY_OVER_DAY_CHANGES_SQL = f"""
WITH b AS (SELECT DISTINCT item_id, seller_id, category_id, price, status
           FROM ({_IN_FORCE_SQL.format(d='2025-03-14', c=_cutoff_sql('2025-03-14'))})),
     a AS (SELECT DISTINCT item_id, seller_id, category_id, price, status
           FROM ({_IN_FORCE_SQL.format(d='2025-03-15', c=_cutoff_sql('2025-03-15'))})),
     nb AS (SELECT item_id, COUNT(*) AS n FROM b GROUP BY 1),
     na AS (SELECT item_id, COUNT(*) AS n FROM a GROUP BY 1),
     nc AS (SELECT item_id, COUNT(*) AS n FROM (SELECT * FROM a INTERSECT SELECT * FROM b) GROUP BY 1),
     ids AS (SELECT item_id FROM nb UNION SELECT item_id FROM na)
SELECT ids.item_id,
       CASE WHEN nb.n IS NULL THEN 'ADDED' WHEN na.n IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
         AS change_type,
       COALESCE(nb.n, 0) AS versions_before, COALESCE(na.n, 0) AS versions_after
FROM ids LEFT JOIN nb USING (item_id) LEFT JOIN na USING (item_id) LEFT JOIN nc USING (item_id)
WHERE NOT (COALESCE(nb.n, 0) = COALESCE(nc.n, 0) AND COALESCE(na.n, 0) = COALESCE(nc.n, 0))
"""

ITEM_HISTORY_HEALTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM item_scd),
n AS (SELECT *, row_number() OVER () AS rid FROM s),
pairs AS (
    SELECT x.item_id, COUNT(*) AS overlapping_pairs
    FROM n x JOIN n y ON x.item_id = y.item_id AND x.rid < y.rid
    WHERE (x.valid_to IS NULL OR x.valid_to > x.valid_from)
      AND (y.valid_to IS NULL OR y.valid_to > y.valid_from)
      AND x.valid_from < COALESCE(y.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
      AND y.valid_from < COALESCE(x.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
    GROUP BY 1
),
c AS (
    SELECT item_id, COUNT(*) AS versions, COUNT(*) FILTER (WHERE is_current) AS current_rows,
           COUNT(*) FILTER (WHERE valid_to IS NULL) AS open_rows
    FROM s GROUP BY 1
)
SELECT c.item_id, versions, COALESCE(overlapping_pairs, 0) AS overlapping_pairs, current_rows,
       open_rows
FROM c LEFT JOIN pairs USING (item_id)
WHERE COALESCE(overlapping_pairs, 0) > 0 OR current_rows <> 1 OR open_rows <> 1
"""

ITEM_CURRENT_STATE_MISMATCH_SQL = """
WITH i AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id
                   ORDER BY updated_at DESC, category_id DESC, price DESC) AS rn FROM item)
    WHERE rn = 1
),
v AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id
                   ORDER BY valid_from DESC, price DESC) AS rn FROM item_scd WHERE valid_to IS NULL)
    WHERE rn = 1
)
SELECT i.item_id, i.seller_id AS item_seller_id, v.seller_id AS scd_seller_id,
       i.category_id AS item_category_id, v.category_id AS scd_category_id,
       i.price AS item_price, v.price AS scd_price, i.status AS item_status, v.status AS scd_status
FROM i LEFT JOIN v USING (item_id)
WHERE v.item_id IS NULL OR i.seller_id IS DISTINCT FROM v.seller_id
   OR i.category_id IS DISTINCT FROM v.category_id OR i.price IS DISTINCT FROM v.price
   OR i.status IS DISTINCT FROM v.status
"""

_AUDIT_HASH = """sha256('{"item_id":' || COALESCE(item_id::VARCHAR, 'null')
          || ',"seller_id":' || COALESCE(seller_id::VARCHAR, 'null')
          || ',"category_id":' || COALESCE(category_id::VARCHAR, 'null')
          || ',"price":"' || CAST(CAST(price AS DECIMAL(24,6)) AS VARCHAR)
          || '","status":' || to_json(status)::VARCHAR
          || ',"snapshot_date":"' || strftime(snapshot_date, '%Y-%m-%d') || '"}')"""

DAILY_ITEM_AUDIT_SNAPSHOT_SQL = f"""
SELECT snapshot_date, item_id, seller_id, category_id, price, status, 'run-20250315-01' AS run_id,
       TIMESTAMP '2025-03-16 06:00:00' AS inserted_at, {_AUDIT_HASH} AS row_hash
FROM ({ITEMS_AS_OF_SQL})
"""

AUDIT_SNAPSHOT_BACKFILL_SQL = f"""
SELECT snapshot_date, item_id, seller_id, category_id, price, status, 'backfill-2025q1' AS run_id,
       TIMESTAMP '2025-04-01 06:00:00' AS inserted_at, {_AUDIT_HASH} AS row_hash
FROM ({ITEMS_AS_OF_RANGE_SQL})
"""

ORDER_LINE_SALE_TERMS_SQL = """
WITH line AS (SELECT *, row_number() OVER () AS line FROM (SELECT DISTINCT * FROM order_item))
SELECT order_id, order_item_id, l.item_id, unit_price, price AS price_at_sale, v.status AS status_at_sale, unit_price - price AS price_gap
FROM line l LEFT JOIN item_scd v ON v.item_id = l.item_id AND valid_from <= l.created_at AND (valid_to IS NULL OR valid_to > l.created_at)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY valid_from DESC, price DESC, v.status) = 1
"""
