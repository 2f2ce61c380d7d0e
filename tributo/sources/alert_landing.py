"""Landed responses of the compliance alert API: the id listing and the deciding detail response.

The API was called page by page for the list of alert ids and once per id for its detail,
with retries; every call is landed as a row. These jobs replay the extractor's decisions over
those rows:

* a list page counts through its lowest successful (200) attempt, and the listing ends before
  the first page whose id array is empty or unreadable;
* per listed id, the first response that is a 200 or a 404 (by attempt, then fetch time)
  decides, and everything else about that id is ignored.

A needed list page with no successful attempt fails the job. The check is an expression
evaluated by the executors, so no page is pulled to the driver to look at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributo.functions.columns import json_document, json_envelope, latest_per_key

# Width of a block of list offsets in the two-level position count (offsets step by 50).
OFFSET_BLOCK = 50_000


def _page_ids(body: str | Column = "body") -> Column:
    v = json_document(json_envelope(body))
    return F.when(
        F.schema_of_variant(F.try_variant_get(v, "$.data", "variant")).startswith("ARRAY"),
        F.try_variant_get(v, "$.data", "array<string>"),
    )


def list_pages(alert_pages: DataFrame) -> DataFrame:
    """One row per list page offset, with the ids of its deciding attempt.

    One grouped aggregation per offset finds whether any attempt succeeded and, with
    ``min_by`` over the successful attempts ordered by (attempt, fetched_at), the body that
    counts.

    Columns: page_offset, has_200, ids and ``before_end``, true for the pages before the first
    empty page. Rows of a page with no successful attempt carry ``has_200 = false``.
    """
    ok = F.col("http_status") == 200
    state = (
        alert_pages.groupBy("page_offset")
        .agg(
            F.max(ok).alias("has_200"),
            F.min_by("body", F.when(ok, F.struct("attempt", "fetched_at"))).alias("body"),
        )
        .select("page_offset", F.coalesce("has_200", F.lit(False)).alias("has_200"), _page_ids().alias("ids"))
    )
    end = state.where(
        F.col("has_200") & (F.col("ids").isNull() | (F.size("ids") == 0))
    ).agg(F.min("page_offset").alias("end_offset"))
    before_end = F.col("end_offset").isNull() | (F.col("page_offset") < F.col("end_offset"))
    return state.crossJoin(F.broadcast(end)).withColumn("before_end", before_end)


def _checked(pages: DataFrame, needed: Column) -> DataFrame:
    """Keeps the needed pages, failing on a needed page without a successful attempt.

    The failure is part of the same expression as the need, so however the optimizer orders
    or pushes the filters, a page that is not needed can never raise it.
    """
    message = F.concat(
        F.lit("alert list page "), F.col("page_offset").cast("string"),
        F.lit(" has no successful attempt"),
    )
    verdict = F.when(needed & ~F.col("has_200"), F.raise_error(message)).when(needed, F.lit(True))
    return pages.where(verdict)


def listed_ids(alert_pages: DataFrame) -> DataFrame:
    """Every listing occurrence: page_offset, pos (0-based within the page) and alert_id.

    Fails when a needed page has no successful attempt.
    """
    checked = _checked(list_pages(alert_pages), F.col("before_end"))
    return checked.select(
        "page_offset", F.posexplode(F.coalesce("ids", F.array().cast("array<string>"))).alias("pos", "alert_id")
    )


def select_alert_ids(alert_pages: DataFrame, limit: int | None = 150) -> DataFrame:
    """The first ``limit`` ids of the listing in page order, duplicates kept, with 0-based position.

    Positions come from a two-level running count: page counts are summed per block of
    offsets, blocks are ordered (one small row each), and pages are ordered within their
    block. Only a page needed before the limit is reached can fail the job.
    """
    pages = list_pages(alert_pages).where("before_end").withColumn(
        "n", F.coalesce(F.size("ids"), F.lit(0)).cast("bigint")
    ).withColumn("block", F.floor(F.col("page_offset") / OFFSET_BLOCK))
    in_block = Window.partitionBy("block").orderBy("page_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = pages.groupBy("block").agg(F.sum("n").alias("block_n"))
    block_start = blocks.withColumn(
        "block_start",
        F.coalesce(
            F.sum("block_n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("block", "block_start")
    placed = (
        pages.withColumn("start_in_block", F.coalesce(F.sum("n").over(in_block), F.lit(0)))
        .join(F.broadcast(block_start), "block")
        .withColumn("start", F.col("block_start") + F.col("start_in_block"))
    )
    needed = F.col("before_end") if limit is None else F.col("before_end") & (F.col("start") < limit)
    checked = _checked(placed, needed)
    out = checked.select(
        "start", F.posexplode(F.coalesce("ids", F.array().cast("array<string>"))).alias("pos", "alert_id")
    ).select((F.col("start") + F.col("pos")).cast("bigint").alias("position"), "alert_id")
    if limit is not None:
        out = out.where(F.col("position") < limit)
    return out


def body_outcome(body: str | Column = "body") -> Column:
    """Label of a 200 body: ``empty`` (blank or ``{}``), ``ok`` (a JSON object without repeated
    keys) or ``malformed`` (not JSON, an array or scalar, or repeated keys)."""
    b = F.col(body) if isinstance(body, str) else body
    kind = F.schema_of_variant(json_document(json_envelope(b)))
    return (
        F.when(b.isNull() | b.rlike(r"^\s*$"), "empty")
        .when(kind == "OBJECT<>", "empty")
        .when(kind.startswith("OBJECT<"), "ok")
        .otherwise("malformed")
    )


def deciding_responses(alert_responses: DataFrame) -> DataFrame:
    """Per alert id, the first 200 or 404 response by attempt then fetch time (identical rows once)."""
    return latest_per_key(
        alert_responses.where(F.col("http_status").isin(200, 404)).dropDuplicates(),
        ["alert_id"],
        [F.col("attempt").asc(), F.col("fetched_at").asc(), F.col("http_status").asc(), F.col("body").asc()],
    )


def resolve_alert_details(ids: DataFrame, alert_responses: DataFrame) -> DataFrame:
    """Per distinct listed id: outcome, attempt and body of its deciding response.

    Outcomes: ``ok`` and ``malformed`` (body kept), ``empty`` and ``not_found`` (body NULL), and
    ``failed`` when no response decides (attempt and body NULL). Unlisted ids are ignored.
    """
    wanted = ids.select("alert_id").distinct()
    decided = deciding_responses(alert_responses.join(wanted, "alert_id", "left_semi")).select(
        "alert_id", "attempt", "http_status", "body"
    )
    outcome = (
        F.when(F.col("http_status").isNull(), "failed")
        .when(F.col("http_status") == 404, "not_found")
        .otherwise(body_outcome("body"))
    )
    return (
        wanted.join(decided, "alert_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "alert_id",
            "outcome",
            F.when(F.col("outcome") != "failed", F.col("attempt")).cast("int").alias("attempt"),
            F.when(F.col("outcome").isin("ok", "malformed"), F.col("body")).alias("body"),
        )
    )
