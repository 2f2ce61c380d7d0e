"""Column expressions and small frame helpers shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows_with_keys(df: DataFrame, wanted: DataFrame, keys) -> DataFrame:
    """The rows of ``df`` whose keys occur in ``wanted``; NULL matches NULL."""
    ids = wanted.select(*[F.col(k).alias(f"wanted_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"wanted_{k}")) for k in keys]
    return df.join(ids, reduce(and_, same), "left_semi")


def money(c: str | Column) -> Column:
    """Widens a stored amount or rate to the report type decimal(24,6)."""
    return col(c).cast(MONEY)


def money_zero() -> Column:
    return F.lit(0).cast(MONEY)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or an instant (UTC session zone)."""
    return F.trunc(F.to_date(col(c)), "MM")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when the denominator is 0 or NULL."""
    n, d = col(num), col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def iso_instant(c: str | Column) -> Column:
    """ISO-8601 text to an instant: an offset or Z is applied, none means UTC.

    Empty or unparsable text gives NULL, and so does a time without a date, which the cast alone
    would place on the day of the run.
    """
    text = F.trim(col(c))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast("timestamp"))


def json_envelope(body: str | Column) -> Column:
    """``body`` parsed between two equal marks in an array; see ``json_document``.

    The mark is the body's own digest, so no text inside the body can pass for it.
    """
    mark = F.md5(col(body))
    return F.try_parse_json(F.concat(F.lit('["'), mark, F.lit('",'), col(body), F.lit(',"'), mark, F.lit('"]')))


def json_document(envelope: str | Column) -> Column:
    """The body as VARIANT if it is exactly one JSON value, else NULL.

    The parser ignores what follows the first value, so text after the body would pass unseen;
    within the envelope it moves or breaks the second mark.
    """
    e = col(envelope)
    alone = F.try_variant_get(e, "$[2]", "string") == F.try_variant_get(e, "$[0]", "string")
    return F.when(alone & F.try_variant_get(e, "$[3]", "variant").isNull(), F.try_variant_get(e, "$[1]", "variant"))


def exact(c: str | Column, value: str) -> Column:
    """Exact text comparison: case and surrounding spaces count."""
    return col(c) == F.lit(value)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keeps, per key, the first row under ``order`` (a list of sort expressions).

    A ``row_number() == 1`` filter lets Spark place a per-partition group limit ahead of the
    shuffle, so only one row per key and map partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def one_key_json(key: str, value: Column) -> Column:
    """Compact JSON object with one key, NULL values written as null."""
    return F.to_json(F.struct(value.alias(key)), {"ignoreNullFields": "false"})
