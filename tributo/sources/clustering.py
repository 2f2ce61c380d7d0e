"""Rewrites tables so that a lookup by any one of several columns reads few files.

Each column is cut into ranges with about the same number of rows. The bits of a row's range numbers
are interleaved into one number (a Z-order key), and files hold neighbouring keys. So a file covers a
narrow range of every column, and Parquet's statistics let a reader skip the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

BITS = 8                      # each column is cut into 2 ** BITS ranges at most
ROWS_PER_FILE = 1_000_000


def _number(df: DataFrame, name: str) -> Column:
    """The column as a number that rises with it: a text by its first six bytes."""
    kind, c = df.schema[name].dataType, F.col(name)
    if isinstance(kind, StringType):
        c = F.conv(F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 6)), 12, "0"), 16, 10)
    elif isinstance(kind, DateType):
        c = F.unix_date(c)
    elif isinstance(kind, TimestampType):
        c = F.unix_micros(c)
    return c.cast("double")


def _ranges(df: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    """Where to cut each column, from one pass of bounded quantile summaries."""
    at = [k / 2**BITS for k in range(1, 2**BITS)]
    found = df.agg(*[F.percentile_approx(_number(df, c), at, 10_000).alias(c) for c in columns]).first()
    return [sorted(set(found[c] or [])) for c in columns]


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> list[list[float]]:
    """Writes all rows of ``df`` to ``path`` in the Z-order of ``columns``; returns where the columns were cut.

    NULL comes before all values. A range with very many equal keys is spread over several files by row.
    """
    cuts = _ranges(df, columns)
    # The splitter needs one inner point, also where a column has no value at all.
    splits = [[float("-inf"), *(c or [0.0]), float("inf")] for c in cuts]
    keyed = df.select("*", *[F.coalesce(_number(df, c), F.lit(float("-inf"))).alias(f"_n{k}") for k, c in enumerate(columns)])
    names = [f"_r{k}" for k in range(len(columns))]
    keyed = Bucketizer(splitsArray=splits, inputCols=[f"_n{k}" for k in range(len(columns))], outputCols=names).transform(keyed)
    key = F.lit(0).cast("long")
    for k, name in enumerate(names):
        number = F.col(name).cast("long")
        for bit in range(BITS + 1):
            key = key + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(columns) + len(columns) - 1 - k)
    files = max(1, -(-df.count() // rows_per_file))
    spread = F.xxhash64(*columns)
    ordered = keyed.select(*df.columns, key.alias("_key")).repartitionByRange(files, "_key", spread).sortWithinPartitions("_key", *columns)
    ordered.drop("_key").write.mode("overwrite").parquet(path)
    return cuts


def files_per_lookup(stored: DataFrame, columns: Sequence[str], cuts: Sequence[Sequence[float]]) -> DataFrame:
    """Per column: rows, files, and how many files a lookup has to read on average, by the files' lowest and highest values.

    Looked up are the values at which the columns were cut, at most 2 ** BITS of each.
    """
    numbers = [_number(stored, c) for c in columns]
    files = stored.groupBy(F.input_file_name()).agg(
        F.count(F.lit(1)).alias("rows"), *[f(n).alias(f"{side}{k}") for k, n in enumerate(numbers) for side, f in (("low", F.min), ("high", F.max))]
    )
    sought = [F.array(*[F.lit(v) for v in c]) if c else F.array().cast("array<double>") for c in cuts]

    def hit(values: Column, low: Column, high: Column) -> Column:
        # A file without any value of the column has no bounds and is never read.
        return F.when(low.isNotNull(), F.size(F.filter(values, lambda v: (v >= low) & (v <= high)))).otherwise(0)

    hits = [hit(s, F.col(f"low{k}"), F.col(f"high{k}")) for k, s in enumerate(sought)]
    totals = files.agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), *[F.sum(h).alias(f"hits{k}") for k, h in enumerate(hits)])
    per_column = [F.struct(F.lit(c).alias("column"), (F.col(f"hits{k}") / F.lit(max(len(cuts[k]), 1))).alias("files_per_lookup")) for k, c in enumerate(columns)]
    return totals.select("rows", "files", F.inline(F.array(*per_column)))
