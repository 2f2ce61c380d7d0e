"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Each table cuts a few Gaussian projections of the vectors into intervals; the intervals together name
a bucket. Vectors are first lifted onto the unit sphere, where the largest inner product is the
smallest distance. A neighbour's projections follow a normal law around the query's, so each bucket's
chance to hold it is known; a query visits buckets from the likeliest on until they hold the neighbour
with the wanted probability, and in any case until they hold enough vectors. The buckets' vectors lie in blocks of bounded size. A crowded bucket
has several blocks, and each query visits all of them. What the tables find is merged, and the exact inner
product ranks it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES = 2
PROJECTIONS = 6
CUTS = (-0.7, 0.0, 0.7)    # where each projection is cut
BLOCK = 65_536             # vectors of a block at most, about; a query gets up to k answers from each
QUERIES = 50_000           # queries that one task compares with a block, about
NEAR = 0.3                 # cosine for which the chance of success is estimated
SUCCESS = 0.85             # wanted for each table
_CELLS = (len(CUTS) + 1) ** PROJECTIONS


@dataclass
class Tables:
    projections: np.ndarray   # table x projection x dimension + 1
    longest: float            # length of the longest vector

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        unit = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (unit * unit).sum(axis=1)))
        at = np.searchsorted(CUTS, np.column_stack([unit, rest]) @ self.projections[table].T)
        return at @ (len(CUTS) + 1) ** np.arange(PROJECTIONS)

    def probed(self, query: np.ndarray, table: int, counts: np.ndarray, least: int) -> np.ndarray:
        """Buckets in the order of their chance to hold a near vector: as many as are needed, and for ``least`` vectors."""
        unit = query / np.sqrt((query * query).sum())
        center = NEAR * (self.projections[table][:, :-1] @ unit)
        z = (np.array([-np.inf, *CUTS, np.inf]) - center[:, None]) / np.sqrt(1 - NEAR * NEAR)
        chance = np.ones(1)
        for p in np.diff(_normal(z), axis=1)[::-1]:
            chance = np.multiply.outer(chance, p).ravel()
        order = np.argsort(-chance, kind="stable")
        likely = int(np.searchsorted(np.cumsum(chance[order]), SUCCESS))
        return order[: max(likely, int(np.searchsorted(np.cumsum(counts[order]), least))) + 1]


def _normal(z: np.ndarray) -> np.ndarray:
    """The standard normal distribution function, within 2e-4."""
    with np.errstate(over="ignore", invalid="ignore"):
        out = 1 / (1 + np.exp(-1.5976 * z - 0.07056 * z**3))
    return np.where(np.isposinf(z), 1.0, np.where(np.isneginf(z), 0.0, out))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Query x vector in double precision, always summed in the order of the components, so that equal vectors tie."""
    total = np.zeros((len(queries), len(vectors)))
    for k in range(queries.shape[1]):
        total += queries[:, k, None] * vectors[None, :, k]
    return total


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 1))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, *, k: int = 20, block: int = BLOCK, vec_id: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, without itself.

    Vectors that are null, zero, hold a null or non-finite component, have another length than most or
    no id, take no part on either side. Ties go to the smaller id.
    """
    spark = vectors.sparkSession

    def usable(df):
        v = F.col(embedding).cast("array<double>")
        bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))

    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    shape = usable(vectors).groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.sqrt(F.max(squares)).alias("longest")).orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if shape is None:
        return spark.createDataFrame([], schema)
    size = shape["n"]
    tables = Tables(np.random.default_rng(11).standard_normal((TABLES, PROJECTIONS, size + 1)), shape["longest"] * (1 + 1e-12))
    base, asked = (usable(df).where(F.size("v") == size) for df in (vectors, queries))

    def hashed(batches):
        for b in batches:
            x = _matrix(b.column(1))
            for t in range(TABLES if len(b) else 0):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(b), t, np.int32)), pa.array(tables.cells(x, t).astype(np.int32)), *b.columns], ["part", "cell", "vec_id", "v"])

    cells = base.mapInArrow(hashed, "part int, cell int, vec_id long, v array<double>")
    # A table has a fixed number of buckets. They are laid out in a row of blocks by their sizes.
    counts = np.zeros((TABLES, _CELLS), np.int64)
    for r in cells.groupBy("part", "cell").count().collect():
        counts[r["part"], r["cell"]] = r["count"]
    first, spread = np.zeros_like(counts), np.maximum(1, -(-counts // block))
    at = 0
    for t in range(TABLES):
        room = 0
        for c in np.flatnonzero(counts[t]):
            if counts[t, c] > room:
                at, room = at + 1, block
            first[t, c] = at
            at += spread[t, c] - 1
            room = room - counts[t, c] if spread[t, c] == 1 else 0

    def placed(batches):
        for b in batches:
            t, c, i = (b.column(k).to_numpy() for k in range(3))
            where = first[t, c] + i % spread[t, c]
            yield pa.RecordBatch.from_arrays([pa.array(where), b.column(1), b.column(2), b.column(3)], ["block", "cell", "vec_id", "v"])

    def probing(batches):
        for b in batches:
            x = _matrix(b.column(1))
            where, rows, wanted = [], [], []
            for q in range(len(b)):
                for t in range(TABLES):
                    c = tables.probed(x[q], t, counts[t], k + 1)
                    c = c[counts[t, c] > 0]
                    starts = first[t, c]
                    reach = np.repeat(starts, spread[t, c]) + np.concatenate([np.arange(n) for n in spread[t, c]] or [np.zeros(0, int)])
                    of = np.repeat(c, spread[t, c])
                    order = np.argsort(reach, kind="stable")
                    cut = np.flatnonzero(np.diff(reach[order], prepend=-1))
                    for i, j in zip(cut, np.append(cut[1:], len(order))):
                        where.append(int(reach[order[i]]))
                        rows.append(q)
                        wanted.append(of[order[i:j]].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(where, pa.int64()), pa.array(wanted, pa.list_(pa.int32())), b.column(0).take(pa.array(rows, pa.int64())), b.column(1).take(pa.array(rows, pa.int64()))],
                ["block", "cells", "query_id", "q"])

    def ranked(left: pa.Table, right: pa.Table) -> pa.Table:
        """The nearest vectors of one block for each query that visits it."""
        out = ([], [], [])
        if len(left) and len(right):
            order = np.argsort(left.column("vec_id").to_numpy(), kind="stable")
            ids, cell, x = left.column("vec_id").to_numpy()[order], left.column("cell").to_numpy()[order], _matrix(left.column("v"))[order]
            asking, visits = right.column("query_id").to_numpy(), right.column("cells").to_pylist()
            q = _matrix(right.column("q"))
            for i in range(0, len(q), 64):
                # A fast product picks the candidates, with room for its rounding; the exact one ranks them.
                for j, row in enumerate(q[i : i + 64] @ x.T, i):
                    open_cells = np.zeros(_CELLS, bool)
                    open_cells[visits[j]] = True
                    ok = np.flatnonzero(open_cells[cell] & (ids != asking[j]))
                    if len(ok) > k:
                        edge = np.partition(row[ok], len(ok) - k)[len(ok) - k]
                        ok = ok[row[ok] >= edge - 1e-9 * tables.longest * np.sqrt(q[j] @ q[j])]
                    exact = inner_products(q[j : j + 1], x[ok])[0]
                    best = np.argsort(-exact, kind="stable")[:k]
                    out[0].append(np.full(len(best), asking[j]))
                    out[1].append(ids[ok[best]])
                    out[2].append(exact[best])
        a, b, c = (np.concatenate(x) if x else np.zeros(0) for x in out)
        return pa.table({"query_id": pa.array(a.astype(np.int64)), "vec_id": pa.array(b.astype(np.int64)), "score": pa.array(c)})

    # More queries than a task can hold meet copies of the block in several tasks.
    parts = max(1, -(-asked.count() // QUERIES))
    copies = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    blocks = cells.mapInArrow(placed, "block long, cell int, vec_id long, v array<double>").select("*", copies).groupBy("block", "part")
    visits = asked.mapInArrow(probing, "block long, cells array<int>, query_id long, q array<double>")
    visits = visits.withColumn("part", F.pmod("query_id", F.lit(parts)).cast("int")).groupBy("block", "part")
    found = blocks.cogroup(visits).applyInArrow(ranked, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
