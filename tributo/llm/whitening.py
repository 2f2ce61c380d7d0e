"""Whitens embeddings: projects them on their leading principal components, each with unit variance.

Components hold integers, so counts, sums and products are exact and do not depend on the order in
which tasks finish. The covariance matrix is small. Its leading eigenvalues are found by slicing the
spectrum: the signs of the factor D of a shifted matrix LDLᵀ count the eigenvalues above the shift, and
bisection by that count encloses each one. Rayleigh quotient iteration then converges on it, and two
more counts certify its number.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributo.session import fresh_dir

STEPS = 256          # a component c becomes the integer floor(STEPS * c)
COMPONENTS = 4
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive signs of D in LDLᵀ.

    Pivots are the largest entries left, one diagonal entry or a block of two rows, which keeps the
    factors small. A block is only taken where it has one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        d = int(np.abs(a.diagonal()).argmax())
        off = np.abs(a - np.diag(a.diagonal()))
        i, j = np.unravel_index(off.argmax(), off.shape)
        pivot = [d] if abs(a[d, d]) >= _PIVOT * off[i, j] else [i, j]
        if len(pivot) == 1 and a[d, d] == 0:
            return above    # all that is left is zero
        above += 1 if len(pivot) == 2 else int(a[d, d] > 0)
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return above


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as columns.

    Equal eigenvalues get any orthonormal vectors of their space. Values that are zero to within
    rounding are left out.
    """
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = reach * size * 1e-15
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(k, size) + 1 if reach else 1):
        low, high, above_low, above_high = -tiny, reach + tiny, size, 0
        v = np.random.default_rng(number).standard_normal(size)
        for _ in range(200):
            # Vectors already found are taken out, which matters where eigenvalues are equal.
            v -= vectors @ (vectors.T @ v)
            v /= np.linalg.norm(v)
            quotient = float(v @ matrix @ v)
            rest = float(np.linalg.norm(matrix @ v - quotient * v))
            alone = above_low == number and above_high == number - 1
            if rest <= tiny and (alone or high - low <= 8 * tiny):
                break
            # Some eigenvalue lies within ``rest`` of the quotient: the wanted one, if that is between the bounds.
            if alone and low < quotient - rest and quotient + rest < high:
                shift = quotient
            elif high - low > 4 * tiny:
                shift = (low + high) / 2
                n = count_above(matrix, shift)
                low, above_low, high, above_high = (shift, n, high, above_high) if n >= number else (low, above_low, shift, n)
                shift = (low + high) / 2
            try:
                v = np.linalg.solve(matrix - shift * np.eye(size), v)
            except np.linalg.LinAlgError:
                v = np.linalg.solve(matrix - (shift + tiny) * np.eye(size), v)
        margin = 1e-12 * reach * size
        if count_above(matrix, quotient + margin) >= number or count_above(matrix, quotient - margin) < number:
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        if quotient <= 4 * tiny:
            break
        values.append(quotient)
        vectors = np.column_stack([vectors, v])
    return np.array(values), vectors


def _exact(x: np.ndarray, bound: int) -> np.ndarray:
    """``x`` as 64-bit integers if results stay below ``bound`` and that fits, else as Python's integers."""
    return x.astype(np.int64 if bound < 2**63 else object)


@dataclass
class Whitening:
    """What a projection needs, and how much of the variance each component explains."""

    n: int                   # different vectors it was fitted on
    sums: list[int]          # their sum in each dimension
    values: np.ndarray       # variance along each component, falling
    vectors: np.ndarray      # dimension x component
    explained: np.ndarray
    identity_error: float = 0.0    # largest difference between the covariance of the whitened vectors and the identity

    def project(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared distances from the mean, times the square of ``n``."""
        most = self.n * _largest(x) + max(map(abs, self.sums), default=0)
        bound = len(self.sums) * most * most
        apart = self.n * _exact(x, bound) - _exact(np.array(self.sums, object), bound)
        return [int(d) for d in (apart * apart).sum(axis=1)]


def _largest(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def _decimals(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def whole_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, x): vectors in whole steps, without those that are null or hold a null or non-finite entry."""
    v = F.col(embedding).cast("array<double>")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v")).where(F.size("v") > 0)
    bad = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.where(~bad).select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS).cast("long")).alias("x"))


def learn_whitening(whole: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits the leading components to each different vector ``x`` once; None without vectors.

    All vectors must have one length. The driver and each task hold one matrix of dimension x
    dimension, whatever the number of vectors.
    """
    spark, work = whole.sparkSession, fresh_dir(whole.sparkSession, "whitening")
    whole.select("x").distinct().write.parquet(work)
    fitted = spark.read.parquet(work)
    size, longest = fitted.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if size is None:
        return None
    if size != longest:
        raise ValueError(f"vectors have {size} to {longest} entries")

    def totals(batches):
        """Number and sum of the vectors of a task, entry by entry."""
        n, total = 0, np.zeros(size, object)
        for b in batches:
            x = _matrix(b.column(0))
            if len(x):
                n, total = n + len(x), total + _exact(x, len(x) * _largest(x)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([n] * size, pa.int64()), _decimals(total)], ["i", "n", "v"])

    found = fitted.mapInArrow(totals, "i int, n long, v decimal(38,0)").groupBy("i").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).orderBy("i").collect()
    n, sums = found[0]["n"], [int(r["v"]) for r in found]
    center = np.array([round(Fraction(s, n)) for s in sums], object)

    def products(batches):
        """Sums of products of centred entries over the vectors of a task."""
        total = np.zeros((size, size), object)
        for b in batches:
            x = _matrix(b.column(0))
            if len(x):
                bound = len(x) * (_largest(x) + _largest(center)) ** 2
                y = _exact(x, bound) - _exact(center, bound)
                total = total + y.T @ y
        at = np.arange(size * size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at // size), pa.array(at % size), _decimals(total.ravel())], ["i", "j", "v"])

    exact = np.zeros((size, size), object)
    for r in fitted.mapInArrow(products, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        exact[r["i"], r["j"]] = int(r["v"])
    # The centre is a whole number next to the mean; what it misses is taken off exactly.
    off = np.array(sums, object) - n * center
    covariance = np.array([[v / n**2 for v in row] for row in n * exact - np.outer(off, off)], float)
    values, directions = leading_eigenpairs(covariance, components)
    w = Whitening(n, sums, values, directions, values / max(float(np.trace(covariance)), 1e-300))
    w.identity_error = _identity_error(fitted, w)
    return w


def whiten(whole: DataFrame, w: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): exact squared distance from the mean times n², and one number for each component."""
    shared = whole.sparkSession.sparkContext.broadcast(w)

    def of_batches(batches):
        for b in batches:
            x, w = _matrix(b.column(1)), shared.value
            if len(x):
                y = w.project(x)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))
                apart = _decimals(w.deviations(x))
                yield pa.RecordBatch.from_arrays([b.column(0), apart, lists], ["vec_id", "deviation", "whitened"])

    return whole.select("vec_id", "x").mapInArrow(of_batches, "vec_id long, deviation decimal(38,0), whitened array<double>")


def _identity_error(fitted: DataFrame, w: Whitening) -> float:
    y = whiten(fitted.select(F.lit(0).cast("long").alias("vec_id"), "x"), w)
    pairs = [(i, j) for i in range(len(w.values)) for j in range(i, len(w.values))]
    found = y.agg(*[F.avg(F.col("whitened")[i] * F.col("whitened")[j]) for i, j in pairs]).first() if pairs else ()
    return max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs)), default=0.0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All usable ``embeddings`` on their four leading components, one row for each vector and component.

    Fewer components vary where vectors are few or alike; those without variance give no row.
    ``deviation`` is null where 64 bits can't hold it.
    """
    whole = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    w = learn_whitening(whole)
    if w is None:
        w = Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    explained = F.array(*[F.lit(float(e)) for e in w.explained]).cast("array<double>")
    rows = whiten(whole, w).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(w.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(w.identity_error).alias("identity_error"),
    )
