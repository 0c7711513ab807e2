"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

Whitening needs the leading eigenvectors of the covariance V of all vectors. V
is never formed: each pass over the vectors multiplies it by a narrow matrix, as
Xᵀ(XQ)/n with centred X. A Chebyshev polynomial of V, one pass per degree, damps
the directions outside the wanted part of the spectrum; a QR step and a
Rayleigh-Ritz step then give better eigenvectors, until the residuals certify
them. One column of each pass runs a Lanczos recurrence that tells how low the
spectrum reaches, so that the polynomial damps no wider a range than it must.

The coordinator holds matrices of dimensions x components only, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from pricewake.llm.tables import materialize, read_table

COMPONENTS = 32
#: Highest degree of a polynomial between two Rayleigh-Ritz steps, and how far
#: it may lift one direction above another before rounding errors matter.
DEGREE, LIFT = 6, 1e9
#: A component is certified when its residual is this small against the largest variance.
TOLERANCE = 1e-13

#: Steps of the grid that embeddings are rounded down to, and its origin.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
#: Entries beyond this many grid steps are held there, so that sums stay exact.
GRID_LIMIT = 1 << 40


@dataclass(frozen=True)
class Whitening:
    """Mean, principal axes (one column each) and their variances, largest first."""

    rows: int
    base: np.ndarray
    shift: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, which is kept in two parts to lose no digits."""
        return (x - self.base) - self.shift

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of variance one; NaN along axes without variance."""
        flat = self.variances <= 1e-12 * max(self.total_variance, np.finfo(float).tiny)
        return self.centred(x) @ self.axes / np.sqrt(np.where(flat, np.nan, self.variances))


def _vectors(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(values), -1)


def _sum_over(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function(rows)`` over all batches of the column ``vector``."""
    def each_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(_vectors(batch, "vector"))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size, dtype=np.int64)), "value": pa.array(total.ravel())})

    cells = vectors.select("vector").mapInArrow(each_task, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.empty(len(cells))
    out[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return out


class _LowestVariance:
    """Lanczos recurrence for a lower bound of a positive spectrum, one product at a time."""

    def __init__(self, start: np.ndarray):
        self.vectors, self.diagonal, self.beside = [start / np.linalg.norm(start)], [], []

    def step(self, product: np.ndarray) -> None:
        if len(self.diagonal) == len(self.vectors):
            return
        known = np.array(self.vectors)
        self.diagonal.append(product @ known[-1])
        for _ in range(2):
            product = product - known.T @ (known @ product)
        self.beside.append(np.linalg.norm(product))
        if self.beside[-1] > 1e-10 * max(self.diagonal) and len(known) < len(product):
            self.vectors.append(product / self.beside[-1])

    def bound(self) -> float:
        beside = self.beside[:-1]
        values, vectors = np.linalg.eigh(np.diag(self.diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
        return max(0.0, values[0] - self.beside[-1] * abs(vectors[-1, 0]))


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive matrix, and their unit eigenvectors.

    ``multiply(Q)`` returns the matrix times Q. The block holds more columns than
    wanted. Where it gains too little, as when many eigenvalues lie close
    together, it is widened, at last to all dimensions, where one step is exact.
    """
    random = np.random.Generator(np.random.PCG64(11))
    width = min(size, wanted + max(8, wanted // 2))
    block = np.linalg.qr(random.standard_normal((size, width)))[0]
    lowest = _LowestVariance(random.standard_normal(size))

    def product(columns: np.ndarray) -> np.ndarray:
        result = multiply(np.column_stack([columns, lowest.vectors[-1]]))
        lowest.step(result[:, -1])
        return result[:, :-1]

    before = np.inf
    while True:
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        largest = max(values[0], np.finfo(float).tiny)
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted] / largest
        if residuals.max() <= TOLERANCE or block.shape[1] == size:
            return values[:wanted], block[:, :wanted]
        if residuals.max() > before / 2:
            more = random.standard_normal((size, min(block.shape[1], size - block.shape[1])))
            block, before = np.linalg.qr(np.column_stack([block, more]))[0], np.inf
            continue
        before = residuals.max()

        # Certified leading vectors rest; the others are filtered beside them.
        done = int(np.argmax(residuals > TOLERANCE))
        rest, last, image = block[:, :done], block[:, done:], image[:, done:]
        high = max(values[-1], 1e-12 * largest)
        low = min(lowest.bound(), 0.999 * high)
        middle, half = (high + low) / 2, (high - low) / 2
        top = max((values[done] - middle) / half, 1.0)
        degree = int(np.clip(np.log(LIFT) / max(np.arccosh(top), 1e-9), 1, DEGREE))
        scale = first = 1 / top
        this = (image - middle * last) * (first / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            new = (product(this) - middle * this) * (2 * following / half) - scale * following * last
            last, this, scale = this, new - rest @ (rest.T @ new), following
        this = this - rest @ (rest.T @ this)
        block = np.linalg.qr(np.column_stack([rest, this]))[0]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal axes of all rows of ``vectors``, or None if there are none.

    ``vectors`` needs a column ``vector`` of numbers, without nulls and of one length;
    each pass reads it again, so pass a stored table.
    """
    rows, size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not rows or not size:
        return None
    base = _sum_over(vectors, lambda x: x.sum(axis=0)) / rows
    shift, squares = (_sum_over(vectors, lambda x: np.stack([(x - base).sum(axis=0), ((x - base) ** 2).sum(axis=0)])) / rows).reshape(2, size)

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = (x - base) - shift
            return x.T @ (x @ columns)

        return _sum_over(vectors, part).reshape(columns.shape) / rows

    variances, axes = leading_eigenvectors(multiply, size, min(components, size))
    return Whitening(rows, base, shift, axes, np.maximum(variances, 0), float((squares - shift**2).sum()))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry, in absolute terms, of the whitened covariance less the identity."""
    def part(x: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(fitted.whiten(x))
        return white.T @ white

    covariance = _sum_over(vectors, part).reshape(len(fitted.variances), -1) / fitted.rows
    has_variance = np.diag(covariance) > 0
    return float(np.abs(covariance - np.diag(has_variance)).max())


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened``: an array of one number per component."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = fitted.whiten(_vectors(batch, "vector"))
                values = pa.array(white.ravel(), mask=np.isnan(white).ravel())
                offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, values)], [*batch.schema.names, "whitened"])

    schema = StructType(list(vectors.schema)).add("whitened", ArrayType(DoubleType()))
    return vectors.mapInArrow(each, schema)


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """Usable embeddings as whole grid steps: vec_id and ``vector``, an array of longs.

    Rows go if their vector is null or empty or holds null or non-finite entries, or
    if its length is not the most common one (the longest of several such).
    """
    vector = F.col("embedding").cast("array<double>")
    whole = embeddings.select("vec_id", vector.alias("vector")).filter(
        (F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    steps = F.transform("vector", lambda c: F.least(F.greatest(F.floor(c * GRID_STEPS), F.lit(-GRID_LIMIT)), F.lit(GRID_LIMIT)) + GRID_ORIGIN)
    return whole.filter(F.size("vector") == (length.length if length else 0)).select("vec_id", steps.alias("vector"))


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component.

    Columns: vec_id, component (1 has the largest variance), n (vectors fitted),
    deviation (the squared distance from the mean, times n squared, as an exact whole number; null
    if a long cannot hold it), whitened (null along an axis without variance),
    explained (share of the total variance), identity_error. Repeated rows count
    and stay. A table without usable vectors gives no rows.
    """
    vectors = materialize(grid_vectors(read_table(spark, folder, "embeddings")), "whitening")
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()
    n, total = F.lit(fitted.rows).cast("long"), F.array(*(F.lit(int(r.total)).cast("long") for r in sums))
    away = F.zip_with("vector", total, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda so_far, d: F.try_add(so_far, F.try_multiply(d, d)))
    explained = fitted.variances / max(fitted.total_variance, np.finfo(float).tiny)
    rows = whiten(vectors, fitted).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                       F.get(F.array(*map(F.lit, explained.tolist())), F.col("at")).alias("explained"),
                       F.lit(identity_error(vectors, fitted)).alias("identity_error"))
