"""Whitening of embeddings by an incremental eigendecomposition.

A spectrum holds the row count, mean and eigenpairs of the scatter seen so far. Adding a
vector changes the scatter by a centred rank-one term, and the new eigenvalues are the
roots of a secular equation; directions that the vector doesn't touch, and all but one of
those with equal eigenvalues, are deflated. Tasks first shrink each block of rows to as
many vectors with the same scatter as there are dimensions, then add these one by one.
Spectra of tasks are combined in groups, level by level, the same way: the scaled
eigenvectors of one are added to the other. A last pass over all rows measures the scatter
in the basis found and solves that small problem (Rayleigh-Ritz), which takes out the
rounding errors of the many updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ordercube.llm.common import keep_table

#: Rows shrunk at once, and spectra that one task combines.
BLOCK_ROWS, MERGED = 8192, 16
#: Halvings of an interval that holds an eigenvalue.
HALVINGS = 54
EPSILON = float(np.finfo(float).eps)
COMPONENTS = 8

SPECTRUM = "part long, n long, mean array<double>, eigenvalues array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the ascending poles, as
    a matrix of their distances from every pole (row: pole, column: root)."""
    gaps = np.append(np.diff(poles), weights.sum())
    apart = poles[:, None] - poles[None, :]
    middle = 1 + (weights[:, None] / (apart - gaps / 2)).sum(axis=0)
    upper = middle < 0
    upper[-1] = False
    # Measured from the nearer pole, a small distance keeps all its digits.
    origin = np.arange(len(poles)) + upper
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    apart = apart[:, origin]
    for _ in range(HALVINGS):
        x = (low + high) / 2
        below = 1 + (weights[:, None] / (apart - x)).sum(axis=0) < 0
        low, high = np.where(below, x, low), np.where(below, high, x)
    return apart - (low + high) / 2


@dataclass
class Spectrum:
    """Row count, mean, and eigenvalues (ascending) and eigenvectors (columns) of the scatter."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Add the product of ``vector`` with itself to the scatter."""
        weight = self.vectors.T @ vector
        tiny = 8 * EPSILON * max(float(self.values[-1]), float(vector @ vector))
        edges = np.flatnonzero(np.diff(self.values) > tiny) + 1
        for a, b in zip([0, *edges], [*edges, len(weight)]):
            size = float(np.linalg.norm(weight[a:b]))
            if b - a > 1 and size > 0:
                # A reflection within equal eigenvalues leaves one of them to update.
                mirror = weight[a:b].copy()
                size = -size if mirror[-1] >= 0 else size
                mirror[-1] -= size
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, a:b] -= 2 * np.outer(self.vectors[:, a:b] @ mirror, mirror)
                weight[a:b] = 0
                weight[b - 1] = size
        live = np.flatnonzero(weight ** 2 > tiny * EPSILON)
        if not len(live):
            return
        distance = secular_roots(self.values[live], weight[live] ** 2)
        # The vector for which these roots are exact; its eigenvectors are orthogonal.
        apart = self.values[live][:, None] - self.values[live][None, :]
        np.fill_diagonal(apart, -1.0)
        exact = np.copysign(np.sqrt(np.abs(np.prod(distance / apart, axis=1))), weight[live])
        turn = exact[:, None] / distance
        self.vectors[:, live] = self.vectors[:, live] @ (turn / np.linalg.norm(turn, axis=0))
        self.values[live] -= np.diag(distance)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def absorb(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with the given mean, whose scatter is that of ``rows`` around zero."""
        if self.n:
            self.add((mean - self.mean) * np.sqrt(self.n * n / (self.n + n)))
        for row in rows:
            self.add(row)
        self.n += n
        self.mean = self.mean + (mean - self.mean) * (n / self.n)

    def batch(self, part: int) -> pa.RecordBatch:
        lists = [pa.array([x.ravel()]) for x in (self.mean, self.values, self.vectors)]
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([self.n]), *lists],
                                          ["part", "n", "mean", "eigenvalues", "vectors"])


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def spectrum_of(vectors: DataFrame, size: int) -> Spectrum:
    """Spectrum of all rows (vector); at least one row is needed."""
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                rows = matrix(batch.column("vector").slice(i, BLOCK_ROWS))
                mean = rows.mean(axis=0)
                found.absorb(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))
        if found.n:
            yield found.batch(0)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, part = Spectrum.empty(size), 0
        for batch in batches:
            part = batch.column("part")[0].as_py()
            means, values = matrix(batch.column("mean")), np.maximum(matrix(batch.column("eigenvalues")), 0)
            basis = matrix(batch.column("vectors")).reshape(-1, size, size)
            for i, n in enumerate(batch.column("n").to_pylist()):
                whole.absorb(n, means[i], np.sqrt(values[i])[:, None] * basis[i].T)
        yield whole.batch(part)

    spectra = keep_table(vectors.select("vector").mapInArrow(decompose, SPECTRUM)
                         .withColumn("part", F.spark_partition_id().cast("long")), "spectra")
    while spectra.count() > 1:
        spectra = keep_table(spectra.withColumn("part", F.floor(F.col("part") / MERGED)).groupBy("part")
                             .applyInArrow(combine, SPECTRUM), "spectra")
    row = spectra.first()
    return Spectrum(row["n"], np.array(row["mean"]), np.array(row["eigenvalues"]), np.array(row["vectors"]).reshape(size, size))


def moments(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, mean and covariance of all rows (vector) after taking ``mean`` off and
    projecting on the columns of ``basis``."""
    size = basis.shape[1] + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                rows = (matrix(batch.column("vector").slice(i, BLOCK_ROWS)) - mean) @ basis
                rows = np.hstack([rows, np.ones((len(rows), 1))])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    sums = (vectors.select("vector").mapInArrow(add_up, "cell long, total double")
            .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    total = np.bincount(sums["cell"], sums["total"], size * size).reshape(size, size)
    n = round(total[-1, -1])
    total /= max(n, 1)
    off = total[-1, :-1]
    return n, off, total[:-1, :-1] - np.outer(off, off)


@dataclass
class Whitening:
    """Mean, leading components (columns) with their variances, and the variance in all
    directions together."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with ``whitened``, an array with one value for each component."""
        scaled = self.components / np.sqrt(self.variances)
        vectors = vectors.drop("whitened")
        schema = StructType([*vectors.schema, StructField("whitened", ArrayType(DoubleType()))])

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = (matrix(batch.column("vector")) - self.mean) @ scaled
                ends = np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], schema.names)

        return vectors.mapInArrow(project, schema)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is an array of finite numbers, as many as most rows have."""
    whole = vectors.where(F.size(column) > 0).where(F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))))
    common = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size(column) == (common["size"] if common else 0))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening learned from all rows of a table with a column ``vector`` (array<double>,
    finite and of one length, as ``usable`` leaves them).

    There are as many components as asked for, or fewer if the rows vary in fewer
    directions; none at all, or an empty table, gives None. Repeated rows count each time.
    """
    first = vectors.first()
    if first is None:
        return None
    rough = spectrum_of(vectors, len(first["vector"]))
    n, off, scatter = moments(vectors, rough.mean, rough.vectors)
    values, turn = np.linalg.eigh(scatter)
    mean, basis = rough.mean + rough.vectors @ off, (rough.vectors @ turn)[:, ::-1]
    values = values[::-1]
    real = values[:components] > len(values) * EPSILON * max(values[0], float(np.abs(mean).max()) ** 2 * EPSILON)
    if not real.any():
        return None
    return Whitening(n, mean, basis[:, :components][:, real], values[:components][real], float(np.trace(scatter)))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of all embeddings on a grid of 1/1024, one row each.

    Rows with a null vector, or one that holds null, NaN or infinity, are left out.
    ``deviation`` is the squared distance from the mean times the squared number of rows,
    in whole numbers (null beyond a long); ``identity_error`` tells how far the covariance
    of the whitened rows is from the identity matrix. No rows come out when nothing varies.
    """
    grid = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100000)
    points = keep_table(usable(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding")
                        .select("vec_id", grid.alias("point"), grid.cast("array<double>").alias("vector")), "points")
    found = fit(points, components)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if found is None:
        return points.selectExpr("vec_id", "1 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error").limit(0)

    whitened = keep_table(found.apply(points), "whitened")
    size = len(found.variances)
    _, _, covariance = moments(whitened.select(F.col("whitened").alias("vector")), np.zeros(size), np.eye(size))
    sums = F.array(*(F.lit(s) for s in points.agg(*(F.sum(F.get("point", F.lit(i))) for i in range(len(found.mean)))).first()))
    apart = F.zip_with("point", sums, lambda x, s: found.n * x - s)
    squares = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    shares = F.array(*(F.lit(float(v / found.total_variance)) for v in found.variances))
    return (whitened.select("vec_id", squares.alias("deviation"), "whitened")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .withColumn("component", F.col("place") + 1).withColumn("n", F.lit(found.n).cast("long"))
            .withColumn("explained", F.get(shares, F.col("place")))
            .withColumn("identity_error", F.lit(float(np.abs(covariance - np.eye(size)).max()))).select(names))
