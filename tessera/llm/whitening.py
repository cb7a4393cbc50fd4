"""Embedding whitening: vectors projected on the principal components of their collection, each with unit variance.

Vectors are first rounded down to a grid of ``1 / SCALE`` and moved by ``OFFSET``, which makes them integers. The
covariance is taken over the distinct ones, so thousands of copies of one vector do not bend the components. Counts and
sums are exact, and every entry is centred exactly before anything is multiplied.

The components come from spectral divide and conquer. The orthogonal polar factor of a covariance less a shift, found by
QR-based dynamically weighted Halley steps (QDWH), is its matrix sign; that gives the projector on the eigenvectors above
the shift. The covariance is cut down to that subspace and to its complement, and each is divided again until single
components are left. Subspaces behind the wanted components are not divided. Only matrices of the vectors' dimension reach
the driver; the components are broadcast, and Spark's tasks project the rows.

Rows whose vector is NULL or holds a NULL or a value that is not finite are left out, and so are vectors of another length
than the most frequent one (of several, the longest). Rows with equal vectors or identifiers all stay. Components without
variance cannot be whitened and are left out, so a table without two different vectors has an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources import table_path

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
LARGEST = 1 << 62  # quantized entries beyond it are held there
BLOCK_ENTRIES = 1 << 20
_EPS = float(np.finfo(float).eps)


# --- components of a symmetric matrix -----------------------------------------------------------------------


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix; of a symmetric one, its matrix sign.

    ``low`` bounds the smallest singular value from below. Starting from the rounding error it needs six or seven steps.
    """
    size = len(a)
    x, low = a / np.linalg.norm(a), _EPS
    while True:
        square = low * low
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        weight = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        upper = (weight - 1) ** 2 / 4
        lower = weight + upper - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(lower) * x, np.eye(size)]))
        x, before = upper / lower * x + (weight - upper / lower) / np.sqrt(lower) * q[:size] @ q[size:].T, x
        low = min(low * (weight + upper * square) / (1 + lower * square), 1.0)
        if 1 - low < 10 * _EPS and np.linalg.norm(x - before) < np.cbrt(_EPS):
            return x


def _divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenvectors above and below a shift; None if all eigenvalues are as good as equal."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size))
    if spread <= size * _EPS * np.linalg.norm(a):
        return None
    start = np.random.default_rng(size).standard_normal((size, size))
    # An eigenvalue may lie right on the mean, where the sign is not defined; a shift beside it then does.
    for step in (0, 1e-3, -1e-3, 1e-2, -1e-2, 3e-2):
        projector = (polar_factor(a - (middle + step * spread / size) * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-8:
            basis = np.linalg.qr(projector @ start[:, :above])[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :above], basis[:, above:]
    return None


def leading_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""
    bases = None if len(a) == 1 else _divide(a)
    if bases is None:
        values, order = np.diag(a), np.argsort(-np.diag(a), kind="stable")[:wanted]
        return values[order], np.eye(len(a))[:, order]
    values, vectors = [], []
    for basis in bases:
        if wanted > 0:
            inner = basis.T @ a @ basis
            found, turned = leading_components((inner + inner.T) / 2, wanted)
            values.append(found)
            vectors.append(basis @ turned)
            wanted -= len(found)
    return np.concatenate(values), np.hstack(vectors)


# --- fitting -------------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class Whitening:
    """What the fit keeps: ``n`` distinct vectors with their ``sums``, and the components in falling order of variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact: Python integers where 64 bits could overflow."""
        largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
        if self.n * largest + max(map(abs, self.sums), default=0) < 1 << 63:
            return self.n * x - self.sums.astype(np.int64)
        return self.n * x.astype(object) - self.sums

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return deviations.astype(float) / self.n @ self.components / np.sqrt(self.variances)


def quantized(vector: str | Column) -> Column:
    """The vector as integers, or NULL if it is NULL or holds an entry that is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    grid = lambda c: F.greatest(F.least(F.floor(c.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)) + OFFSET
    return F.when(F.forall(vector, finite), F.transform(vector, grid))


def _matrices(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Equally long vectors as matrices of bounded size."""
    dims = len(vectors[0]) if len(vectors) else 1
    rows = max(BLOCK_ENTRIES // max(dims, 1), 1)
    for start in range(0, len(vectors), rows):
        part = vectors.slice(start, rows)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _count(fit_list: DataFrame, dims: int) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum, added up in halves of 32 bits."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(dims, np.int64), np.zeros(dims, np.int64)
        for batch in batches:
            for x in _matrices(batch.column(0)):
                n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
        columns = [np.arange(dims), np.full(dims, n), high, low]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "n", "high", "low"])

    parts = fit_list.select("x").mapInArrow(add, "place long, n long, high long, low long")
    rows = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("n", "high", "low")]).orderBy("place").collect()
    return rows[0].n, np.array([(row.high << 32) + row.low for row in rows], object)


def _covariance(fit_list: DataFrame, model: Whitening, whitened: bool = False) -> np.ndarray:
    """Covariance of the centred vectors or of the whitened ones. Tasks add up products, then the rows of those matrices."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for x in _matrices(batch.column(0)):
                away = model.deviations(x)
                centred = model.whiten(away) if whitened else away.astype(float) / model.n
                total = total + centred.T @ centred
        if isinstance(total, np.ndarray):
            yield _matrix_rows(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = (row for block in _matrices(batch.column(1)) for row in block)
            for place, row in zip(batch.column(0).to_pylist(), rows, strict=True):
                total[place] = total.get(place, 0) + row
        if total:
            yield _matrix_rows(total)

    schema = "place long, products array<double>"
    parts = fit_list.select("x").mapInArrow(multiply, schema).repartition("place").mapInArrow(add, schema)
    return np.array([row.products for row in sorted(parts.collect())]) / model.n


def _matrix_rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    products = pa.array([row.tolist() for row in rows.values()], pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), products], ["place", "products"])


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Components of all distinct vectors; None if no two vectors differ."""
    spark = vectors.sparkSession
    x = vectors.select(quantized(vector).alias("x")).where("size(x) > 0")
    lengths = x.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return None
    path = f"{run_dir(spark, 'whitening')}/distinct"
    x.where(F.size("x") == lengths.dims).distinct().write.parquet(path)
    fit_list = spark.read.parquet(path)
    n, sums = _count(fit_list, lengths.dims)
    none = np.empty(0)
    covariance = _covariance(fit_list, Whitening(n, sums, none, none, none))
    variances, found = leading_components(covariance, min(components, lengths.dims))
    solid = variances > lengths.dims * _EPS * max(variances[0], 0)
    if not solid.any():
        return None
    model = Whitening(n, sums, variances[solid], found[:, solid], variances[solid] / np.trace(covariance))
    error = np.abs(_covariance(fit_list, model, whitened=True) - np.eye(int(solid.sum()))).max()
    return Whitening(n, sums, model.variances, model.components, model.explained, float(error))


# --- applying ------------------------------------------------------------------------------------------------


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", found: str = "whitened") -> DataFrame:
    """``vectors`` without unusable rows and with a struct ``found``, which replaces a column of that name.

    ``values`` holds one number per component; ``deviation`` is the squared distance from the mean, times ``n`` squared, or
    NULL if it needs more than 64 bits.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(x: pa.Array) -> pa.Array:
        values, distances = [], []
        for rows in _matrices(x):
            away = shared.value.deviations(rows)
            values += shared.value.whiten(away).tolist()
            if float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] >= 2.0**62:
                away = away.astype(object)
            distances += [int(d) if d < 1 << 63 else None for d in (away * away).sum(1)]
        columns = [pa.array(distances, pa.int64()), pa.array(values, pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["deviation", "values"])

    usable = vectors.where(F.size(quantized(vector)) == len(model.sums))
    return usable.withColumn(found, F.arrow_udf(project, "deviation long, values array<double>")(quantized(vector)))


def whitened_embeddings_query(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the leading components, one row per embedding and component."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        columns = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in schema.split(", "))]
        return vectors.limit(0).select("vec_id", *columns)
    rows = whiten(vectors, model).select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("place", "value"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
