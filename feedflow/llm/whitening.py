"""Whitening of embeddings with eigenvectors refined to double precision.

Spark adds up the covariance in whole numbers, so it is exact whatever the order of
rows. Its eigenvectors are first found in single precision and then corrected by
matrix multiplications in extended precision (Ogita and Aishima's iterations), each
of which doubles the number of right digits. Eigenvalues too close to be told apart
get a small eigenproblem of their own, shifted by their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.llm.texts import read_table
from feedflow.llm.vectors import common_width, on_grid

COMPONENTS = 16
# Steps of the grid per unit.
GRID = 64
# Entries of more steps count as this many.
LARGEST = 1 << 40
# Products of entries below this are multiplied in double precision without rounding.
SMALL = 1 << 22
EXTENDED = np.longdouble


def refined_eigenvectors(matrix: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors, as columns, of a symmetric matrix."""
    a = matrix.astype(EXTENDED)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(len(a)), np.eye(len(a), dtype=EXTENDED)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(EXTENDED)
    one, last = np.eye(len(a), dtype=EXTENDED), np.inf
    for _ in range(steps):
        skew, inner = one - x.T @ x, x.T @ (a @ x)
        values = np.diag(inner) / (1 - np.diag(skew))
        gap = values[None] - values[:, None]
        near = np.abs(gap) <= 2 * (np.abs(inner - np.diag(values)).sum(0).max() + np.abs(skew).sum(0).max())
        change = np.where(near, skew / 2, (inner + values * skew) / np.where(near, 1, gap))
        x = x + x @ change
        for group in _groups(near):
            part = x[:, group]
            shift = values[group].mean()
            small = part.T @ (a @ part - shift * part)
            size = np.abs(small).max()
            if size > np.finfo(EXTENDED).eps * len(a):
                x[:, group] = part @ np.linalg.eigh((small / size).astype(float))[1].astype(EXTENDED)
        # Each change is about the square of the one before, until only rounding is left.
        size = np.abs(change).max()
        if size < 1e-8 and size > last / 4:
            break
        last = size
    # Rounding inside close groups tilts their vectors against each other.
    for _ in range(2):
        x = x + x @ (one - x.T @ x) / 2
    values = ((a @ x) * x).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _groups(near: np.ndarray) -> Iterator[np.ndarray]:
    """Sets of two or more indices that are linked by ``near``."""
    left = set(range(len(near)))
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {j for i in new for j in np.flatnonzero(near[i]).tolist()} - group
        left -= group
        if len(group) > 1:
            yield np.array(sorted(group))


@dataclass
class Whitening:
    """What whitening needs to know of a table: exact sums over its distinct vectors, and the components."""

    width: int
    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def exact_products(points: np.ndarray) -> np.ndarray:
    """``points.T @ points`` in whole numbers of any size."""
    total = np.zeros((points.shape[1],) * 2, object)
    if np.abs(points).max(initial=0) >= SMALL:
        return total + points.astype(object).T @ points.astype(object)
    for i in range(0, len(points), 512):  # sums of 512 such products are exact in double precision
        part = points[i:i + 512].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def extended(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers of any size in extended precision."""
    high = numbers.astype(float)
    rest = numbers - np.vectorize(int, otypes=[object])(high)
    return high.astype(EXTENDED) + rest.astype(float)


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a table's distinct vectors, entries rounded down to 1/64.

    Vectors with a null or non-finite entry, or of another length than most, take no
    part; with none left there is nothing to fit. Directions in which the vectors
    don't differ are no components. Sums of products are whole numbers, so no digit
    is lost to a mean far from zero. Only these sums reach the driver.
    """
    width = common_width(rows, vector)
    if not width:
        return None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = on_grid(batch[vector], width, GRID, LARGEST)[1]
            yield pa.record_batch([pa.array([p.tobytes() for p in points], pa.binary())], names=["point"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1,) * 2, object)
        for batch in batches:
            points = np.frombuffer(b"".join(batch["point"].to_pylist()), np.int64).reshape(-1, width)
            total += exact_products(np.column_stack([np.ones(len(points), np.int64), points]))
        i, j = np.triu_indices(width + 1)
        sums = pa.array([Decimal(int(t)) for t in total[i, j]], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["i", "j", "total"])

    points = rows.select(vector).mapInArrow(pack, "point binary").distinct()
    sums = points.mapInArrow(multiply, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    products = np.zeros((width + 1,) * 2, object)
    for i, j, total in sums.collect():
        products[i, j] = products[j, i] = int(total)
    n, means = int(products[0, 0]), products[0, 1:]
    if not n:
        return None
    covariance = extended(n * products[1:, 1:] - np.outer(means, means)) / EXTENDED(n) ** 2
    values, vectors = refined_eigenvectors(covariance)
    kept = min(components, int((values > values[0] * 1e-13).sum()))
    values, vectors = values[:kept], vectors[:, :kept]
    scaled = (vectors / np.sqrt(values)).astype(float)
    off = scaled.T.astype(EXTENDED) @ covariance @ scaled - np.eye(kept)
    return Whitening(width, n, means.tolist(), values.astype(float), scaled,
                     (values / np.trace(covariance)).astype(float) if kept else np.zeros(0), float(np.abs(off).max(initial=0)))


def whiten(rows: DataFrame, fit: Whitening, vector: str = "embedding") -> DataFrame:
    """Replaces usable vectors by ``whitened``, an entry per component; rows of other vectors go.

    Adds ``deviation``: the squared distance from the mean, in grid steps times
    ``fit.rows``, without rounding. Repeated rows stay; existing columns of these
    names are replaced.
    """
    kept = [f for f in rows.schema.fields if f.name not in (vector, "whitened", "deviation")]
    schema = T.StructType(kept + T.StructType.fromDDL("whitened array<double>, deviation decimal(38,0)").fields)
    n, sums = fit.rows, np.array(fit.sums, object)
    mean, squares = extended(sums) / n, int((sums * sums).sum())
    whole = max(map(abs, fit.sums)) * fit.width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, points = on_grid(batch[vector], fit.width, GRID, LARGEST)
            big = np.abs(points).max(initial=1)
            exact = points if big < SMALL and int(big) * whole < 1 << 62 else points.astype(object)
            own, with_sums = (exact * exact).sum(1).tolist(), (exact @ sums.astype(exact.dtype)).tolist()
            deviations = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip(own, with_sums, strict=True)]
            white = (points - mean).astype(float) @ fit.vectors
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            left = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [left[f.name] for f in kept] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                                                pa.array(deviations, pa.decimal128(38, 0))], names=schema.names)

    return rows.select(*[f.name for f in kept], vector).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's first 16 whitened components, with each one's share of the variance."""
    rows = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(rows)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>")
    return whiten(rows, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
