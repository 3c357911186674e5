"""Whitened vectors: the strongest directions of the data, each with variance one.

The directions are found by subspace iteration with a Chebyshev filter.  Spark
multiplies the covariance of all distinct vectors with a block of directions,
without ever building it; a polynomial of such products damps everything below
the block.  An orthogonal basis and a small eigenvalue problem on the driver
then give the best directions within the block.  This repeats until what is
left of ``V q - e q`` certifies them to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from clickflow.llm.storage import written
from clickflow.llm.vectors import embeddings_of, lists, matrix, shape_of, total, whole_vectors

SCALE = 256
COMPONENTS = 4
BLOCK, DEGREE = 32, 6
CERTIFIED, ROUNDING = 16 * np.finfo(float).eps, 1e-12


def _filtered(product: Callable, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``; ``image`` is the product with ``block``.

    It is small between ``low`` and ``high`` and grows fast beyond; dividing by
    its value at ``top`` keeps the numbers in range.
    """
    centre, radius = (high + low) / 2, max((high - low) / 2, ROUNDING * top)
    first = scale = radius / (top - centre)
    before, now = block, (image - centre * block) * (scale / radius)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - centre * now) * (2 * following / radius) - scale * following * before
        scale = following
    return now


def leading_directions(
    product: Callable[[np.ndarray], np.ndarray], length: int, components: int, block: int = BLOCK, degree: int = DEGREE
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors (as columns) of a symmetric matrix.

    ``product`` multiplies the matrix with a few columns.
    """
    random = np.random.default_rng(0)
    basis = np.linalg.qr(random.standard_normal((length, min(max(block, components), length))))[0]
    low, last = np.inf, np.inf
    while True:
        image = product(basis)
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        left = np.linalg.norm(image - basis * values, axis=0)
        worst = left[:components].max()
        if worst <= CERTIFIED * values[0] or last / 2 < worst <= ROUNDING * values[0]:
            return values[:components], basis[:, :components]
        last = worst
        low = max(0.0, min(low, values[-1] - left[-1]))
        basis = np.linalg.qr(_filtered(product, basis, image, low, values[-1], values[0], degree))[0]


@dataclass
class Whitening:
    """The strongest directions of ``count`` distinct vectors with ``sums`` per component.

    Called with vectors as rows it gives their whitened values, NaN for a
    direction without variance.  ``identity_error`` is how far the covariance of
    the other values is from the identity.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def varied(self) -> np.ndarray:
        return self.variances > ROUNDING * self.trace

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        deviations = np.sqrt(np.where(self.varied, self.variances, np.nan))
        return (rows - self.sums / self.count) @ self.directions / deviations


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening for ``vectors`` (see ``whole_vectors``); equal vectors count once.

    Shorter vectors have fewer than ``components`` directions; a table without
    vectors has no whitening (None).
    """
    distinct = written(vectors.sparkSession, vectors.select("x").distinct(), "distinct-vectors")
    count, length = shape_of(distinct)
    if not count:
        return None
    sums = total(distinct, lambda rows: rows.sum(axis=0), "long")
    mean = sums / count
    trace = total(distinct, lambda rows: ((rows - mean) ** 2).sum(axis=0)).sum() / count

    def product(block: np.ndarray) -> np.ndarray:
        def centred(rows: np.ndarray) -> np.ndarray:
            rows = rows - mean
            return rows.T @ (rows @ block)

        return total(distinct, centred).reshape(block.shape) / count

    variances, directions = leading_directions(product, length, min(components, length))
    found = Whitening(count, sums, variances, directions, trace)
    if found.varied.any():

        def products(rows: np.ndarray) -> np.ndarray:
            values = found(rows)[:, found.varied]
            return values.T @ values

        covariance = total(distinct, products).reshape(found.varied.sum(), -1) / count
        found.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return found


def whitened(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vectors`` without x, with ``whitened`` (a value per direction, null without variance) and ``deviation``.

    deviation is the squared distance from the mean times the squared count, in
    whole numbers; null where it does not fit in a long.
    """
    kept = [field for field in vectors.schema if field.name != "x"]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch)
            distances = ((whitening.count * rows - whitening.sums) ** 2).sum(axis=1)
            too_far = ((whitening.count * rows.astype(float) - whitening.sums) ** 2).sum(axis=1) > 2.0**63 * (1 - 1e-9)
            columns = [*(batch[f.name] for f in kept), lists(whitening(rows)), pa.array(distances, mask=too_far)]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "whitened", "deviation"])

    schema = vectors.drop("x").schema.add("whitened", ArrayType(DoubleType())).add("deviation", LongType())
    return vectors.mapInArrow(projected, schema)


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable vector and direction."""
    vectors = whole_vectors(embeddings_of(spark, folder), SCALE, "vec_id")
    whitening = fitted(vectors)
    if whitening is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*(F.lit(float(v / whitening.trace) if whitening.trace else None) for v in whitening.variances)).cast("array<double>")
    rows = whitened(vectors, whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(whitening.count).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(whitening.identity_error).alias("identity_error"),
    )
