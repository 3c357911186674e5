"""Short codes for vectors: each part is named by its nearest codebook entry.

The codebooks come from rounds of assigning every part and averaging, in whole
numbers, so results are exact and do not depend on how rows are dealt.

Finding the nearest entry goes by a coarse grid.  For the cell that a part lies
in, entries are ruled out whose least distance to the cell is above another
entry's greatest one.  What is left is remembered per cell, and only those
entries are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from clickflow.llm.vectors import embeddings_of, lists, matrix, shape_of, total, whole_vectors

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
CELLS_HELD = 200_000


class NearestEntries:
    """Nearest entries of one codebook (entries x components), with a memory of grid cells.

    The cells are a quarter as wide as the entries are spread out.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.width = max(1, int(entries.std(axis=0).mean() / 4)) if entries.size else 1
        self.known: dict[bytes, np.ndarray] = {}

    def possible(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to some point of each cell."""
        low = (cells * self.width)[:, None, :]
        below, above = self.entries - low, low + (self.width - 1) - self.entries
        least = np.maximum(np.maximum(-below, -above), 0)
        outside = np.where((below >= 0) & (above >= 0), 0, least)
        greatest = np.maximum(np.abs(below), np.abs(above))
        return (outside**2).sum(axis=2) <= (greatest**2).sum(axis=2).min(axis=1)[:, None]

    def remembered(self, cells: np.ndarray) -> np.ndarray:
        """``possible`` for every row of ``cells``, worked out once per cell."""
        keys = np.ascontiguousarray(cells).view(f"V{cells.itemsize * cells.shape[1]}").ravel().tolist()
        new = {key: row for row, key in enumerate(keys) if key not in self.known}
        if new:
            if len(self.known) + len(new) > CELLS_HELD:
                self.known = {}
                new = {key: row for row, key in enumerate(keys)}
            self.known.update(zip(new, self.possible(cells[list(new.values())])))
        return np.array([self.known[key] for key in keys])

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each point's nearest entry; the first of equally near ones."""
        rows, entries = np.nonzero(self.remembered(points // self.width))
        distances = ((points[rows] - self.entries[entries]) ** 2).sum(axis=1)
        starts = np.searchsorted(rows, np.arange(len(points)))
        nearest = np.minimum.reduceat(distances, starts)
        hits = np.flatnonzero(distances == nearest[rows])
        first = hits[np.searchsorted(rows[hits], np.arange(len(points)))]
        return entries[first], nearest


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids (parts x entries x components).

    An id that stands in several rows counts once, with its smallest vector.
    """
    ids = vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    rows = vectors.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("x").alias("x")).orderBy("vec_id").collect()
    return np.array([row["x"] for row in rows], np.int64).reshape(len(rows), parts, -1).swapaxes(0, 1)


def _part_sums(searches: list[NearestEntries]):
    """Measure for ``total``: per part and entry, the sums of its points' components and their number."""

    def measure(rows: np.ndarray) -> np.ndarray:
        sums = []
        for search, points in zip(searches, np.split(rows, len(searches), axis=1)):
            chosen = search(points)[0] == np.arange(len(search.entries))[:, None]
            sums.append(chosen.astype(np.int64) @ np.column_stack([points, np.ones(len(points), np.int64)]))
        return np.array(sums)

    return measure


def codebooks_of(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors`` (see ``whole_vectors``): parts x entries x components.

    The driver holds the codebooks and one round's sums, whatever the number of
    vectors.  An entry that no part chose stays as it is.
    """
    count, length = shape_of(vectors)
    if length % parts:
        raise ValueError(f"vectors of {length} components do not split into {parts} equal parts")
    if not count:
        return np.zeros((parts, 0, 0), np.int64)
    books = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if books.size else 0):
        sums = total(vectors, _part_sums([NearestEntries(book) for book in books]), "long")
        sums = sums.reshape(*books.shape[:2], -1)
        sizes = sums[:, :, -1:]
        books = np.where(sizes > 0, sums[:, :, :-1] // np.maximum(sizes, 1), books)
    return books


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` without x, with ``code`` (an entry per part) and ``error``, the squared distance to it.

    Squared distances must fit in a long.
    """
    kept = [field for field in vectors.schema if field.name != "x"]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NearestEntries(book) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [search(points) for search, points in zip(searches, np.split(matrix(batch), len(books), axis=1))]
            code = np.column_stack([entries for entries, _ in found]).astype(np.int32)
            error = pa.array(sum(distances for _, distances in found))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), lists(code), error], [*(f.name for f in kept), "code", "error"])

    schema = vectors.drop("x").schema.add("code", ArrayType(IntegerType())).add("error", LongType())
    return vectors.mapInArrow(codes, schema)


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable vector, with the error of all vectors of its label."""
    vectors = whole_vectors(embeddings_of(spark, folder), SCALE, "vec_id", "label")
    books = codebooks_of(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = coded(vectors, books)
    labels = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    two_digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.concat_ws("", two_digits).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
