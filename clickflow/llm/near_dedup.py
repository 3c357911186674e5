"""Near-duplicate documents by weighted minimum hashing, banding and verification.

A text is its set of five-word shingles, weighted by how often they occur.
For each shingle, arrivals of a random process whose rate is the weight fall
on the registers of a signature; a register keeps its earliest arrival, and a
text is done as soon as no later arrival can be the earliest of any.  Equal
registers estimate the probability Jaccard similarity.  Texts that agree in
all registers of a band are candidates, and a candidate pair counts only if
the true share of common shingles is high enough.

Within a band's bucket each text is compared with the bucket's smallest id.
Where that leaves several classes, the other pairs are found by how their texts
differ from that first one.  If a text is not similar to the first, every text
similar to it shares some of these differences, and the sizes tell how many.
So it is enough to join the rarest differences: texts that only have the first
one's wording in common never meet, and no similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.storage import documents_of, written
from clickflow.llm.words import blocks, hash_runs, hash_words, mix, window_starts

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of every distinct shingle, sorted by both.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, bounds = hash_words(texts)
    index, starts = window_starts(bounds, SHINGLE)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE))
    ends = np.concatenate([starts + SHINGLE, bounds[short + 1]])
    index, hashes = np.concatenate([index, short]), hash_runs(words, np.concatenate([starts, bounds[short]]), ends)
    order = np.lexsort((hashes, index))
    index, hashes = index[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(index) != 0) | (hashes[1:] != hashes[:-1])])[: len(index)])
    return index[new], hashes[new], np.diff(np.append(new, len(index)))


def signatures(index: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` registers per text; texts without shingles keep zeros."""
    earliest = np.full(n * size, np.inf)
    winner = np.zeros(n * size, np.uint64)
    time, element, turn = np.zeros(len(index)), hashes, 0
    while len(index):
        turn += 1
        draw = mix(element + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        slot = index * size + (mix(draw + np.uint64(turn)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        wins = time == earliest[slot]
        winner[slot[wins]] = element[wins]
        alive = time < earliest.reshape(n, size).max(axis=1)[index]
        index, element, weights, time = index[alive], element[alive], weights[alive], time[alive]
    return winner.reshape(n, size)


def band_keys(documents: DataFrame) -> DataFrame:
    """doc_id and one key per band of every text with words."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, end, texts in blocks(batch["text"].tolist()):
                index, hashes, counts = shingles(texts)
                registers = signatures(index, hashes, 1 + np.log2(counts), len(texts)).reshape(len(texts), BANDS, ROWS)
                keys = np.arange(1, BANDS + 1, dtype=np.uint64)
                for row in range(ROWS):
                    keys = mix(keys + registers[:, :, row])
                has_words = np.isin(np.arange(len(texts)), index)
                ids = batch["doc_id"].iloc[first:end][has_words]
                yield pd.DataFrame({"doc_id": ids.array, "keys": pd.Series(list(keys[has_words].view(np.int64)), dtype=object)})

    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return known.mapInPandas(sign, "doc_id long, keys array<long>")


def shared_buckets(documents: DataFrame) -> DataFrame:
    """(key, doc_id, first) for buckets of at least two ids; ``first`` is the smallest."""
    entries = written(documents.sparkSession, band_keys(documents), "band-keys").select(F.explode("keys").alias("key"), "doc_id")
    buckets = entries.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return entries.join(buckets.select("key", "first"), "key")


def shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id and its sorted distinct shingle hashes as bytes."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, end, texts in blocks(batch["text"].tolist()):
                index, hashes, _ = shingles(texts)
                cuts = np.searchsorted(index, np.arange(len(texts) + 1))
                sets = [hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:end].array, "shingles": sets})

    return documents.select("doc_id", "text").mapInPandas(collect, "doc_id long, shingles binary")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between the classes of the pairs whose shingle sets have at least this Jaccard similarity.

    ``pairs`` holds two documents ``left_id`` and ``right_id`` and their classes ``a`` and ``b``.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            close = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                close.append(both >= similarity * (len(left) + len(right) - both))
            yield batch.loc[np.array(close, bool), ["a", "b"]]

    side = lambda name: sets.select(F.col("doc_id").alias(f"{name}_id"), F.col("shingles").alias(name))
    return pairs.join(side("left"), "left_id").join(side("right"), "right_id").mapInPandas(compare, "a long, b long")


def differences(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """How each text differs from the ``first`` of its group: shingles that only one of the two has.

    Two texts x and y are similar if their sets differ in at most c * (|x| + |y|)
    shingles, so they share at least half of ``excess`` of x plus that of y, where
    excess is the number of differences less c * size.  A text that is not near
    the first has an excess above c * |first|.  A text shares one of its ``probe``
    rarest differences with every such text that it is similar to.
    """
    c = (1 - similarity) / (1 + similarity)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for left, right in zip(batch.pop("left"), batch.pop("right")):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                other = np.setxor1d(left, right, assume_unique=True)
                both = (len(left) + len(right) - len(other)) // 2
                excess = len(other) - c * len(right)
                shared = int(np.floor((excess + c * len(left)) / 2 + 1e-9)) + 1
                near = both >= similarity * (len(left) + len(right) - both)
                rows.append((near, excess, len(other) - shared + 1, other.view(np.int64)))
            yield batch.join(pd.DataFrame(rows, batch.index, ["near", "excess", "probe", "shingles"]))

    left = sets.select(F.col("doc_id").alias("first"), F.col("shingles").alias("left"))
    texts = members.join(left, "first").join(sets.withColumnRenamed("shingles", "right"), "doc_id")
    texts = texts.select("first", "doc_id", "class_id", "left", "right")
    return texts.mapInPandas(compare, "first long, doc_id long, class_id long, near boolean, excess double, probe int, shingles array<long>")


def remaining_pairs(shared: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of documents in different classes of a bucket that can be similar, though one is not near the bucket's first.

    Differences that only one class has cannot link classes.  They come first in
    the order, then the others from rare to common.
    """
    members = shared.select("first", "doc_id").distinct().join(classes, "doc_id")
    several = members.groupBy("first").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.count("*").alias("n"))
    members = members.join(several.where("low < high and n > 2").select("first"), "first")
    texts = written(shared.sparkSession, differences(members, sets, similarity), "differences")

    single = texts.select("first", "doc_id", "class_id", F.explode("shingles").alias("shingle"))
    common = single.groupBy("first", "shingle").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.count("*").alias("n")
    ).where("low < high")
    ranked = single.join(common.select("first", "shingle", "n"), ["first", "shingle"]).groupBy("first", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common")
    )
    ranked = texts.withColumn("n_single", F.size("shingles")).drop("shingles").join(ranked, ["first", "doc_id"])
    ranked = ranked.withColumn("n_single", F.col("n_single") - F.size("common"))
    ranked = written(shared.sparkSession, ranked, "ranked-differences")

    def side(table: DataFrame, doc_id: str, class_id: str, name: str) -> DataFrame:
        columns = [F.col("doc_id").alias(doc_id), F.col("class_id").alias(class_id), F.col("near").alias(f"{name}_near")]
        columns += [F.col("excess").alias(f"{name}_excess"), F.size("common").alias("size"), "n_single", "probe"]
        places = table.select("first", *columns, F.posexplode("common").alias("place", "item"))
        places = places.withColumn("shingle", F.col("item.shingle")).withColumn(f"{name}_rest", F.col("size") - F.col("place"))
        if name == "left":
            places = places.where("n_single + place < probe")
        return places.drop("size", "n_single", "probe", "place", "item")

    left, right = side(ranked, "left_id", "a", "left"), side(ranked.where("not near"), "right_id", "b", "right")
    return (
        left.join(right, ["first", "shingle"])
        .where("a <> b and (left_near or left_id < right_id)")
        .where("least(left_rest, right_rest) >= (left_excess + right_excess) / 2 - 1e-9")
        .select("left_id", "right_id", "a", "b")
        .distinct()
    )


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after joining those that ``links`` (a, b) connect."""
    joined = components(links).toDF("class_id", "joined")
    return classes.join(joined, "class_id", "left").select("doc_id", F.coalesce("joined", "class_id").alias("class_id"))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``class_id`` is the smallest id of its near-duplicates, ``kept`` marks that one.

    Classes are connected by pairs of at least ``similarity``.  Texts without
    words and rows without an id are classes of their own.
    """
    spark = documents.sparkSession
    shared = written(spark, shared_buckets(documents), "shared-buckets")
    members = shared.select("doc_id").distinct()
    sets = written(spark, shingle_sets(documents.select("doc_id", "text").join(members, "doc_id")), "shingle-sets")

    pairs = shared.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = pairs.select("a", "b", F.col("a").alias("left_id"), F.col("b").alias("right_id"))
    classes = members.withColumn("class_id", F.col("doc_id"))
    links = written(spark, verified(pairs, sets, similarity), "near-links")
    classes = written(spark, joined_classes(classes, links), "near-classes")
    links = written(spark, verified(remaining_pairs(shared, classes, sets, similarity), sets, similarity), "near-links")
    classes = written(spark, joined_classes(classes, links), "near-classes")
    rows = documents.select("doc_id").join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def near_duplicate_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_classes(documents_of(spark, folder))
