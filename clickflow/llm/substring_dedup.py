"""Remove passages of fifty words or more that an earlier document holds already.

Every fifty-word window has an anchor: the smallest hash among its short word
groups.  Equal windows have equal anchors, so it is enough to compare the
stretches of text (runs of windows) that share one.

Stretches that agree in full are settled by their hash.  The distinct ones of
an anchor are dealt to shards; each shard builds a compressed full-text index
of its stretches and streams them through it to find the windows that a
smaller id holds.

A passage that very many documents hold puts all that surrounds it under one
anchor.  Such an anchor is split before the search: word groups that many of
its stretches share are found, and each window takes the smallest of its other
groups as a second anchor.  Windows that reach beyond the passage part ways by
that, and those within it have become equal stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.fm_index import FmIndex, cut_windows, passages_of_earlier_owners
from clickflow.llm.storage import documents_of, written
from clickflow.llm.words import blocks, hash_runs, hash_windows, hash_words, mix, window_starts

WIDTH = 50
ANCHOR_WORDS = 8
SHARD_WORDS = 400_000
ANCHOR_LIMIT = 100_000
COMMON_SHARE = 1 / 8

RANGE = ["doc_id", "version", "start", "stop"]
RANGE_SCHEMA = "doc_id long, version int, start int, stop int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def runs_of(starts: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of neighbouring windows with one anchor."""
    new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (anchors[1:] != anchors[:-1])]))
    return new, np.append(new[1:], len(starts)) - 1


def versions(documents: DataFrame) -> DataFrame:
    """Ids and texts with a hash that tells different texts of one id apart."""
    return documents.select("doc_id", "text", F.hash("text").alias("version"))


def stretches(documents: DataFrame) -> DataFrame:
    """Runs of windows with one anchor, by word positions, and a hash of their content.

    A window that repeats an earlier one of its own text is left out.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, end, texts in blocks(batch["text"].tolist()):
                words, bounds = hash_words(texts)
                index, starts = window_starts(bounds, WIDTH)
                if not len(index):
                    continue
                windows = mix(hash_windows(words, WIDTH)[starts] + index.astype(np.uint64))
                fresh = np.sort(np.unique(windows, return_index=True)[1])
                index, starts = index[fresh], starts[fresh]
                anchors = sliding_minimum(hash_windows(words, ANCHOR_WORDS), WIDTH - ANCHOR_WORDS + 1)[starts]
                new, last = runs_of(starts, anchors)
                index, begin, stop = index[new], starts[new], starts[last] + WIDTH
                rows = batch.iloc[first:end]
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].to_numpy(np.int64)[index],
                        "version": rows["version"].to_numpy(np.int32)[index],
                        "start": (begin - bounds[index]).astype(np.int32),
                        "stop": (stop - bounds[index]).astype(np.int32),
                        "anchor": anchors[new].view(np.int64),
                        "content": hash_runs(words, begin, stop).view(np.int64),
                    }
                )

    return documents.mapInPandas(cut, f"{RANGE_SCHEMA}, anchor long, content long")


def copies_and_leads(runs: DataFrame, shared_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose whole content a smaller id holds under the same anchor, and the runs left to compare.

    Those are the first of each content, where an anchor has contents of
    several documents, and all runs of texts that share their id.
    """
    carried = [name for name in runs.columns if name not in ("anchor", "content")]
    leads = runs.groupBy("anchor", "content").agg(F.min(F.struct(*carried)).alias("lead"), F.max("doc_id").alias("last"))
    leads = written(runs.sparkSession, leads, "stretch-leads")
    copied = leads.where("lead.doc_id < last").select("anchor", "content", F.col("lead.doc_id").alias("holder"))
    copies = runs.join(copied, ["anchor", "content"]).where("doc_id > holder").select(*RANGE)
    varied = leads.groupBy("anchor").agg(F.min("lead.doc_id").alias("low"), F.max("lead.doc_id").alias("high")).where("low < high")
    leads = leads.join(varied.select("anchor"), "anchor").select("anchor", "lead.*")
    return copies, leads.unionByName(runs.join(shared_ids, "doc_id").select("anchor", *carried)).distinct()


def with_words(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted runs with the hashes of their words."""
    runs = F.collect_list(F.struct("anchor", "start", "stop")).alias("runs")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, end, texts in blocks(batch["text"].tolist()):
                words, bounds = hash_words(texts)
                rows = []
                for i, row in enumerate(batch.iloc[first:end].itertuples(index=False)):
                    own = words[bounds[i] : bounds[i + 1]]
                    for run in row.runs:
                        start, stop = run["start"], run["stop"]
                        rows.append((row.doc_id, row.version, start, stop, run["anchor"], own[start:stop].tobytes()))
                yield pd.DataFrame(rows, columns=[*RANGE, "anchor", "words"])

    texts = documents.join(wanted.groupBy("doc_id", "version").agg(runs), ["doc_id", "version"])
    return texts.mapInPandas(read, f"{RANGE_SCHEMA}, anchor long, words binary")


def joined_words(runs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All words of the runs in one array, and where each run begins (n + 1 entries)."""
    return np.frombuffer(b"".join(runs["words"]), np.uint64), np.concatenate([[0], np.cumsum(runs["stop"] - runs["start"])])


def common_groups(runs: DataFrame, large: DataFrame) -> DataFrame:
    """(anchor, common): the word groups that many runs of a large anchor hold, from rare to common.

    An anchor's runs are counted in shards.  A shard reports what at least
    COMMON_SHARE of its runs hold, so its report has a bounded length.
    """

    def count(shard: pd.DataFrame) -> pd.DataFrame:
        words, bounds = joined_words(shard)
        index, starts = window_starts(bounds, ANCHOR_WORDS)
        groups = hash_windows(words, ANCHOR_WORDS)[starts]
        once = np.unique(mix(groups + index.astype(np.uint64)), return_index=True)[1]
        groups, n = np.unique(groups[once], return_counts=True)
        often = n >= COMMON_SHARE * len(shard)
        return pd.DataFrame({"anchor": shard["anchor"].iloc[0], "word_group": groups[often].view(np.int64), "n": n[often]})

    shard = F.expr(f"pmod(xxhash64(doc_id, start), 1 + n_words div {SHARD_WORDS})")
    counts = runs.join(large, "anchor").groupBy("anchor", shard).applyInPandas(count, "anchor long, word_group long, n long")
    counts = counts.groupBy("anchor", "word_group").agg(F.sum("n").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "word_group")))
    return counts.groupBy("anchor").agg(ordered.alias("items")).select("anchor", F.col("items.word_group").alias("common"))


def split_runs(runs: DataFrame, common: DataFrame) -> DataFrame:
    """Runs of large anchors cut anew by a second anchor: the smallest group that is not common, else the rarest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, part in batch.groupby("anchor"):
                words, bounds = joined_words(part)
                index, starts = window_starts(bounds, WIDTH)
                groups, known = hash_windows(words, ANCHOR_WORDS), np.asarray(part["common"].iloc[0], np.int64).view(np.uint64)
                order = np.argsort(known)
                place = order[np.minimum(np.searchsorted(known, groups, sorter=order), len(known) - 1)]
                ranks = np.where(known[place] == groups, place.astype(np.uint64) | np.uint64(1 << 63), groups >> np.uint64(1))
                anchors = sliding_minimum(ranks, WIDTH - ANCHOR_WORDS + 1)[starts]
                new, last = runs_of(starts, anchors)
                index, begin, stop = index[new], starts[new], starts[last] + WIDTH
                offset = part["start"].to_numpy()[index] - bounds[index]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy()[index],
                        "version": part["version"].to_numpy()[index],
                        "start": (begin + offset).astype(np.int32),
                        "stop": (stop + offset).astype(np.int32),
                        "anchor": mix(anchors[new] + np.array([anchor]).view(np.uint64)).view(np.int64),
                        "content": hash_runs(words, begin, stop).view(np.int64),
                        "words": [words[a:b].tobytes() for a, b in zip(begin, stop)],
                    }
                )

    return runs.join(common, "anchor").mapInPandas(cut, f"{RANGE_SCHEMA}, anchor long, content long, words binary")


def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Word ranges of the shard's runs that smaller ids hold too."""
    words, bounds = joined_words(shard)
    lengths = np.diff(bounds)
    ends = np.cumsum(lengths + 1) - 1
    text = np.zeros(ends[-1] + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = np.unique(words, return_inverse=True)[1] + 1
    owners = np.unique(shard["doc_id"], return_inverse=True)[1]
    index = FmIndex(text, np.repeat(owners, lengths + 1), WIDTH)
    row, begin, end = cut_windows(ends - lengths, ends, WIDTH)
    part, start, stop = passages_of_earlier_owners(index, begin, end, owners[row], WIDTH).T
    row = row[part]
    found = shard.iloc[row][RANGE]
    offset = found["start"].to_numpy() + begin[part] - (ends - lengths)[row]
    return found.assign(start=offset + start, stop=offset + stop)


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Word ranges that consist of windows a smaller id holds too.

    Where a document repeats a window, at least its first place is in a range.
    Anchors with more than ANCHOR_LIMIT words are split for as long as that
    halves them.  What then stays together has nearly all word groups in
    common, so there are few different runs of it.
    """
    spark = documents.sparkSession
    known = versions(documents.where(F.col("doc_id").isNotNull()))
    shared_ids = known.groupBy("doc_id").agg(F.min("version").alias("low"), F.max("version").alias("high")).where("low < high")
    shared_ids = written(spark, shared_ids.select("doc_id"), "shared-ids")
    copies, leads = copies_and_leads(written(spark, stretches(known), "stretches"), shared_ids)
    runs = written(spark, with_words(known, leads), "stretch-words")
    before = None
    while True:
        sizes = runs.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("n_words"))
        large = written(spark, sizes.where(F.col("n_words") > ANCHOR_LIMIT), "large-anchors")
        n_words = large.agg(F.sum("n_words")).first()[0]
        if n_words is None or before is not None and 2 * n_words > before:
            break
        before = n_words
        common = written(spark, common_groups(runs, large), "common-groups")
        more, leads = copies_and_leads(written(spark, split_runs(runs, common), "split-stretches"), shared_ids)
        copies = copies.unionByName(more)
        runs = written(spark, runs.join(large, "anchor", "left_anti").unionByName(leads), "stretch-words")

    total = runs.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(1 + total // SHARD_WORDS))
    return copies.unionByName(runs.groupBy(shard).applyInPandas(search_shard, RANGE_SCHEMA))


def kept_words(text: bytes, ranges: list[dict]) -> np.ndarray:
    """Which words stay when the windows in ``ranges`` go, wherever the text holds them."""
    windows = hash_windows(hash_words([text])[0], WIDTH)
    held = np.zeros(len(windows), bool)
    for item in ranges:
        held[item["start"] : item["stop"] - WIDTH + 1] = True
    held = np.isin(windows, windows[held]).astype(np.int64)
    none = np.zeros(WIDTH, np.int64)
    return np.cumsum(np.concatenate([held, none]) - np.concatenate([none, held]))[:-1] == 0


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, word counts, digest of the words left and the text they make, for every document.

    Windows are judged on the input, so a passage stays in the smallest id
    that holds it and goes everywhere else.  Texts of fewer than fifty words,
    null texts and rows without an id lose nothing.  Rows that share an id
    never take words from each other, and each gives a row of the result.
    The words left are joined by single spaces.
    """
    ranges = repeated_ranges(documents).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                text = (text.as_py() or "").encode()
                words = text.split()
                left = list(compress(words, kept_words(text, ranges.as_py()).tolist())) if ranges.is_valid else words
                joined = b" ".join(left)
                rows.append((len(words), len(words) - len(left), hashlib.sha256(joined).hexdigest(), joined.decode()))
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    texts = versions(documents).join(ranges, ["doc_id", "version"], "left").select("doc_id", "text", "ranges")
    return texts.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def without_repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    return without_repeated_passages(documents_of(spark, folder)).drop("kept_text")
