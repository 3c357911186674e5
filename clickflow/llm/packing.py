"""Pack tokenised documents into sequences of fixed capacity, wasting as little as possible.

Only lengths matter for packing, and there are at most as many as the capacity.
So the corpus is counted by length, the counts are packed by minimum bin slack
(the longest piece left, then the fullest combination of others that still
fits, by a subset sum over bits), and every combination is used as often as the
counts allow.  Pieces then look up their place by their rank among pieces of
equal length.  The plan stays a few thousand rows at any corpus size.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.remembered import Remembered
from clickflow.llm.storage import documents_of, written

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
END_OF_DOCUMENT = 0
REMEMBERED = 600_000
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The vocabulary never joins characters across white space, so ids are
    remembered per word.  A word of letters goes straight to the merge model,
    as normalising only puts it in lower case; punctuation after it is split
    off, and any other word passes the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.words = Remembered(self._encode_word, REMEMBERED)
        self.parts = Remembered(self._encode_part, REMEMBERED // 2)

    def _encode_part(self, part: str) -> bytes:
        if part.isalpha():
            shown = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
            ids = [token.id for token in self.merge(shown)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        core = text.rstrip(PUNCTUATION)
        lower = core.lower()
        if core.isalpha() and lower.isalpha() and is_normalized("NFC", core) and "\u03a3" not in core:
            tail = text[len(core) :]
            return self.parts[lower] + (self.parts[tail] if tail else b"")
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.encode().split()))


@lru_cache(maxsize=1)
def load_word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens and end mark, cut only where they exceed the capacity.

    Null and empty texts are a single end mark.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = load_word_ids(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"]):
                tokens = ids.encode(text or "") + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    held = tokens[at : at + 4 * capacity]
                    rows.append((i, piece, at // 4, len(held) // 4, zlib.crc32(held)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = batch["doc_id"].array.take(out["doc_id"].to_numpy(np.int64))
            yield out

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


def fullest_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum that fits ``room``.

    Bit s of ``reach`` tells whether the lengths seen so far can sum to s;
    long lengths come first, so short ones stay for later bins.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room and counts[n] > 0), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, earlier in reversed(steps):
        if not earlier >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths and how many bins use each; together they place every piece."""
    counts, plan = dict(counts), []
    for longest in sorted(counts, reverse=True):
        while counts[longest] > 0:
            counts[longest] -= 1
            bin_ = fullest_filling(counts, capacity - longest)
            counts[longest] += 1
            bin_[longest] = bin_.get(longest, 0) + 1
            times = min(counts[length] // used for length, used in bin_.items())
            for length, used in bin_.items():
                counts[length] -= used * times
            plan.append((times, bin_))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, bins, first bin, offset), sorted by length and rank."""
    rows, ranks, first_bin = [], {}, 0
    for times, bin_ in plan:
        offset = 0
        for length, used in bin_.items():
            rank = ranks.get(length, 0)
            rows.append((length, rank, times, first_bin, offset))
            ranks[length] = rank + used * times
            offset += used * length
        first_bin += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def ranked_by_length(pieces: DataFrame, shards: int) -> DataFrame:
    """Number the pieces of each length from 0, as ``rank``; no task holds all pieces of a length."""
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))
    sharded = pieces.withColumn("shard", shard)
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sharded.groupBy("length", "shard").count().select(
        "length", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    ranked = sharded.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "shard"])
    return ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("shard", "before")


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece with its sequence and its offset there.

    Sequences are gapless from offset 0.  Repeated rows are packed once each.
    """
    spark = documents.sparkSession
    pieces = written(spark, token_pieces(documents, tokenizer_dir, capacity), "token-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_bins(counts, capacity))
    keys = places[:, 0] << 44 | places[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(np.int64), batch.pop("rank").to_numpy(np.int64)
            _, first, bins, first_bin, offset = places[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            batch["sequence_id"] = first_bin + (rank - first) % np.maximum(bins, 1)
            batch["offset"] = offset + (rank - first) // np.maximum(bins, 1) * length
            yield batch

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = ranked_by_length(pieces, shards).select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInPandas(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def packed_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    return packed_pieces(documents_of(spark, folder))
