"""Byte-level BPE: encode whole texts by a rank file and decode the ids again.

A pre-token that is a vocabulary entry is found by a minimal perfect hash in
one probe.  All others are merged: a heap over linked bytes always joins the
pair of lowest rank.  Results are remembered per chunk between single spaces,
as natural text repeats its words.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.remembered import Remembered
from clickflow.llm.storage import documents_of

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 600_000
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """Minimal perfect hash over byte strings: n keys in n slots, one probe each.

    Keys fall into buckets; from the largest bucket on, each gets the first
    displacement that sends all its keys to free slots.  Buckets of one key
    store their slot directly, as a negative number.
    """

    def __init__(self, ids: dict[bytes, int]):
        self.size = max(1, len(ids))
        self.keys: list[bytes | None] = [None] * self.size
        self.ids = [0] * self.size
        self.shift = [0] * self.size
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for key in ids:
            code = self._code(key)
            buckets.setdefault(code % self.size, []).append((code, key))
        free = None
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) > 1:
                shift, slots = 1, [self._slot(code, 1) for code, _ in members]
                while len(set(slots)) < len(slots) or any(self.keys[s] is not None for s in slots):
                    shift += 1
                    slots = [self._slot(code, shift) for code, _ in members]
            else:
                free = free or iter([s for s, key in enumerate(self.keys) if key is None])
                slots = [next(free)]
                shift = -slots[0] - 1
            self.shift[bucket] = shift
            for slot, (_, key) in zip(slots, members):
                self.keys[slot], self.ids[slot] = key, ids[key]

    @staticmethod
    def _code(key: bytes) -> int:
        return zlib.crc32(key) | zlib.crc32(key[::-1]) << 32

    def _slot(self, code: int, shift: int) -> int:
        return ((code ^ (shift * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 40 & 0xFFFFFFFFFF) % self.size

    def get(self, key: bytes) -> int | None:
        code = self._code(key)
        shift = self.shift[code % self.size]
        slot = -shift - 1 if shift < 0 else self._slot(code, shift)
        return self.ids[slot] if self.keys[slot] == key else None


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join neighbours by lowest rank, leftmost first, until no pair is known.

    ``end`` and ``start`` link each part to its neighbours; ``end`` is 0 for a
    part that was joined to the one before.  A heap entry packs rank, left
    edge and right edge of a pair, and is stale if those no longer are a pair.
    """
    n = len(token)
    end, start = [*range(1, n + 1), 0], [*range(-1, n)]
    bits = n.bit_length()
    mask, find = (1 << bits) - 1, ranks.get
    heap = [(rank << bits | i) << bits | i + 2 for i in range(n - 1) if (rank := find(token[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        stop, left = entry & mask, entry >> bits & mask
        middle = end[left]
        if not middle or end[middle] != stop:
            continue
        end[middle], end[left], start[stop] = 0, stop, left
        if stop < n and (rank := find(token[left : end[stop]])) is not None:
            heapq.heappush(heap, (rank << bits | left) << bits | end[stop])
        before = start[left]
        if before >= 0 and (rank := find(token[before:stop])) is not None:
            heapq.heappush(heap, (rank << bits | before) << bits | stop)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[token[at : end[at]]])
        at = end[at]
    return ids


class _LooseSpace(Exception):
    """A chunk touches white space, so its pre-tokens depend on its neighbours."""


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.tokens = Remembered(self._encode_token, REMEMBERED // 2)
        self.chunks = Remembered(self._encode_chunk, REMEMBERED)
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def _encode_token(self, token: str) -> list[int]:
        data = token.encode()
        rank = self.whole.get(data)
        return merge_bytes(data, self.ranks) if rank is None else [rank]

    def _encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a chunk that follows a single space and ends before one."""
        word = chunk.rstrip(PUNCTUATION)
        if word.isalpha():
            tail = chunk[len(word) :]
            return self.tokens[" " + word] + (self.tokens[tail] if tail else [])
        if not chunk or chunk[0] <= " " or chunk[-1] <= " " or chunk[0].isspace() or chunk[-1].isspace():
            raise _LooseSpace
        return self.encode_span(" " + chunk)

    def encode_span(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.tokens.__getitem__, self.split(text))))

    def encode(self, text: str) -> list[int]:
        """Ids of a text.  A single space between visible characters always starts a pre-token."""
        first, *rest = text.split(" ")
        try:
            if not first or first[-1] <= " " or first[-1].isspace():
                raise _LooseSpace
            return [*self.encode_span(first), *chain.from_iterable(map(self.chunks.__getitem__, rest))]
        except _LooseSpace:
            return self.encode_span(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=1)
def load_bpe(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def encoded_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every text.

    Null and empty texts have no tokens and the digests of an empty string.
    ``tokenizer_dir`` must exist on every executor; each looks up TOKENIZER_DIR without it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
        own = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
        numerals = [str(i) for i in range(max(bpe.bytes_of, default=0) + 1)]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text.as_py() or "")
                shown = " ".join(map(numerals.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(shown).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            out = pa.Table.from_pylist([dict(zip(own.names, row)) for row in rows], own)
            yield from out.add_column(0, "doc_id", batch["doc_id"]).combine_chunks().to_batches()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED_SCHEMA)


def encoded_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    return encoded_documents(documents_of(spark, folder))
