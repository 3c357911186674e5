"""Hashes of words and word windows for whole batches of texts in numpy.

Words are runs of anything but ASCII white space.  A polynomial prefix sum
over the bytes (modulo 2**64) gives the hash of every word by one
subtraction, and the same sum over words gives the hash of every window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE.encode())] = True
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class _Powers:
    """Powers of an odd base and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; one-to-one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def blocks(texts: list[str | None]) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of texts of about BLOCK_BYTES: first index, end index, encoded texts."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield first, i + 1, held
            first, size, held = i + 1, 0, []
    if held:
        yield first, len(texts), held


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts``, and where each text's words begin (n + 1 entries)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    space = _IS_SPACE[data]
    up, down = _BYTE_POWERS.upto(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up, dtype=np.uint64)])
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return hashes, bounds


def hash_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to its end."""
    up, down = _WORD_POWERS.upto(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words."""
    starts = np.arange(max(0, len(words) - width + 1))
    return hash_runs(words, starts, starts + width)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and first word of every window that lies inside one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) + np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts)
