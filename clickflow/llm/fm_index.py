"""A compressed full-text index over word codes, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Packed bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


class WaveletTree:
    """How often a code occurs before a position, by one bit vector per code bit."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        self.levels = []
        for bit in range(max(1, int(n_codes - 1).bit_length()) - 1, -1, -1):
            ones = (codes >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), len(codes) - int(ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])
        self.origin = np.zeros(n_codes, np.int64)
        self.origin = self.count(np.arange(n_codes), np.zeros(n_codes, np.int64))

    def count(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        place = at
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(place)
            place = np.where(code >> bit & 1, zeros + ones, place - ones)
        return place - self.origin[code]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the next ``depth`` codes or more, by doubling the sorted length."""
    rank, length = text, 1
    while length < depth:
        later = np.append(rank[length:], np.zeros(min(length, len(rank)), np.int64))[: len(rank)]
        rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + later, return_inverse=True)[1]
        length *= 2
    return np.argsort(rank, kind="stable")


class FmIndex:
    """Backward search over texts that are separated by code 0 and belong to owners.

    Patterns of up to ``depth`` codes can be searched.
    """

    def __init__(self, text: np.ndarray, owners: np.ndarray, depth: int):
        self.text, self.size = text, len(text)
        self.order = suffix_order(text, depth)
        n_codes = int(text.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_codes))])
        self.tree = WaveletTree(text[self.order - 1], n_codes)
        self.least = [owners[self.order] << 32 | np.arange(self.size)]
        while 2 << (len(self.least) - 1) <= self.size:
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def extend_left(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with ``code`` and go on as those in [low, high)."""
        both = self.first[code] + self.tree.count(np.tile(code, 2), np.concatenate([low, high])).reshape(2, -1)
        return both[0], both[1]

    def smallest_owner(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest owner in each non-empty range, and where its suffix begins."""
        level = np.frexp((high - low).astype(float))[1] - 1
        best = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            best[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return best >> 32, self.order[best & 0xFFFFFFFF]


def cut_windows(starts: np.ndarray, ends: np.ndarray, width: int, most: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping parts of at most ``most`` windows: text index, start and end of each.

    Every window lies in one part.  Short parts keep the number of search steps small.
    """
    counts = np.maximum(-(-(ends - starts - width + 1) // most), 0)
    index = np.repeat(np.arange(len(starts)), counts)
    begin = starts[index] + most * (np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts))
    return index, begin, np.minimum(begin + most + width - 1, ends[index])


def passages_of_earlier_owners(index: FmIndex, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """Rows (text, from, to) of the words in ``width``-word windows that a smaller owner has too.

    The indexed texts themselves are streamed through the index.  A window is
    read from its last word back while its suffix still occurs with a smaller
    owner.  If that ends early, no window over the same suffix can match and
    the search goes on behind it.  A full match is followed to its end in the
    text where it was found.
    """
    found = []
    live = np.flatnonzero(ends - starts >= width)
    window = starts[live]
    at = window + width
    low, high = np.zeros(len(live), np.int64), np.full(len(live), index.size)
    while len(live):
        at = at - 1
        low, high = index.extend_left(index.text[at], low, high)
        some = high > low
        owner, place = np.full(len(live), np.iinfo(np.int64).max), np.zeros(len(live), np.int64)
        owner[some], place[some] = index.smallest_owner(low[some], high[some])
        fails = owner >= owners[live]
        full = np.flatnonzero(~fails & (at == window))
        stop, other = window[full] + width, place[full] + width
        going = np.arange(len(full))
        while len(going):
            inside = stop[going] < ends[live[full[going]]]
            going = going[inside & (index.text[stop[going]] == index.text[np.minimum(other[going], index.size - 1)])]
            stop[going] += 1
            other[going] += 1
        found.append(np.stack([live[full], window[full] - starts[live[full]], stop - starts[live[full]]], axis=1))
        window = np.where(fails, at + 1, window)
        window[full] = stop - width + 1
        fresh = fails.copy()
        fresh[full] = True
        at = np.where(fresh, window + width, at)
        low, high = np.where(fresh, 0, low), np.where(fresh, index.size, high)
        keep = window + width <= ends[live]
        live, window, at, low, high = live[keep], window[keep], at[keep], low[keep], high[keep]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)
