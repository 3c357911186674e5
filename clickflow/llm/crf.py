"""A small linear-chain conditional random field: training and batched Viterbi decoding."""

from __future__ import annotations

import numpy as np


class ChainTagger:
    """Weights of token features and label transitions.

    A token is a list of feature names; unknown ones are ignored.  Batches are
    padded: ``features`` is [sentence, token, slot] with 0 as the empty feature,
    whose weights stay zero.
    """

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.codes: dict[str, int] = {}

    def _padded(self, sentences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in sentences])
        slots = max(len(token) for s in sentences for token in s)
        features = np.zeros((len(sentences), lengths.max(), slots), np.int64)
        for i, sentence in enumerate(sentences):
            for t, token in enumerate(sentence):
                features[i, t, : len(token)] = [self.codes.get(name, 0) for name in token]
        return features, lengths

    def fit(self, sentences: list[list[list[str]]], tags: list[list[str]], passes: int = 150, penalty: float = 0.02) -> ChainTagger:
        """Maximise the penalised likelihood by adaptive gradient steps over all sentences."""
        for name in (name for s in sentences for token in s for name in token):
            self.codes.setdefault(name, len(self.codes) + 1)
        features, lengths = self._padded(sentences)
        k, (n, longest, _) = len(self.labels), features.shape
        gold = np.zeros((n, longest), np.int64)
        for i, row in enumerate(tags):
            gold[i, : len(row)] = [self.labels.index(tag) for tag in row]
        real = np.arange(longest) < lengths[:, None]
        pairs = real[:, 1:]
        truth = np.eye(k)[gold] * real[..., None]
        seen = np.zeros((k, k))
        np.add.at(seen, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)
        self.weights, self.steps = np.zeros((len(self.codes) + 1, k)), np.zeros((k, k))
        squares = [np.full(self.weights.shape, 1e-6), np.full(self.steps.shape, 1e-6)]
        for _ in range(passes):
            share, moves = self._marginals(features, real)
            gradient = np.zeros_like(self.weights)
            np.add.at(gradient, features, (truth - share)[:, :, None, :])
            gradient[0] = 0
            for value, slope, square in zip((self.weights, self.steps), (gradient, seen - moves), squares):
                slope = slope - penalty * value
                square += slope**2
                value += 0.5 * slope / np.sqrt(square)
        return self

    def _marginals(self, features: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label per token, and the expected number of each transition."""
        scores = np.exp(self.weights[features].sum(axis=2))
        scores /= scores.sum(axis=2, keepdims=True)
        steps = np.exp(self.steps)
        n, longest, k = scores.shape
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = ahead[:, t - 1] @ steps * scores[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        moves = np.zeros((k, k))
        for t in range(longest - 2, -1, -1):
            after = scores[:, t + 1] * behind[:, t + 1]
            back = after @ steps.T
            behind[:, t] = np.where(real[:, t + 1, None], back / back.sum(axis=1, keepdims=True), 1.0)
            joint = ahead[:, t, :, None] * steps * after[:, None, :]
            moves += (joint / joint.sum(axis=(1, 2), keepdims=True))[real[:, t + 1]].sum(axis=0)
        share = ahead * behind
        return share / share.sum(axis=2, keepdims=True) * real[..., None], moves

    def decode(self, sentences: list[list[list[str]]]) -> list[list[str]]:
        """The likeliest labels of every sentence, all sentences at once."""
        if not sentences:
            return []
        features, lengths = self._padded(sentences)
        scores = self.weights[features].sum(axis=2)
        n, longest, _ = scores.shape
        best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
        ends = np.where((lengths == 1)[:, None], best, 0.0)
        for t in range(1, longest):
            paths = best[:, :, None] + self.steps
            came[:, t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[:, t]
            ends = np.where((lengths == t + 1)[:, None], best, ends)
        label, rows = ends.argmax(axis=1), np.arange(n)
        found = np.zeros((n, longest), np.int64)
        for t in range(longest - 1, -1, -1):
            found[:, t] = label
            label = np.where(t < lengths, came[rows, t, label], label)
        return [[self.labels[x] for x in row[:length]] for row, length in zip(found, lengths)]
