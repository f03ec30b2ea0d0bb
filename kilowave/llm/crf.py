"""A linear-chain conditional random field over hashed word features."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

FEATURES = 1 << 12
EPOCHS = 150
STEP = 0.1
DECAY = 1e-4


@lru_cache(maxsize=100_000)
def word_shape(word: str) -> tuple[str, ...]:
    """What a word looks like: character classes, digits and special signs."""
    shape = re.sub("[0-9]", "9", re.sub("[a-zß-ÿ]", "a", re.sub("[A-ZÀ-Þ]", "A", word)))
    digits = shape.count("9")
    return (re.sub(r"(.)\1+", r"\1", shape)[:12], shape[:8], f"n{min(digits, 20)}",
            f"s{shape[:1]}{shape[-1:]}", f"@{'@' in word}{'.' in word}{'+' in word}",
            f"d{digits == len(word)}")


def sequence_features(words: list[str]) -> np.ndarray:
    """Feature numbers of each word: its own and its neighbours' shapes."""
    shapes = [("<",) * 3, *map(word_shape, words), (">",) * 3]
    return np.array([[zlib.crc32(f"{k}{x}".encode()) % FEATURES for k, x in enumerate(
        (*shapes[i], *shapes[i - 1][:3], *shapes[i + 1][:3]))] for i in range(1, len(words) + 1)])


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array, and which of its places hold a word."""
    longest = max(map(len, sequences))
    rows = np.zeros((len(sequences), longest, sequences[0].shape[1]), dtype=np.int64)
    there = np.zeros((len(sequences), longest), dtype=bool)
    for k, sequence in enumerate(sequences):
        rows[k, :len(sequence)], there[k, :len(sequence)] = sequence, True
    return rows, there


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class ChainModel:
    labels: list[str]
    weights: np.ndarray  # features x labels
    moves: np.ndarray  # labels x labels

    def decode(self, sequences: list[list[str]]) -> list[list[str]]:
        """The most likely labels of each sequence, all in one Viterbi pass."""
        if not sequences:
            return []
        rows, there = padded([sequence_features(s) for s in sequences])
        scores = self.weights[rows].sum(axis=2)
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            through = best[:, :, None] + self.moves[None]
            step = through.argmax(axis=1)
            after = through.max(axis=1) + scores[:, t]
            on = there[:, t, None]
            came.append(np.where(on, step, np.arange(len(self.labels))))
            best = np.where(on, after, best)
        path = [best.argmax(axis=1)]
        for step in reversed(came):
            path.append(np.take_along_axis(step, path[-1][:, None], axis=1)[:, 0])
        path = np.stack(path[::-1], axis=1)
        return [[self.labels[k] for k in p[:len(s)]] for p, s in zip(path, sequences)]


def fit(sequences: list[list[str]], tags: list[list[str]]) -> ChainModel:
    """Maximise the likelihood of ``tags`` by gradient ascent with momentum."""
    labels = sorted({t for row in tags for t in row})
    rows, there = padded([sequence_features(s) for s in sequences])
    count, size = there.shape[1], len(labels)
    truth = np.zeros((*there.shape, size))
    for k, row in enumerate(tags):
        truth[k, np.arange(len(row)), [labels.index(t) for t in row]] = 1
    pairs = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
    weights, moves = np.zeros((FEATURES, size)), np.zeros((size, size))
    means = [np.zeros_like(weights), np.zeros_like(moves)]
    squares = [np.zeros_like(weights), np.zeros_like(moves)]
    flat = rows[there].ravel()
    for epoch in range(1, EPOCHS + 1):
        scores = weights[rows].sum(axis=2)
        ahead, back = [scores[:, 0]], [np.zeros((len(rows), size))]
        for t in range(1, count):
            step = log_sum(ahead[-1][:, :, None] + moves[None], 1) + scores[:, t]
            ahead.append(np.where(there[:, t, None], step, ahead[-1]))
        for t in range(count - 1, 0, -1):
            step = log_sum(moves[None] + (scores[:, t] + back[-1])[:, None, :], 2)
            back.append(np.where(there[:, t, None], step, back[-1]))
        ahead, back = np.stack(ahead, axis=1), np.stack(back[::-1], axis=1)
        total = log_sum(ahead[:, -1], 1)
        guess = np.exp(ahead + back - total[:, None, None])
        both = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :]
                      - total[:, None, None, None])
        missing = np.repeat((truth - guess)[there], rows.shape[2], axis=0)
        gradients = [np.stack([np.bincount(flat, m, FEATURES) for m in missing.T], axis=1),
                     pairs - (both * there[:, 1:, None, None]).sum(axis=(0, 1))]
        for k, (values, gradient) in enumerate(zip((weights, moves), gradients)):
            gradient = gradient / len(rows) - DECAY * values
            means[k] = 0.9 * means[k] + 0.1 * gradient
            squares[k] = 0.99 * squares[k] + 0.01 * gradient ** 2
            values += STEP * means[k] / (1 - 0.9 ** epoch) / (
                np.sqrt(squares[k] / (1 - 0.99 ** epoch)) + 1e-8)
    return ChainModel(labels, weights, moves)
