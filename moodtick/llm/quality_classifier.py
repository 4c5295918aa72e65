"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

Every text becomes a sparse vector: its distinct words hashed into buckets, one indicator for the
bin of each structure statistic, and one for the bin of its declared length. The model adds a
weight for each feature and an interaction for each pair of features, given by the product of two
low-rank vectors. The sum over all pairs equals half of (square of the sum minus sum of the
squares), so a text is scored in time linear in its features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm import tables
from moodtick.llm.words import to_bytes

WORD_BUCKETS = 1 << 16
BINS = 16
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
STATISTICS = 11
FEATURES = WORD_BUCKETS + (STATISTICS + 1) * BINS


def share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def structure(data: bytes, words: list[bytes], distinct: set[bytes]) -> list[float]:
    """Shares between 0 and 1 that describe the form of a text, whatever its language."""
    lines = data.split(b"\n")
    letters = len(data) - len(data.translate(None, LETTERS))
    upper = len(data) - len(data.translate(None, UPPER))
    digits = len(data) - len(data.translate(None, DIGITS))
    white = data.count(b" ") + len(lines) - 1
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [
        share(upper, letters), share(digits, len(data)), share(len(data) - letters - digits - white, len(data)),
        share(repeated, len(words)), share(len(distinct), len(words)), share(len(set(lines)), len(lines)),
        share(data.count(b"|"), len(words)), share(data.count(b"!"), len(words)), share(sum(map(data.count, (b"#", b"*", b"$", b"%", b"&"))), len(words)),
        min(1.0, share(letters, len(words)) / 16), min(1.0, math.log1p(len(words)) / 12),
    ]


def features(text: str | None, n_chars: int | None) -> np.ndarray:
    """Indices of the features that a text has; words first. An empty text has its bins only."""
    data = to_bytes(text)
    words = data.split()
    distinct = set(words)
    values = [*structure(data, words, distinct), min(1.0, math.log1p(max(n_chars or 0, 0)) / 12)]
    bins = [WORD_BUCKETS + i * BINS + min(BINS - 1, int(max(v, 0.0) * BINS)) for i, v in enumerate(values)]
    hashed = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS
    return np.concatenate([hashed, np.array(bins, np.int64)])


def values_of(index: np.ndarray) -> np.ndarray:
    """Feature values: words share a total length of 1; every bin counts 1."""
    words = index < WORD_BUCKETS
    return np.where(words, 1 / math.sqrt(max(1, int(words.sum()))), 1.0).astype(np.float32)


@dataclass
class Machine:
    """bias + weights . x + half of (|factors' x|^2 - |factors|^2' x^2)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray) -> float:
        x = values_of(index)
        parts = self.factors[index] * x[:, None]
        pairs = 0.5 * float((parts.sum(axis=0) ** 2).sum() - (parts**2).sum())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + float(self.weights[index] @ x) + pairs))))


def fit(rows: list[np.ndarray], labels: np.ndarray, rank: int = 8, epochs: int = 8, rate: float = 0.05, ridge: float = 1e-4, batch: int = 64) -> Machine:
    """Minimises the logistic loss by AdaGrad over shuffled batches.

    Without rows of both classes there is nothing to learn: every text then scores the share of
    label 1 (one half for no rows).
    """
    mean = float(labels.mean()) if len(labels) else 0.5
    draw = np.random.default_rng(7)
    machine = Machine(0.0, np.zeros(FEATURES, np.float32), draw.normal(0, 0.01, (FEATURES, rank)).astype(np.float32))
    if not 0 < mean < 1:
        machine.factors[:] = 0
        machine.bias = 30.0 * (2 * mean - 1)
        return machine
    seen_w, seen_v, seen_b = np.full(FEATURES, 1e-6, np.float32), np.full((FEATURES, rank), 1e-6, np.float32), 1e-6
    values = [values_of(r) for r in rows]
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            index, x = np.concatenate([rows[i] for i in chosen]), np.concatenate([values[i] for i in chosen])
            sizes = np.array([len(rows[i]) for i in chosen])
            first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            parts = machine.factors[index] * x[:, None]
            sums = np.add.reduceat(parts, first)
            margin = machine.bias + np.add.reduceat(machine.weights[index] * x, first) + 0.5 * ((sums**2).sum(axis=1) - np.add.reduceat((parts**2).sum(axis=1), first))
            slope = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)).astype(np.float32)
            each = np.repeat(slope, sizes) * x
            used, place = np.unique(index, return_inverse=True)
            by_pair = each[:, None] * (np.repeat(sums, sizes, axis=0) - parts)
            grad_w = np.bincount(place, each, len(used)) + ridge * machine.weights[used]
            grad_v = np.stack([np.bincount(place, by_pair[:, f], len(used)) for f in range(rank)], axis=1) + ridge * machine.factors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            seen_b += float(slope.sum()) ** 2
            machine.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            machine.factors[used] -= rate * grad_v / np.sqrt(seen_v[used])
            machine.bias -= rate * float(slope.sum()) / math.sqrt(seen_b)
    return machine


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Machine:
    """A machine fitted to at most ``max_rows`` labelled documents, drawn evenly by a hash of their id.

    ``documents`` has doc_id, text and n_chars; ``labels`` has doc_id and label (0 or 1; rows with
    other or null labels are left out). Only the features of the drawn rows reach the driver.
    """
    drawn = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("label").cast("int"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = documents.select("doc_id", "text", "n_chars").join(F.broadcast(drawn), "doc_id")
    found = tables.with_computed(
        texts, lambda text, n: ((features(*row).astype(np.int32),) for row in zip(text, n)), ["text", "n_chars"], "features array<int>", keep=["doc_id", "label"]).toArrow().sort_by("doc_id")
    rows = [np.asarray(x.values, np.int64) for x in found.column("features")]
    return fit(rows, found.column("label").to_numpy().astype(np.float64))


def score(documents: DataFrame, machine: Machine, column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the likelihood of label 1 in ``column``; null and empty texts get one too."""
    return tables.with_computed(
        documents, lambda text, n: ((machine.score(features(*row)),) for row in zip(text, n)), ["text", "n_chars"], f"`{column}` double", keep)
