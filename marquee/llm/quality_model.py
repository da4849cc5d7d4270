"""Text quality as a generalised additive model with pairwise interactions.

Boosting goes round the features in turn, each time fitting a shallow tree to
one feature's bins and adding it to that feature's lookup table; the pairs of
features that explain most of what is left get tables of their own.  A score is
the sum of one table entry per feature and pair, so it can be read off and
checked, and whole batches are scored by array lookups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.texts import from_texts

FEATURES = [
    "log_words", "mean_word_bytes", "distinct_words", "repeats_last_word", "upper_case", "digits", "sentence_marks",
    "other_marks", "lone_marks", "marked_words", "repeated_lines", "words_per_line",
]
_CODES = np.arange(256)
_LETTER = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122)
#: ASCII capitals, digits, sentence punctuation, other ASCII punctuation; letters of any script.
_CLASSES = np.stack([
    (_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57), np.isin(_CODES, list(b".,;:?'\"-()")),
    (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~((_CODES >= 48) & (_CODES <= 57)) & ~np.isin(_CODES, list(b".,;:?'\"-()")),
    _LETTER | (_CODES >= 128),
], axis=1).astype(np.float64)
_MARKS = frozenset(b"!#$%&*+/<=>@\\^_`|~")


def text_features(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all are zero for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    count = len(words)
    upper, digits, sentence, other, letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    size, lines = sum(map(len, words)), [line for line in text.split(b"\n") if line.strip()]
    return [
        float(np.log1p(count)), size / count, len(set(words)) / count, sum(map(bytes.__eq__, words, words[1:])) / count,
        upper / max(letters, 1), digits / size, sentence / count, other / count, sum(len(w) == 1 and w[0] in _MARKS for w in words) / count,
        sum(w[-1] in _MARKS for w in words) / count, 1 - len(set(lines)) / len(lines), float(np.log1p(count / len(lines))),
    ]


def feature_table(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t.as_py()) for t in texts], np.float64).reshape(len(texts), len(FEATURES))


def held_out() -> Column:
    """Marks the fifth of the documents, by a checksum of ``doc_id``, whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``edges`` and ``coarse`` are bin limits for single features and pairs."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def probability(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], values[:, k], "right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], values[:, a], "right"), np.searchsorted(self.coarse[b], values[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the cut of a row of bins that best separates the residuals."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of a tree over one or two binned features, one value per bin."""
    cuts = [_best_cut(*(x.sum(axis=tuple(i for i in range(x.ndim) if i != axis)) for x in (gradient, weight))) for axis in range(gradient.ndim)]
    axis = max(range(gradient.ndim), key=lambda a: cuts[a][0])
    gain, at = cuts[axis]
    if not depth or gain <= 1e-9:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + 1))
    parts = zip(np.split(gradient, [at], axis), np.split(weight, [at], axis))
    return np.concatenate([_tree(g, w, depth - 1) for g, w in parts], axis)


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fit the model to a table of features and labels 0 or 1."""
    def limits(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in values.T] if len(values) else [np.zeros(0)] * values.shape[1]

    edges, coarse = limits(48), limits(8)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    score = np.full(len(labels), model.base)
    fine = [np.searchsorted(e, column, "right") for e, column in zip(edges, values.T)]
    rough = [np.searchsorted(e, column, "right") for e, column in zip(coarse, values.T)]

    def sums(index: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return tuple(np.bincount(index, x, int(np.prod(shape))).reshape(shape) for x in (labels - p, p * (1 - p)))

    for _ in range(rounds):
        for table, index in zip(model.tables, fine):
            step = rate * _tree(*sums(index, table.shape), depth=2)
            table += step
            score += step[index]
    flat = {(a, b): rough[a] * (len(coarse[b]) + 1) + rough[b] for a, b in combinations(range(values.shape[1]), 2)}
    shapes = {(a, b): (len(coarse[a]) + 1, len(coarse[b]) + 1) for a, b in flat}

    def explained(pair: tuple[int, int]) -> float:
        gradient, weight = sums(flat[pair], shapes[pair])
        return float((gradient * _tree(gradient, weight, depth=3)).sum())

    for pair in sorted(flat, key=explained, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros(shapes[pair])
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * _tree(*sums(flat[pair], table.shape), depth=3)
            table += step
            score += step.reshape(-1)[flat[pair]]
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to the texts of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1, others are ignored); if it
    has more usable rows, those with the smallest hashes of their ids are taken.
    Without any label every score is one half.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_rows pairs of numbers
    added = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    rows = from_texts(texts, ["quality"], added, lambda t: [pa.array(list(feature_table(t)), pa.list_(pa.float64()))]).toPandas()
    values = np.array(rows["features"].tolist(), np.float64).reshape(len(rows), len(FEATURES))
    order = np.lexsort(values.T)  # the order of rows must not change the sums
    return fit(values[order], rows["quality"].to_numpy(np.float64)[order])


def score(documents: DataFrame, model: AdditiveModel, keep: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """``keep`` and the ``score`` (0 to 1) that each document's whole text gets; a null text is empty."""
    added = T.StructType([T.StructField("score", T.DoubleType())])
    return from_texts(documents, keep, added, lambda t: [pa.array(model.probability(feature_table(t)))])
