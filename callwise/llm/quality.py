"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted on one feature at a time, in turn, and then on a few pairs
of features. All trees of a feature add up to one lookup table over its bins, so a
text is scored by adding table entries, and each table shows what its feature does.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["chars", "words", "word_length", "distinct_words", "lines", "distinct_lines", "line_length", "capitals", "digits", "stops", "symbols", "top_symbol", "short_words", "longest_word", "non_ascii"]
_SYMBOLS = np.array([c < 128 and chr(c).isprintable() and not chr(c).isalnum() and chr(c) not in " .,;:?'\"()-" for c in range(256)])
_STOPS = np.array([chr(c) in ".,;:?" for c in range(256)])


def describe(text: str | None) -> list[float]:
    """The features of one whole text; all 0 if it is null or empty."""
    data = (text or "").encode()
    if not data:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, n_words = len(data), max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = count[_SYMBOLS]
    return [n, len(words), float(lengths.sum()) / n_words, len(set(words)) / n_words, len(lines), len(set(lines)) / len(lines), n / len(lines), count[65:91].sum() / n, count[48:58].sum() / n, count[_STOPS].sum() / n_words,
            symbols.sum() / n, symbols.max() / n, float((lengths <= 3).sum()) / n_words, float(lengths.max(initial=0)), count[128:].sum() / n]


@dataclass
class AdditiveModel:
    """Bin borders per feature, and a lookup table per feature and per chosen pair."""

    borders: list[np.ndarray]
    intercept: float
    tables: np.ndarray  # feature x bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair x bin x bin

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, rows[:, f], "right") for f, b in enumerate(self.borders)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = self.intercept + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for k, (a, b) in enumerate(self.pairs):
            total += self.pair_tables[k, bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _step(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The steps of a small tree over bins, from their gradient and curvature sums."""
    cuts = [0, len(g)]
    sums_g, sums_h = np.r_[0, np.cumsum(g)], np.r_[0, np.cumsum(h)]
    for _ in range(leaves - 1):
        best = (1e-9, 0)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gain = _gain(sums_g[at] - sums_g[a], sums_h[at] - sums_h[a]) + _gain(sums_g[b] - sums_g[at], sums_h[b] - sums_h[at]) - _gain(sums_g[b] - sums_g[a], sums_h[b] - sums_h[a])
                best = max(best, (float(gain.max()), int(at[gain.argmax()])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (sums_g[b] - sums_g[a]) / (sums_h[b] - sums_h[a] + 1.0)
    return out


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features of a pair once: its gain and steps."""
    def quarters(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
        rows, cols, total = x.sum(axis=1).cumsum()[:-1, None], x.sum(axis=0).cumsum()[None, :-1], x.sum()
        return np.stack([low, rows - low, cols - low, total - rows - cols + low])

    qg, qh = quarters(g), quarters(h)
    gain = _gain(qg, qh).sum(axis=0)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    steps = qg[:, i, j] / (qh[:, i, j] + 1.0)
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = steps
    return float(gain[i, j] - _gain(g.sum(), h.sum())), out


def boost(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, n_pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fit the tables. With one class, or no row, the model always answers its share."""
    borders = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) if len(rows) else np.empty(0) for f in range(len(FEATURES))]
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    model = AdditiveModel(borders, float(np.log(share / (1 - share))), np.zeros((len(FEATURES), bins)), [], np.zeros((0, bins, bins)))
    if len(np.unique(labels)) < 2:
        return model
    binned, total = model.bins(rows), np.full(len(rows), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f in range(len(FEATURES)):
            g, h = slopes()
            step = rate * _step(np.bincount(binned[:, f], g, bins), np.bincount(binned[:, f], h, bins))
            model.tables[f] += step
            total += step[binned[:, f]]
    cells = {(a, b): binned[:, a] * bins + binned[:, b] for a, b in combinations(range(len(FEATURES)), 2)}

    def cross(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        g, h = slopes()
        return _cross(*(np.bincount(cells[pair], x, bins * bins).reshape(bins, bins) for x in (g, h)))

    model.pairs = sorted(cells, key=lambda pair: -cross(pair)[0])[:n_pairs]
    model.pair_tables = np.zeros((len(model.pairs), bins, bins))
    for _ in range(rounds // 3):
        for k, pair in enumerate(model.pairs):
            step = rate * cross(pair)[1]
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def features(text: Column) -> Column:
    """The features of whole texts, as an array in the order of ``FEATURES``."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[float(x) for x in describe(t)] for t in texts])

    return of(text)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> AdditiveModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    About ``sample_rows`` labelled rows are drawn by a hash of their id; this bounds
    what is joined and what reaches the driver. Null labels and ids are left out.
    """
    known = labels.select("doc_id", F.col("label").cast("double").alias("label")).where("doc_id is not null and label in (0, 1)")
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", features(F.col("text")).alias("x")).toPandas()
    return boost(np.stack(rows["x"]) if len(rows) else np.empty((0, len(FEATURES))), rows["label"].to_numpy(float))


def score(text: Column, model: AdditiveModel, spark) -> Column:
    """Probability that a whole text has label 1; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        rows = np.array([describe(t) for t in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(shared.value.score(rows))

    return of(text)
