"""A quality score that can be read: an additive model over features of a text and pairs of them.

Every feature is cut into bins and owns a table with one value per bin. Training goes round the features again and again;
each turn fits a tree of at most four leaves to what the model still gets wrong and adds a fraction of it
to that feature's table. The pairs with the most structure left then get two-dimensional tables in the same way. A
score is the sum of one value per table, passed through the logistic function.

The model learns from a bounded sample of labelled rows. NULL and empty texts have all features at zero and are scored
like any other. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, held_out, slices, utf8
from tessera.sources import table_path

SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 120
LEARNING_RATE = 0.15
MIN_LEAF_WEIGHT = 2.0
ACCEPT = 0.7

_CLASSES = {
    "symbols": b"#*$%&<>@^~=+\\/",
    "bars": b"|",
    "exclamations": b"!?",
    "upper": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "stops": b".,;:",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = [
    "log_words", "word_length", "distinct_words", "same_as_previous", "same_as_last_but_one", "words_per_line",
    "distinct_lines", *_CLASSES,
]


def features(text: bytes) -> list[float]:
    """The features of one UTF-8 text, in the order of ``FEATURES``. Shares are of bytes, words or lines."""
    words, lines = text.split(), text.split(b"\n")
    size, count = max(len(text), 1), max(len(words), 1)
    again = sum(map(eq, words, words[1:]))
    alternate = sum(map(eq, words, words[2:]))
    shares = [(len(text) - len(text.translate(None, chars))) / size for chars in _CLASSES.values()]
    return [
        float(np.log1p(len(words))), len(text) / count, len(set(words)) / count, again / count, alternate / count,
        len(words) / len(lines), len(set(lines)) / len(lines), *shares,
    ]


@dataclass
class QualityModel:
    """Bin edges and value tables; ``pairs`` tables are indexed by the coarse bins of two features."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(rows), self.intercept)
        if self.edges:
            bins = self.bins(rows)
            for table, own in zip(self.tables, bins):
                total += table[own]
            coarse = bins * PAIR_BINS // BINS
            for (a, b), table in self.pairs.items():
                total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _best_cut(wrong: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and position of the best cut of a row of bins into two leaves."""
    left, heavy = np.cumsum(wrong)[:-1], np.cumsum(weight)[:-1]
    rest, light = wrong.sum() - left, weight.sum() - heavy
    fits = (heavy >= MIN_LEAF_WEIGHT) & (light >= MIN_LEAF_WEIGHT)
    gain = np.where(fits, left**2 / np.maximum(heavy, 1e-9) + rest**2 / np.maximum(light, 1e-9), -1.0)
    if not len(gain) or gain.max() < 0:
        return -1.0, 0
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(wrong: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value per bin of a tree of the given depth; Newton steps from summed errors and weights."""
    gain, cut = _best_cut(wrong, weight) if depth else (-1.0, 0)
    if gain < 0:
        return np.full(len(wrong), wrong.sum() / (weight.sum() + 1.0))
    return np.concatenate([_tree(wrong[:cut], weight[:cut], depth - 1), _tree(wrong[cut:], weight[cut:], depth - 1)])


def _pair_tree(wrong: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf value per cell: one cut along the better of the two features, then one along the other in each half."""
    options = []
    for turn in (False, True):
        e, w = (wrong.T, weight.T) if turn else (wrong, weight)
        gain, cut = _best_cut(e.sum(1), w.sum(1))
        halves = [slice(0, cut), slice(cut, None)] if gain >= 0 else [slice(None)]
        leaves = np.zeros_like(e)
        for half in halves:
            leaves[half] = _tree(e[half].sum(0), w[half].sum(0), 1)
        options.append((float((leaves * e).sum()), turn, leaves))
    _, turn, leaves = max(options, key=lambda option: option[0])
    return leaves.T if turn else leaves


def fit(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Boost the tables on feature rows and their 0/1 labels."""
    if not len(rows):
        return QualityModel(0.0)
    share = (good.sum() + 1) / (len(good) + 2)
    model = QualityModel(float(np.log(share / (1 - share))))
    steps = np.arange(1, BINS) / BINS
    model.edges = [np.unique(np.quantile(column, steps, method="lower")) for column in rows.T]
    bins = model.bins(rows)
    model.tables = [np.zeros(BINS) for _ in bins]
    total = np.full(len(rows), model.intercept)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins):
            wrong, weight = errors()
            step = LEARNING_RATE * _tree(np.bincount(own, wrong, BINS), np.bincount(own, weight, BINS))
            table += step
            total += step[own]
    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a, b in combinations(range(len(bins)), 2)}
    grid = lambda values, cell: np.bincount(cell, values, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    wrong, weight = errors()
    structure = {pair: (grid(wrong, c) ** 2 / (grid(weight, c) + 1)).sum() for pair, c in cells.items()}
    chosen = sorted(structure, key=structure.get, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(ROUNDS // 2):
        for pair in chosen:
            wrong, weight = errors()
            step = LEARNING_RATE * _pair_tree(grid(wrong, cells[pair]), grid(weight, cells[pair]))
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def _measure(texts: pa.Array) -> np.ndarray:
    return np.array([features(text) for some in slices(texts) for text in some]).reshape(-1, len(FEATURES))


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """A model from at most ``sample_rows`` labelled documents, those with the lowest identifier hashes.

    Only their features reach the driver. Rows with a NULL label are ignored.
    """
    rated = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    chosen = rated.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("good"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "good").limit(sample_rows)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(_measure(texts).tolist(), pa.list_(pa.float64()))

    texts = docs.select(F.col(doc_id).alias("id"), utf8(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = sorted(texts.select("id", "good", measured("text").alias("features")).collect())
    return fit(np.array([r.features for r in rows]), np.array([r.good for r in rows]))


def quality_score(spark: SparkSession, text: str | Column, model: QualityModel) -> Column:
    """Score between 0 and 1 for every whole text."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(_measure(texts)), pa.float64())

    return F.arrow_udf(score, "double")(utf8(text))


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels takes no part in learning."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out("doc_id", 4, 2))
    scored = docs.select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), quality_score(spark, "text", train(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
