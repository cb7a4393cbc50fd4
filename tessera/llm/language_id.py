"""Language identification with a string kernel.

Two texts are alike when they use the same character sequences. The kernel counts the n-grams of one to three characters
present in both, divided by the geometric mean of how many each has. A bounded, language-balanced sample of
texts with a known language is the training set; some of them are landmarks. By the Nyström method, each text is described
by its kernel values with the landmarks, and ridge regression fits one such combination per language against the
rest. Both steps fold into one matrix, so scoring a batch of texts is two matrix products.

NULL texts and texts without a letter are ``und`` with score 0, as is everything when no language could be learned.
The score is the share of the winning language in the softmax of all languages' values.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, held_out, plain, slices

UNKNOWN = "und"
GRAM_SIZES = (1, 2, 3)
GRAM_BITS = 15
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 1e-2
SHARPNESS = 6.0
_LETTERS = re.compile(r"[^\W\d_]+")
_MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)


def presence(text: str) -> np.ndarray:
    """Which n-grams occur in a text, as booleans by n-gram hash. Case and runs of non-letters don't count."""
    letters = f" {' '.join(_LETTERS.findall(text.lower()))} "
    codes = np.frombuffer(letters.encode("utf-32-le"), np.uint32).astype(np.uint64)
    found = np.zeros(1 << GRAM_BITS, bool)
    mixed = np.zeros(len(codes), np.uint64)
    for size in GRAM_SIZES:
        mixed = (mixed[: len(codes) - size + 1] + codes[size - 1 :]) * _MIXERS[size - 1]
        found[((mixed ^ (mixed >> np.uint64(29))) * _MIXERS[0] >> np.uint64(17)) & np.uint64((1 << GRAM_BITS) - 1)] = True
    return found


@dataclass
class LanguageModel:
    """``landmarks``: n-gram presence by landmark, scaled; ``weights``: landmark by language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row of values per text, one column per language."""
        grams = np.array([presence(text) for text in texts]).astype(np.float32)
        kernel = (grams @ self.landmarks) / np.sqrt(np.maximum(grams.sum(1, keepdims=True), 1))
        return kernel @ self.weights


def fit(grams: np.ndarray, languages: list[str]) -> LanguageModel:
    """Learn from n-gram presence rows and their languages, given in an order that doesn't depend on the text."""
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages], int)
    picked = [i for k in range(len(names)) for i in np.flatnonzero(labels == k)[:LANDMARKS_PER_LANGUAGE]]
    unit = grams.astype(np.float32)
    unit /= np.sqrt(np.maximum(unit.sum(1, keepdims=True), 1))
    landmarks = unit[picked].T
    values, vectors = np.linalg.eigh((unit[picked] @ landmarks).astype(float))
    keep = values > 1e-6 * values.max(initial=0)
    root = vectors[:, keep] / np.sqrt(values[keep])  # maps kernel values to Nyström features
    features = (unit @ landmarks) @ root
    balance = (len(labels) / len(names) / np.bincount(labels, minlength=len(names)))[labels][:, None]
    targets = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    gram = features.T @ (features * balance) + RIDGE * len(labels) * np.eye(features.shape[1])
    weights = root @ np.linalg.solve(gram, features.T @ (targets * balance))
    return LanguageModel(names, np.ascontiguousarray(landmarks), weights.astype(np.float32))


def train(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel | None:
    """A model from at most ``per_language`` texts of each language; None without labelled texts.

    The sample takes the lowest identifier hashes of each language. Only n-gram presence (4 KB a text) reaches the driver.
    """
    order = Window.partitionBy("lang").orderBy("key", "id")
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    keys = labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.xxhash64(doc_id).alias("key"))
    chosen = keys.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(presence(x)).tobytes() for some in slices(texts) for x in some], pa.binary())

    texts = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("lang", "key", packed("text").alias("grams")).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, r.key, bytes(r.grams)))
    return fit(np.array([np.unpackbits(np.frombuffer(r.grams, np.uint8)) for r in rows]), [r.lang for r in rows])


def predict_language(spark: SparkSession, text: str | Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score`` for every whole text."""
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model, names, shares = shared.value, [], []
        for some in slices(texts, 128):
            known = np.array([model is not None and any(map(str.isalpha, text)) for text in some])
            best, share = np.zeros(len(some), int), np.zeros(len(some))
            if known.any():
                raw = model.scores([text for text, ok in zip(some, known) if ok]).astype(float) * SHARPNESS
                soft = np.exp(raw - raw.max(1, keepdims=True))
                best[known], share[known] = raw.argmax(1), soft.max(1) / soft.sum(1)
            names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
            shares += share.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(plain(text))


def language_query(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents takes no part in learning."""
    docs = documents(spark, root).select("doc_id", "text", "lang", held_out("doc_id", 3, 1).alias("held_out"))
    found = predict_language(spark, "text", train(docs.where(~F.col("held_out"))))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
