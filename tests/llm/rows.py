"""Small documents, made up for the tests, with the odd cases every text operator must take."""

from __future__ import annotations

import random
import re
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def frame(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """Documents numbered from ``first_id``, with an extra column whose name operators use themselves."""
    rows = [
        (first_id + i, text, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"host{i % 3}", None, "own")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def similar_groups(texts: list[str | None], shingle: int, percent: int) -> list[tuple[int, int]]:
    """Number of shingles and smallest linked position of every text, from comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(shingle, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set())
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(text: str, edits: int, draw: random.Random) -> str:
    """The text with some words replaced."""
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


ODD_TEXTS = [
    None, "", " \t\n ", "one", "a b c a b c", "a a a a a", "Straße\x0bßig  é\n\né é\né é", "퟿日本語 テキスト 🙂🙂",
    "x" * 3000, "same line\nsame line\n \n \nother # $ %", sentence(1, 120), sentence(1, 120), sentence(2, 4000),
]
