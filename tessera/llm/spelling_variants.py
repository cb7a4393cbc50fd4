"""Spelling variants: words one edit apart, each led back to the far more frequent word it is a form of.

Two words are near if exactly one letter is inserted, deleted or replaced. Near words are found in a trie of frequency
vectors. The alphabet is dealt into ``GROUPS`` letter groups, and a word's path in the trie is how many of its letters fall
into the first group, the second, and so on. An edit adds a letter to at most one group and takes one from at most one, so a
depth-first search follows equal counts and may once go to a count that is one higher and once to one that is one lower. The
words at the leaves it reaches are compared letter by letter.

One edit leaves the first or the last three letters of a long word as they are. So the vocabulary is dealt out by both, and
each word is looked up only among those that begin or end like it. Where more than ``PART_WORDS`` words do, the first levels of
the trie divide them further, as many as it takes, and a word is looked up in every part that the two allowed steps can lead
to; a task's memory does not grow with the vocabulary. Words of each length have a trie of their own, since a longer word can
only have a surplus and a shorter one a deficit. Each part returns one row per word with the number of near words and the
best one.

Words are runs of ASCII and Latin-1 letters of at least ``MIN_LETTERS`` letters that occur at least ``MIN_COUNT`` times in
all texts; only A-Z are lower-cased. The most frequent near word (of several, the first in code-point order) is a word's form
if it is at least ``DOMINANCE`` times as frequent; its root is where following the forms ends. NULL and empty texts have no
words, repeated rows count as often as they occur, and an empty table has an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, plain, slices
from tessera.session import run_dir

MIN_LETTERS = 6
END_LETTERS = MIN_LETTERS // 2
MIN_COUNT = 5
DOMINANCE = 5
GROUPS = 12
PART_WORDS = 20_000
LEAF_WORDS = 8
TYPO_RATE = 199
_HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


# --- words and their counts ----------------------------------------------------------------------------------


def words_of(text: str) -> Counter[str]:
    """The lower-cased words of a text, of any length, with their counts."""
    counts: Counter[str] = Counter()
    for run, n in Counter(_RUN.findall(text)).items():
        counts[run.lower() if run.isascii() else run.translate(_LOWER)] += n
    return counts


def misspelled(doc_id: str, counts: Counter[str]) -> Counter[str]:
    """The same words, some of them with a letter missing throughout the document, as if by typing errors.

    The CRC-32 of ``doc_id:word`` picks about one word in ``TYPO_RATE`` and the letter, so every run makes the same errors.
    """
    start, found = zlib.crc32(f"{doc_id}:".encode()), Counter()
    for word, n in counts.items():
        if len(word) >= MIN_LETTERS:
            code = zlib.crc32(word.encode(), start)
            if code % TYPO_RATE == 0:
                gap = code % len(word)
                word = word[:gap] + word[gap + 1 :]
            found[word] += n
    return found


def word_counts(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    change: Callable[[str, Counter[str]], Counter[str]] | None = None,
) -> DataFrame:
    """``word`` and ``n`` of all words that are long and frequent enough; ``change`` may alter a document's words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for some in slices(batch.column(1)):
                for value in some:
                    own, name = words_of(value), next(ids)
                    held.update({w: n for w, n in (change(name, own) if change else own).items() if len(w) >= MIN_LETTERS})
                if len(held) > _HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    named = docs.select(plain(F.col(doc_id).cast("string")).alias("id"), plain(text).alias("text"))
    counts = named.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


# --- the trie ------------------------------------------------------------------------------------------------


def levels(word: str) -> bytes:
    """How many letters of the word fall into each letter group (255 stands for more)."""
    return bytes(min(n, 255) for n in np.bincount([ord(c) % GROUPS for c in word], minlength=GROUPS))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def build_trie(words: list[tuple[bytes, str, int]], level: int) -> list | dict:
    """Levels, word and count of each word, arranged by level; subtrees of few words stay lists."""
    if len(words) <= LEAF_WORDS or level == GROUPS:
        return words
    children: dict[int, list] = {}
    for word in words:
        children.setdefault(word[0][level], []).append(word)
    return {count: build_trie(below, level + 1) for count, below in children.items()}


def search_trie(node: list | dict, wanted: bytes, level: int, surplus: bool, deficit: bool, found: list) -> None:
    """Add to ``found`` the words with the ``wanted`` counts but for one letter more or fewer, where allowed, and some others."""
    if isinstance(node, list):
        found.extend(node)
        return
    count = wanted[level]
    if count in node:
        search_trie(node[count], wanted, level + 1, surplus, deficit, found)
    if surplus and count + 1 in node:
        search_trie(node[count + 1], wanted, level + 1, False, deficit, found)
    if deficit and count - 1 in node:
        search_trie(node[count - 1], wanted, level + 1, surplus, False, found)


class Part:
    """The words that begin or end alike (``half``), arranged in one trie per word length."""

    def __init__(self, words: list[tuple[bytes, str, int]], half: str, depth: int) -> None:
        self.ends, self.depth = half[0] == ">", depth
        by_length: dict[int, list] = {}
        for word in words:
            by_length.setdefault(len(word[1]), []).append(word)
        self.tries = {length: build_trie(alike, depth) for length, alike in by_length.items()}

    def near(self, word: str, path: bytes, surplus: bool = True, deficit: bool = True) -> list[tuple[int, str]]:
        """The near words with their counts, negative; words that both begin and end alike count where they begin alike."""
        size, found = len(word), []
        for length, more, fewer in ((size, True, True), (size - 1, False, True), (size + 1, True, False)):
            if length not in self.tries:
                continue
            reached: list[tuple[bytes, str, int]] = []
            search_trie(self.tries[length], path, self.depth, more and surplus, fewer and deficit, reached)
            if length == size:
                found += [(-n, other) for _, other, n in reached if sum(map(ne, word, other)) == 1]
            elif length < size and reached:
                shorter = {word[:i] + word[i + 1 :] for i in range(size)}
                found += [(-n, other) for _, other, n in reached if other in shorter]
            else:
                found += [(-n, other) for _, other, n in reached if one_edit_apart(word, other)]
        return [x for x in found if x[1][:END_LETTERS] != word[:END_LETTERS]] if self.ends else found


def reachable(start: bytes) -> list[bytes]:
    """All beginnings of trie paths that one surplus and one deficit can lead to from ``start``."""
    found = {start}
    for i in range(len(start)):
        for k in range(len(start)):
            for more, fewer in ((1, 0), (0, 1), (1, 1)):
                counts = list(start)
                counts[i] += more
                counts[k] -= fewer
                if 0 <= min(counts) and max(counts) <= 255:
                    found.add(bytes(counts))
    return sorted(found)


# --- near words, forms and roots -----------------------------------------------------------------------------


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Per ``word`` (of ``MIN_LETTERS`` or more) with a near one: how many are near (``n_near``) and the most frequent of them (``best``, ``best_n``)."""

    @F.arrow_udf("binary")
    def path(words: pa.Array) -> pa.Array:
        return pa.array([levels(word) for some in slices(words) for word in some], pa.binary())

    @F.arrow_udf("array<binary>")
    def parts(starts: pa.Array) -> pa.Array:
        return pa.array([reachable(start) for start in starts.to_pylist()], pa.list_(pa.binary()))

    placed = words.select("word", "n", path("word").alias("path"))
    placed.write.parquet(folder := f"{run_dir(words.sparkSession, 'spelling')}/paths")
    halves = F.array(F.concat(F.lit("<"), F.left("word", F.lit(END_LETTERS))), F.concat(F.lit(">"), F.right("word", F.lit(END_LETTERS))))
    placed = words.sparkSession.read.parquet(folder).withColumn("half", F.explode(halves))
    for depth in range(GROUPS + 1):
        start = F.substring("path", 1, depth)
        if not placed.groupBy("half", start).count().where(F.col("count") > part_words).head(1):
            break

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, part = None, [], None
        for batch in batches:
            found = []
            for first in range(0, len(batch), 4096):
                for row in batch.slice(first, 4096).to_pylist():
                    if (row["half"], row["start"]) != here:
                        here, held, part = (row["half"], row["start"]), [], None
                    if not row["asks"]:
                        held.append((row["path"], row["word"], row["n"]))
                        continue
                    part = Part(held, row["half"], depth) if part is None else part
                    taken = [a - b for a, b in zip(row["start"], row["path"])]  # steps that the way to this part has used up
                    near = part.near(row["word"], row["path"], surplus=1 not in taken, deficit=-1 not in taken)
                    if near:
                        found.append((row["word"], len(near), min(near)[1], -min(near)[0]))
            columns = list(zip(*found)) or [()] * 4
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "near", "best", "best_n"])

    own = placed.select("half", start.alias("start"), F.lit(False).alias("asks"), "word", "n", "path")
    asking = placed.select("half", F.explode(parts(start)).alias("start"), F.lit(True).alias("asks"), "word", "n", "path")
    dealt = own.unionByName(asking).repartition("half", "start").sortWithinPartitions("half", "start", "asks")
    found = dealt.mapInArrow(search, "word string, near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), "best"))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("top"))
    return found.select("word", "n_near", "top.best", (-F.col("top.rank")).alias("best_n"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``) with ``n_near``, ``form``, ``form_n`` and ``root``."""
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "variants")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(words.select("word", "n"), "words")
    likely = F.col("best_n") >= DOMINANCE * F.col("n")
    known = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("best")).alias("form"), F.when(likely, F.col("best_n")).alias("form_n"),
    )
    known = stored(known, "forms")
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    # Forms grow by DOMINANCE at each step, which bounds how far they can lead; every join doubles the steps taken.
    longest, steps, turn = known.agg(F.max("n")).first()[0] or 0, 1, 0
    while DOMINANCE**steps * MIN_COUNT <= longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots, steps, turn = stored(roots, f"roots{turn}"), steps * 2, turn + 1
    found = known.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_query(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among all words of the documents, with repeatable typing errors mixed in."""
    return spelling_variants(word_counts(documents(spark, root), change=misspelled))
