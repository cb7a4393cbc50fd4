from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from rows import ODD_TEXTS, frame

from tessera.llm.spelling_variants import (
    GROUPS,
    build_trie,
    levels,
    misspelled,
    near_words,
    one_edit_apart,
    search_trie,
    spelling_variants,
    word_counts,
)


def edits(word: str, alphabet: str) -> set[str]:
    cuts = range(len(word) + 1)
    found = {word[:i] + word[i + 1 :] for i in cuts[:-1]} | {word[:i] + c + word[i:] for i in cuts for c in alphabet}
    return (found | {word[:i] + c + word[i + 1 :] for i in cuts[:-1] for c in alphabet}) - {word}


def expected(counts: dict[str, int], alphabet: str) -> dict[str, tuple]:
    near = {w: sorted((-counts[v], v) for v in edits(w, alphabet) if v in counts) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= 5 * counts[w] else None for w, v in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def vocabulary(seed: int, alphabet: str, size: int) -> dict[str, int]:
    draw = random.Random(seed)
    words = {"".join(draw.choices(alphabet, k=draw.randint(6, 8))) for _ in range(size)}
    words |= {draw.choice(sorted(edits(w, alphabet))) for w in sorted(words)[::2]}
    words |= {"a" * 300, "a" * 301, "b" + "a" * 300}
    return {w: int(5 * 10 ** draw.uniform(0, 5)) for w in words if len(w) >= 6}


def test_one_edit():
    for a, b in [("abc", "abd"), ("abc", "abcd"), ("abc", "xabc"), ("abc", "ac"), ("aab", "ab"), ("abc", "ab")]:
        assert one_edit_apart(a, b) and one_edit_apart(b, a)
    for a, b in [("abc", "abc"), ("abc", "acb"), ("abcd", "ab"), ("abc", "bcd"), ("ab", "cabd")]:
        assert not one_edit_apart(a, b) and not one_edit_apart(b, a)


def test_the_trie_reaches_every_near_word():
    words = [(levels(w), w, n) for w, n in vocabulary(1, "abcdeñ", 3000).items()]
    trie = build_trie(words, 0)
    for path, word, _ in words[::20]:
        reached: list = []
        search_trie(trie, path, 0, True, True, reached)
        reached = {w for _, w, _ in reached if one_edit_apart(w, word)}
        assert reached == {w for _, w, _ in words if one_edit_apart(w, word)}


def test_forms_and_roots_equal_a_direct_search(spark):
    alphabet = "abcdefghijklñ"
    counts = vocabulary(2, alphabet, 1500)
    counts |= {"steppe": 5, "stepper": 25, "steppers": 125, "steppersa": 625, "steppersab": 3125}  # a chain of forms
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}
    assert rows == expected(counts, alphabet + "rstpe") and rows["steppe"][1] == "steppersab"


def test_small_parts_change_nothing(spark):
    words = spark.createDataFrame(list(vocabulary(3, "abcdef", 800).items()), "word string, n long")
    whole, parts = ({tuple(r) for r in near_words(words, size).collect()} for size in (10**9, 20))
    assert whole == parts and whole


def test_counts_equal_a_direct_count(spark):
    texts = [*ODD_TEXTS, "Straßen STRAßEN straßen ÄRGERN ärgern", *["typing errors Happen somewhere×often"] * 900]
    docs = frame(spark, texts)
    wanted: Counter[str] = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{row.doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            wanted[run] += 1
    wanted = {w: n for w, n in wanted.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in word_counts(docs, change=misspelled).collect()} == wanted
    assert len(wanted) == 4 and "somewhere×often" in wanted
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0


def test_levels_count_letters():
    assert sum(levels("straße")) == 6 and len(levels("a")) == GROUPS and max(levels("a" * 999)) == 255
