from __future__ import annotations

import random
import re

from rows import ODD_TEXTS, frame

from tessera.llm.decontamination import find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(text: str | None, items: list[tuple]) -> tuple:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        asked = words(passage)
        size = min(10, len(asked))
        for i in range(len(asked) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == asked[i : i + size]:
                    hit.update(range(j, j + size))
                    if item is not None:
                        found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_occurrences_equal_a_direct_search(spark):
    draw = random.Random(9)
    text = lambda n: " ".join(draw.choice(["a", "b", "Ab", "é", "x9"]) for _ in range(n))
    items = [(i, text(draw.choice([0, 1, 3, 9, 10, 14, 30]))) for i in range(40)]
    items += [(7, "a-B"), (7, "a-B"), (None, "x9 x9 é"), (10, None), (11, "日本, a")]
    texts = ODD_TEXTS + [text(draw.randrange(60)) for _ in range(60)] + ["日本 A!", items[5][1]]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_patterns in (100_000, 60):
        rows = find_benchmark(frame(spark, texts), table, block_patterns=block_patterns).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert tuple(row.benchmark) == direct(texts[row.doc_id], items), repr(texts[row.doc_id])


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert {r.benchmark.n_hit for r in find_benchmark(frame(spark, ODD_TEXTS), nothing).collect()} == {0}
    assert find_benchmark(frame(spark, []), nothing).count() == 0
