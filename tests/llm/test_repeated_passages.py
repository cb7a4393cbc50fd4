from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
from rows import ODD_TEXTS, frame, sentence

from tessera.llm.common import slices, values
from tessera.llm.repeated_passages import remove_repeated_passages, repeated_passages_query


def direct(texts: list[str | None]) -> list[tuple[int, int, str]]:
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_removals_equal_a_direct_search(spark):
    draw, texts = random.Random(6), [*ODD_TEXTS, "a " * 70, "b c " * 50]
    source = sentence(31, 400).split()
    for seed in range(60):
        start, size = draw.randrange(350), draw.choice([5, 19, 20, 21, 40, 90])
        own = sentence(500 + seed, draw.randrange(30)).split()
        at = draw.randrange(len(own) + 1)
        texts.append(draw.choice([" ", "\n"]).join(own[:at] + source[start : start + size] + own[at:]))
    texts += texts[-20:] + [f"{text} more" for text in texts[-10:]]
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == direct(texts)


def test_no_documents(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_lists_are_read_in_slices_like_texts():
    lists = [[1, 2], None, [], [3] * 5, [4]]
    array = pa.array(lists, pa.list_(pa.int64()))
    assert list(values(array)) == lists and [len(some) for some in slices(array, limit=6)] == [3, 2]


def test_the_query_digests_what_stays_of_landed_documents(spark, tmp_path):
    texts = [None, sentence(3, 60), "", f"new {sentence(3, 60)} end"]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(tuple(row) for row in repeated_passages_query(spark, str(tmp_path)).collect())
    digest = lambda kept: hashlib.sha256(kept.encode()).hexdigest()
    assert found == [(i, n, gone, digest(kept)) for i, (n, gone, kept) in enumerate(direct(texts))]
