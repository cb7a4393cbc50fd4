from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import tiktoken
from rows import ODD_TEXTS, frame

from tessera.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    Merges,
    Tokenizer,
    encode_documents,
    merge,
    read_ranks,
    vocabulary,
)
from tessera.llm.common import slices


def reference() -> tiktoken.Encoding:
    return tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary()), special_tokens={})


def test_identifiers_equal_the_library_on_random_texts():
    draw = random.Random(5)
    alphabet = "aab '²Ⅰ日本 \x1c\x85　\n\tstre1²é🙂lll!!**"
    texts = ["".join(draw.choice(alphabet) for _ in range(draw.choice([0, 3, 30, 300]))) for _ in range(1500)]
    codec, library = Codec(vocabulary()), reference()
    for text, packed in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert codec.decode(packed) == text.encode()


def test_a_lower_rank_that_appears_later_goes_first():
    merges = Merges({b"a": 0, b"b": 1, b"c": 2, b"abc": 3, b"ab": 4})
    packed = merge([b"abcab", b"ababc", b"c"], merges)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == [[3, 4], [4, 3], [2]]


def test_a_very_long_pre_token_and_a_small_cache(monkeypatch):
    monkeypatch.setattr("tessera.llm.byte_bpe.CACHE_BYTES", 500)
    codec, library = Codec(vocabulary()), reference()
    for text in ["ab" * 40_000 + "a" * 20_000, "one two three four five six", "one two three", "six five seven one"]:
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_documents_round_trip_and_keep_their_columns(spark):
    docs, tokenizer = frame(spark, ODD_TEXTS), Tokenizer(spark, vocabulary())
    encoded = encode_documents(docs, tokenizer)
    assert encoded.columns == [*docs.columns, "ids"]
    rows = encoded.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256((row.text or "").encode()).digest()
    assert encode_documents(docs.limit(0), tokenizer).count() == 0


def test_values_come_in_order_and_in_bounded_slices():
    texts = ["x" * n for n in (5, 0, 30, 4, 4, 4, 1)]
    parts = list(slices(pa.array([*texts, None]), size=3, limit=10))
    assert [text for part in parts for text in part] == [*texts, None]
    assert all(len(part) == 1 or (len(part) <= 3 and sum(len(x or "") for x in part) <= 10) for part in parts)
    assert list(slices(pa.array([], pa.string()))) == []
