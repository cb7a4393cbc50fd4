"""All addresses and numbers in these tests are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from rows import ODD_TEXTS, frame, sentence

from tessera.llm.personal_data import KINDS, Tagger, _settle, find_personal_data, luhn, pattern_spans, redact, train

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def number(draw: random.Random) -> str:
    head = "4" + "".join(draw.choice("0123456789") for _ in range(14))
    return next(head + d for d in "0123456789" if luhn(head + d))


def words(seed: int, count: int) -> str:
    return sentence(seed, count, 40).translate(str.maketrans("0123456789", "abcdefghij"))


def with_data(seed: int) -> str:
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    data = [f"{words(seed, 1)}.{digits(2)}@mail{digits(1)}.example.com", f"{draw.randrange(256)}.12.0.{draw.randrange(256)}",
            number(draw), f"+1 ({digits(3)}) 555-{digits(4)}", f"Version {digits(1)}.0", f"key{digits(9)}x"][seed % 6]
    return f"{words(seed, draw.randrange(3, 30))} {data} {words(seed + 1, 12)}"


def test_emails_equal_the_pattern_on_random_texts():
    draw = random.Random(2)
    for _ in range(4000):
        text = "".join(draw.choice("aé.-@@% 1") for _ in range(draw.randrange(25)))
        assert [s[:2] for s in pattern_spans(text) if s[2] == "email"] == [m.span() for m in EMAIL.finditer(text)], text


def test_checks_drop_failing_matches():
    text = "1.2.3.256 1.2.3.4.5 4111 1111-1111 1111 4111111111111112 +123456789 +1 (555) 010-0000"
    assert [(kind, text[a:b]) for a, b, kind in pattern_spans(text)] == [
        ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-0000")
    ]


def test_address_parts_of_any_length():
    zeros = "0" * 5000
    for text, found in [(f"1.2.3.{zeros}255", True), (f"{zeros}.0.0.1", True), (f"1.2.3.{zeros}256", False), ("1.2.3.4000", False)]:
        assert [s[2] for s in pattern_spans(text) if s[2] == "ip"] == ["ip"] * found


def test_gradients_equal_finite_differences():
    draw, tagger = np.random.default_rng(0), Tagger()
    tagger.parameters = {k: v.astype(float) for k, v in tagger.parameters.items()}
    codes, tags = draw.integers(0, 130, (3, 7)), draw.integers(0, 9, (3, 7))

    def loss() -> float:
        scores = tagger._run(codes)[0] @ tagger.parameters["output"] + tagger.parameters["bias"]
        moves, out = tagger.parameters["moves"], 0.0
        for own, tag in zip(scores, tags):
            whole = own[0]
            for row in own[1:]:
                whole = np.log(np.exp(whole[:, None] + moves).sum(0)) + row
            out += np.log(np.exp(whole).sum()) - own[np.arange(7), tag].sum() - moves[tag[:-1], tag[1:]].sum()
        return out / 3

    for name, grad in tagger.gradients(codes, tags).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        value = tagger.parameters[name][at]
        tagger.parameters[name][at] = value + 1e-3
        above = loss()
        tagger.parameters[name][at] = value - 1e-3
        slope = (above - loss()) / 2e-3
        tagger.parameters[name][at] = value
        assert abs(slope - grad[at]) < 2e-3 * max(1, abs(slope)), name


def test_a_tagged_card_number_loses_stray_digits():
    card = number(random.Random(1))
    assert _settle(f"a {card} 7 b", [(2, 20, "card")]) == [(2, 18, "card")]
    assert _settle("a 4111111111111112 7", [(2, 20, "card")]) == []


def test_all_card_numbers_of_a_tagged_run_are_found():
    draw = random.Random(4)
    cards = [number(draw) for _ in range(30)]
    text = f"a {' '.join(cards)} b"
    want = [(2 + 17 * i, 18 + 17 * i, "card") for i in range(30)]
    for tagged in ([(2, len(text) - 2)], [(9, 40)], [(19, 35)], [(2, 18), (25, 35)]):
        assert _settle(text, [(*span, "card") for span in tagged]) == want
    grouped = " ".join(card[i : i + 4] for card in cards[:9] for i in range(0, 16, 4))
    assert [text.replace(" ", "") for text in (grouped[a:b] for a, b, _ in _settle(grouped, [(0, len(grouped), "card")]))] == cards[:9]
    assert _settle(f"{text} {cards[0]}", [(0, 1, "card")]) == []


def test_the_tagger_adds_what_patterns_miss_and_leaves_clean_texts_alone(spark):
    tagger = train(frame(spark, [with_data(i) for i in range(400)]))
    draw = random.Random(77)
    missed = [(f"word wordy {card} 7 worde wordo", card) for card in (number(draw) for _ in range(40))]
    missed += [(f"word wordy (3{i:02}) 555-01{i:02} worde wordo", f"(3{i:02}) 555-01{i:02}") for i in range(40)]
    clean = [words(i, 60) for i in range(20)] + [f"word Version {i}.0 word" for i in range(9)]
    docs = frame(spark, [text for text, _ in missed] + clean)
    rows = docs.select("doc_id", "text", find_personal_data(spark, "text", tagger).alias("f")).collect()
    added = {r.doc_id: [r.text[s.start : s.end] for s in r.f.added] for r in rows}
    found = [i for i, (_, data) in enumerate(missed) if added[i] == [data]]
    assert len(found) > 0.7 * len(missed)
    assert not any(r.f.base or r.f.added for r in rows if r.doc_id >= len(missed))


def test_rare_personal_data_is_learned_from(spark):
    texts = [f"{words(i, 5)} {i} {words(i + 1, 5)}" for i in range(300)] + ["word a.b@c.de word"]
    for first in (0, 1000):
        assert train(frame(spark, texts, first), sample_texts=6) is not None


def test_odd_texts_and_redaction(spark):
    texts = [*ODD_TEXTS, "é a.b@c.de, 1.2.3.4", "9" * 200_000, "@" * 50_000 + "a" * 50_000]
    docs = frame(spark, texts)
    assert train(docs.where("doc_id < 12")) is None
    rows = docs.select("text", redact(spark, "text", train(docs)).alias("r")).collect()
    assert [r.r for r in rows if r.text and "a.b@" in r.text] == ["é <email>, <ip>"]
    assert all(r.r == r.text for r in rows if not r.text or not any(c in r.text for c in "0123456789@"))
    assert hashlib.sha256(b"").hexdigest() and len(KINDS) == 4
