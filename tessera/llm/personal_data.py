"""Personal data in texts: exact patterns, and a character tagger that learns from them.

E-mail addresses, IP addresses, card numbers and phone numbers are first found by pattern and checked. A bidirectional
LSTM with a conditional random field on top is then trained on windows of text around those spans, and tags characters
that the patterns missed: a card number with a stray digit behind it, or a phone number without its plus sign.

The tagger reads overlapping windows. Every character takes its tag from the window in which it is farthest from an
edge, so spans come from one tag sequence over the whole text. All four kinds hold a digit or an ``@``; windows without
either can't add a span and are not read. A tagged span counts if it passes its kind's checks and overlaps no pattern span.
Where a card number is tagged, all card numbers in the same run of digits count.

Offsets are code points, the end excluded. NULL texts are empty. Without spans to learn from, only patterns apply.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, plain, values

KINDS = ("email", "ip", "card", "phone")
MAX_CARD = 19
WINDOW, STEP = 64, 32
SAMPLE_TEXTS = 600
WINDOWS_PER_TEXT = 2
HIDDEN, EPOCHS, BATCH, RATE = 16, 12, 96, 0.03
SEED = 11

Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each ``@`` outwards, which takes linear time in any text."""
    floor = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        before = text[max(floor, text.rfind("@", floor, at) + 1) : at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            yield at - local, match.end(), "email"
            floor = match.end()


def pattern_spans(text: str) -> list[Span]:
    """Checked pattern matches by start, then kind; matches of different kinds may overlap."""
    spans = list(_emails(text))
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    spans += [(*m.span(), "card") for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= MAX_CARD and luhn(d)]
    spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _passes(kind: str, found: str) -> bool:
    """Whether a tagged span is what its kind says."""
    digits = _digits(found)
    if kind == "email":
        return list(_emails(found)) == [(0, len(found), "email")]
    if kind == "ip":
        return pattern_spans(found)[:1] == [(0, len(found), "ip")]
    if kind == "card":
        return bool(_CARD.fullmatch(found)) and 14 <= len(digits) <= MAX_CARD and luhn(digits)
    return bool(re.fullmatch(r"[+(]?[0-9][\x20().0-9-]+[0-9]", found)) and 10 <= len(digits) <= 15 and digits != found


def _cards(text: str, tagged: list[Span]) -> Iterator[Span]:
    """Every card number in the runs of digits that a tagged span touches, from left to right.

    The tagger may mark several numbers as one, or begin within a number. So each run is walked group by group; of the
    parts that begin at a group, the longest that passes counts. Tagged spans that are whole numbers stay as they are.
    """
    cut = lambda start, end: text[max(start - 1, 0) : start].isdigit() or text[end : end + 1].isdigit()
    whole = {start: end for start, end, _ in tagged if not cut(start, end) and _passes("card", text[start:end])}
    starts = [span[0] for span in tagged]
    for run in _CARD.finditer(text) if tagged else ():
        near = bisect_left(starts, run.end()) - 1
        if near < 0 or tagged[near][1] <= run.start():
            continue
        groups, i = [m.span() for m in _DIGITS.finditer(text, *run.span())], 0
        while i < len(groups):
            start, ends = groups[i][0], []
            for first, end in groups[i : i + MAX_CARD]:
                if end - start >= 2 * MAX_CARD or (first > start and first in whole):
                    break
                ends.append(end)
            ends = [whole[start]] if start in whole else ends[::-1]
            found = next((end for end in ends if _passes("card", text[start:end])), None)
            if found:
                yield start, found, "card"
            i += 1
            while found and i < len(groups) and groups[i][0] < found:
                i += 1


def _settle(text: str, tagged: list[Span]) -> list[Span]:
    """What passes its kind's checks, from tagged spans in the order of the text."""
    others = [span for span in tagged if span[2] != "card" and _passes(span[2], text[span[0] : span[1]])]
    return others + list(_cards(text, [span for span in tagged if span[2] == "card"]))


def _codes(text: str) -> np.ndarray:
    """Characters as small numbers: ASCII as it is, 128 for all others."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128).astype(np.int64)


def _tags(size: int, spans: list[Span]) -> np.ndarray:
    """0 outside; 2k + 1 at the first and 2k + 2 at the other characters of a span of kind k."""
    tags = np.zeros(size, np.int64)
    for start, end, kind in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def _window_starts(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an ``@``."""
    starts, last = set(), (max(len(text) - WINDOW, 0) + STEP - 1) // STEP
    at = _ANCHOR.search(text)
    while at:
        block = at.start() // STEP
        starts.update(k for k in (block - 1, block) if 0 <= k <= last)
        at = _ANCHOR.search(text, (block + 1) * STEP)
    return [k * STEP for k in sorted(starts)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """Both LSTM directions run side by side as the leading axis of every array."""

    def __init__(self) -> None:
        draw, tags = np.random.default_rng(SEED), 2 * len(KINDS) + 1
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.parameters = {
            "input": normal(2, 130, 4 * HIDDEN, scale=0.3),
            "hidden": normal(2, HIDDEN, 4 * HIDDEN, scale=0.25),
            "output": normal(2 * HIDDEN, tags, scale=0.2),
            "bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
        }

    def _run(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """States of both directions in reading order (batch, time, 2 * HIDDEN), and what training needs of each step."""
        both = np.stack([codes, codes[:, ::-1]])
        given = np.stack([table[own] for table, own in zip(self.parameters["input"], both)])
        state = memory = np.zeros((2, len(codes), HIDDEN), np.float32)
        states, steps = [], []
        for t in range(codes.shape[1]):
            gates = given[:, :, t] + state @ self.parameters["hidden"]
            doors, fresh = _sigmoid(gates[..., : 3 * HIDDEN]), np.tanh(gates[..., 3 * HIDDEN :])
            let_in, keep, show = np.split(doors, 3, axis=-1)
            before, earlier = state, memory
            memory = keep * earlier + let_in * fresh
            shown = np.tanh(memory)
            state = show * shown
            states.append(state)
            steps.append((before, earlier, let_in, keep, show, fresh, shown))
        stacked = np.stack(states, 2)
        return np.concatenate([stacked[0], stacked[1][:, ::-1]], -1), steps

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores = self._run(codes)[0] @ self.parameters["output"] + self.parameters["bias"]
        best, back = scores[:, 0], []
        for t in range(1, codes.shape[1]):
            paths = best[:, :, None] + self.parameters["moves"]
            back.append(paths.argmax(1))
            best = paths.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the given tag sequences."""
        p, (batch, time) = self.parameters, codes.shape
        states, steps = self._run(codes)
        scores, rows = states @ p["output"] + p["bias"], np.arange(batch)
        total = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, time):
            ahead.append(total(ahead[-1][:, :, None] + p["moves"], 1) + scores[:, t])
        for t in range(time - 1, 0, -1):
            behind.append(total(p["moves"] + (scores[:, t] + behind[-1])[:, None], 2))
        behind.reverse()
        whole = total(ahead[-1], 1)
        chance = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - whole[:, None, None])
        d_moves = np.zeros_like(p["moves"])
        for t in range(1, time):
            pairs = ahead[t - 1][:, :, None] + p["moves"] + (scores[:, t] + behind[t])[:, None] - whole[:, None, None]
            d_moves += np.exp(pairs).sum(0)
        np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)
        chance[rows[:, None], np.arange(time), tags] -= 1
        d_states = chance @ p["output"].T
        d_both = np.stack([d_states[..., :HIDDEN], d_states[:, ::-1, HIDDEN:]])
        d_hidden, d_given = np.zeros_like(p["hidden"]), np.empty((2, batch, time, 4 * HIDDEN), np.float32)
        d_state = d_memory = np.zeros((2, batch, HIDDEN), np.float32)
        for t in range(time - 1, -1, -1):
            before, earlier, let_in, keep, show, fresh, shown = steps[t]
            d_state = d_state + d_both[:, :, t]
            d_memory = d_memory + d_state * show * (1 - shown**2)
            parts = [
                d_memory * fresh * let_in * (1 - let_in), d_memory * earlier * keep * (1 - keep),
                d_state * shown * show * (1 - show), d_memory * let_in * (1 - fresh**2),
            ]
            d_gates = d_given[:, :, t] = np.concatenate(parts, -1)
            d_hidden += before.transpose(0, 2, 1) @ d_gates
            d_state = d_gates @ p["hidden"].transpose(0, 2, 1)
            d_memory = d_memory * keep
        d_input = np.zeros_like(p["input"])
        for own, table, grad in zip((codes, codes[:, ::-1]), d_input, d_given):
            used = np.equal.outer(np.arange(130), own.ravel()).astype(np.float32)
            table += used @ grad.reshape(-1, 4 * HIDDEN)
        found = {
            "input": d_input, "hidden": d_hidden, "output": states.reshape(-1, 2 * HIDDEN).T @ chance.reshape(batch * time, -1),
            "bias": chance.sum((0, 1)), "moves": d_moves,
        }
        return {name: grad / batch for name, grad in found.items()}

    def learn(self, codes: np.ndarray, tags: np.ndarray) -> Tagger:
        """Adam steps over shuffled batches."""
        draw, step = np.random.default_rng(SEED), 0
        mean = {name: np.zeros_like(value) for name, value in self.parameters.items()}
        square = {name: np.zeros_like(value) for name, value in self.parameters.items()}
        for epoch in range(EPOCHS):
            order = draw.permutation(len(codes))
            for own in np.array_split(order, -(-len(order) // BATCH)):
                step += 1
                for name, grad in self.gradients(codes[own], tags[own]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * grad
                    square[name] = 0.99 * square[name] + 0.01 * grad**2
                    size = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.parameters[name] = (self.parameters[name] - size * mean[name] / (np.sqrt(square[name]) + 1e-6)).astype(np.float32)
        return self


def _windows(text: str, starts: list[int]) -> np.ndarray:
    """Character codes of the windows; 129 fills up the last."""
    codes = np.concatenate([_codes(text), np.full(WINDOW, 129)])
    return codes[np.array(starts, int)[:, None] + np.arange(WINDOW)]


def tagged_spans(text: str, tagger: Tagger) -> list[Span]:
    """Spans of one tag sequence put together from all windows, before any check."""
    starts = _window_starts(text)
    if not starts:
        return []
    tags, depth = np.zeros(len(text) + WINDOW, np.int64), np.full(len(text) + WINDOW, -1)
    inner = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    for first in range(0, len(starts), 512):
        some = starts[first : first + 512]
        for start, own in zip(some, tagger.decode(_windows(text, some))):
            better = inner > depth[start : start + WINDOW]
            tags[start : start + WINDOW][better] = own[better]
            depth[start : start + WINDOW][better] = inner[better]
    marked, spans = np.flatnonzero(tags[: len(text)]), []
    for i in marked.tolist():
        kind = KINDS[(tags[i] - 1) // 2]
        if spans and spans[-1][1] == i and spans[-1][2] == kind and tags[i] % 2 == 0:
            spans[-1] = (spans[-1][0], i + 1, kind)
        else:
            spans.append((i, i + 1, kind))
    return spans


def all_spans(text: str, tagger: Tagger | None) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and the tagger's additional ones."""
    if not _ANCHOR.search(text):
        return [], []
    base, added = pattern_spans(text), []
    for span in _settle(text, tagged_spans(text, tagger)) if tagger else []:
        if all(span[1] <= start or span[0] >= end for start, end, _ in base):
            added.append(span)
    return base, added


def _variants(text: str, spans: list[Span], draw: np.random.Generator) -> Iterator[tuple[str, list[Span]]]:
    """A labelled window, and the same with its span written as the patterns can't take it."""
    yield text, spans
    if len(spans) == 1:
        start, end, kind = spans[0]
        if kind == "phone" and " " in text[start:end]:
            cut = text.index(" ", start, end) + 1
            yield text[:start] + text[cut:], [(start, end - cut + start, kind)]
        if kind == "card":
            yield f"{text[:end]} {draw.integers(10)}{text[end:]}"[: len(text)], spans


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> Tagger | None:
    """A tagger from the pattern spans of at most ``sample_texts`` texts; None if they hold no span.

    Of the texts with a digit or ``@``, the sample takes those with the lowest identifier hashes: two thirds hold a span and
    the others show what is none. If there are too few of one sort, the other fills up the sample. Each text gives up to
    ``WINDOWS_PER_TEXT`` windows, those with spans first.
    """

    @F.arrow_udf("spans boolean, windows array<string>")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for value in values(texts):
            cut = [(not pattern_spans(own), own) for own in (value[start : start + WINDOW] for start in _window_starts(value))]
            cut.sort(key=lambda window: window[0])
            out.append({"spans": not cut[0][0], "windows": [own for _, own in cut[:WINDOWS_PER_TEXT]]})
        return pa.array(out, pa.struct([("spans", pa.bool_()), ("windows", pa.list_(pa.string()))]))

    likely = docs.where(F.col(text).rlike("[0-9@]")).select(F.xxhash64(doc_id).alias("key"), windows(text).alias("cut"))
    order = Window.partitionBy("spans").orderBy("key", "windows")
    ranked = likely.select("key", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample_texts)
    found = sorted(ranked.collect(), key=lambda row: row["rank"])
    held, others = ([row for row in found if row.spans is kind] for kind in (True, False))
    held = held[: sample_texts - min(len(others), sample_texts // 3)]
    rows = held + others[: sample_texts - len(held)]
    draw = np.random.default_rng(SEED)
    examples = [x for row in rows for own in row.windows for x in _variants(own, pattern_spans(own), draw)]
    if not any(spans for _, spans in examples):
        return None
    codes = np.concatenate([_windows(own, [0]) for own, _ in examples])
    return Tagger().learn(codes, np.stack([_tags(WINDOW, spans) for _, spans in examples]))


def find_personal_data(spark: SparkSession, text: str | Column, tagger: Tagger | None) -> Column:
    """Struct of ``base`` and ``added``: arrays of spans with ``start``, ``end`` and ``kind``."""
    shared = spark.sparkContext.broadcast(tagger)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def find(texts: pa.Array) -> pa.Array:
        found = [all_spans(value, shared.value) for value in values(texts)]
        parts = [pa.array([[dict(zip(("start", "end", "kind"), x)) for x in row[k]] for row in found], pa.list_(span)) for k in (0, 1)]
        return pa.StructArray.from_arrays(parts, ["base", "added"])

    kind = "array<struct<start: long, end: long, kind: string>>"
    return F.arrow_udf(find, f"base {kind}, added {kind}")(plain(text))


def redact(spark: SparkSession, text: str | Column, tagger: Tagger | None) -> Column:
    """The text with each span replaced by its kind in angle brackets; NULL stays NULL."""
    shared = spark.sparkContext.broadcast(tagger)

    def cover(texts: pa.Array) -> pa.Array:
        out = []
        for value in values(texts):
            base, added = all_spans(value or "", shared.value)
            parts, at = [], 0
            for start, end, kind in sorted(base + added):
                if start >= at:
                    parts += [value[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append(value if value is None else "".join([*parts, value[at:]]))
        return pa.array(out, pa.string())

    return F.arrow_udf(cover, "string")(F.col(text) if isinstance(text, str) else text)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind in the order of ``KINDS``."""
    place = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"])
    order = F.transform(
        spans,
        lambda x: F.struct(x["start"].alias("start"), place(x).alias("place"), x["end"].alias("end"), x["kind"].alias("kind")),
    )
    return F.array_join(
        F.transform(F.array_sort(order), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: pattern spans by kind, and all spans with the tagger's."""
    docs = documents(spark, root).select("doc_id", "text")
    found = docs.select("doc_id", find_personal_data(spark, "text", train(docs)).alias("found"))
    of = lambda kind: F.size(F.filter("found.base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of, KINDS),
        F.sha2(_listed(F.col("found.base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("found.base", "found.added")).alias("spans"),
        F.size("found.added").cast("long").alias("n_added"),
    )
