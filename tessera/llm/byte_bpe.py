"""Byte-level BPE encoding and decoding with a rank queue.

A text is split into pre-tokens by the vocabulary's pattern; inside a pre-token, the neighbouring parts whose
joined bytes have the lowest rank are merged until no pair is in the vocabulary. The parts form a linked list.
Candidate pairs wait in buckets, one per merge rank, that hold list positions, and a two-level bitmap over the
buckets gives the lowest filled rank by find-first-set. A merge changes its neighbours' pairs; their old entries
stay in the buckets and are skipped when they surface. The cost of a pre-token therefore grows with its length,
not with its square, so a megabyte without a space is no special case.

Encodings are packed as little-endian unsigned 32-bit identifiers, which Spark can hash and measure natively.
NULL encodes like the empty text: to no identifiers.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, plain, slices, values

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same pattern for texts within Latin-1, whose letters, numbers and white space can be listed.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_LATIN_SPLIT = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_ANY_SPLIT = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))



def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


# Memory after which a task starts a new cache of pre-tokens (the last one stays at hand), what an entry takes besides its
# characters, and the longest pre-token worth remembering.
CACHE_BYTES = 30_000_000
ENTRY_BYTES = 190
CACHE_CHARS = 48


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the text of a rank file (one base64 token and its rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class RankQueue:
    """List positions in one bucket per merge rank, and a bitmap over 256 blocks of buckets to find the lowest."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.blocks: dict[int, int] = {}
        self.filled = 0

    def put(self, rank: int, positions: list[int]) -> None:
        """Fill the empty bucket of a rank."""
        self.buckets[rank] = positions
        self.blocks[rank >> 8] = self.blocks.get(rank >> 8, 0) | 1 << (rank & 255)
        self.filled |= 1 << (rank >> 8)

    def take(self) -> tuple[int, list[int]]:
        """Empty the bucket of the lowest rank; its positions from left to right."""
        block = (self.filled & -self.filled).bit_length() - 1
        bits = self.blocks[block]
        low = bits & -bits
        self.blocks[block] = bits ^ low
        if bits == low:
            self.filled ^= 1 << block
        rank = (block << 8) + low.bit_length() - 1
        return rank, sorted(self.buckets.pop(rank))


class Merges:
    """A vocabulary's identifiers by single byte, and by pair of identifiers whose joined bytes are a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = np.array([ranks.get(bytes([c]), -1) for c in range(256)])
        self.pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.starts = np.full((256, 256), -1)  # the pairs of single bytes again, for looking up many at once
        for token, rank in ranks.items():
            if len(token) == 2:
                self.starts[token[0], token[1]] = rank


def merge(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """The packed token identifiers of each pre-token.

    All pre-tokens share one linked list and one queue. A merged pair only ever makes longer pairs, so none joins the
    bucket being emptied; if one gets a lower rank, what is left of the bucket goes back and waits.
    """
    codes = np.frombuffer(b"".join(pieces), np.uint8)
    size = len(codes)
    bounds = np.cumsum([0, *map(len, pieces)])
    edge = np.zeros(size + 1, bool)  # where a pre-token begins: no pair crosses from one to the next
    edge[bounds] = True
    first = np.full(size, -1)
    first[:-1] = merges.starts[codes[:-1], codes[1:]]
    first[edge[1:]] = -1
    token = merges.bytes[codes].tolist()  # identifier of the part that starts here; -1: merged into an earlier one
    pair = first.tolist()  # rank of this part joined with the next; -1: not in the vocabulary
    after, before, border = list(range(1, size + 2)), list(range(-1, size)), edge.tolist()
    queue = RankQueue()
    order = np.argsort(first, kind="stable")
    order = order[np.searchsorted(first[order], 0) :]
    if order.size:
        found, begins = np.unique(first[order], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(order, begins[1:]), strict=True):
            queue.put(rank, positions.tolist())
    buckets, get = queue.buckets, merges.pairs.get
    while queue.filled:
        rank, positions = queue.take()
        for k, i in enumerate(positions):
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            token[i] = rank
            token[gone] = pair[gone] = right = joined = -1
            if not border[end]:
                right = get(rank << 32 | token[end], -1)
                if right in buckets:
                    buckets[right].append(i)
                elif right >= 0:
                    queue.put(right, [i])
            pair[i] = right
            if not border[i]:
                left = before[i]
                joined = pair[left] = get(token[left] << 32 | rank, -1)
                if joined in buckets:
                    buckets[joined].append(left)
                elif joined >= 0:
                    queue.put(joined, [left])
            if 0 <= right < rank or 0 <= joined < rank:
                if k + 1 < len(positions):
                    queue.put(rank, positions[k + 1 :])
                break
    ids = np.array(token, np.int64)
    ends = np.concatenate([[0], np.cumsum(ids >= 0)])[bounds] * 4
    packed = ids[ids >= 0].astype("<u4").tobytes()
    return [packed[i:j] for i, j in zip(ends.tolist(), ends[1:].tolist())]


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = read_ranks(rank_file)
        self.merges = Merges(self.ranks)
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.forget()

    def forget(self) -> None:
        """Free the pre-tokens remembered from earlier texts."""
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _pack(self, pieces: list[str]) -> dict[str, bytes]:
        raw = [piece.encode() for piece in pieces]
        packed = {p: self.ranks[r].to_bytes(4, "little") for p, r in zip(pieces, raw, strict=True) if r in self.ranks}
        split = [(p, r) for p, r in zip(pieces, raw, strict=True) if p not in packed]
        merged = merge([r for _, r in split], self.merges) if split else []
        return packed | {p: ids for (p, _), ids in zip(split, merged, strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed identifiers of each whole text; pre-tokens not met lately are merged together."""
        split = [(_LATIN_SPLIT if _is_latin(text) else _ANY_SPLIT).findall(text) for text in texts]
        if self.held > CACHE_BYTES:
            self.older, self.recent, self.held = self.recent, {}, 0
        fresh = set().union(*split).difference(self.recent)
        known = {piece: self.older[piece] for piece in fresh if piece in self.older}
        known |= self._pack([piece for piece in fresh if piece not in known])
        self.recent.update(known)
        out = [b"".join(map(self.recent.__getitem__, pieces)) for pieces in split]
        for piece in [piece for piece in known if len(piece) > CACHE_CHARS]:
            del self.recent[piece]
            del known[piece]
        self.held += len(known) * ENTRY_BYTES + sum(map(len, known))
        return out

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed identifiers stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(digest: str, rank_file: bytes) -> Codec:
    return Codec(rank_file)


def vocabulary(path: str | None = None) -> bytes:
    """The bytes of a rank file; by default the 50k byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class Tokenizer:
    """Column functions for one vocabulary, whose rank file (under a megabyte) is sent to each executor once."""

    def __init__(self, spark: SparkSession, rank_file: bytes) -> None:
        shared, digest = spark.sparkContext.broadcast(rank_file), hashlib.sha256(rank_file).hexdigest()

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(digest, shared.value)
            try:
                for texts in batches:
                    for some in slices(texts):  # each goes out at once: a whole batch of identifiers takes much memory
                        yield pa.array(codec.encode(some), pa.binary())
            finally:
                codec.forget()  # the Python worker outlives its task

        def decode(packed: pa.Array) -> pa.Array:
            codec = _codec(digest, shared.value)
            return pa.array([codec.decode(ids or b"") for ids in values(packed)], pa.binary())

        self._encode, self._decode = F.arrow_udf(encode, "binary"), F.arrow_udf(decode, "binary")

    def encode(self, text: str | Column) -> Column:
        """Packed identifiers of a text column (NULL: none)."""
        return self._encode(plain(text))

    def decode(self, packed: str | Column) -> Column:
        """UTF-8 bytes of a column of packed identifiers."""
        return self._decode(packed)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", packed: str = "ids") -> DataFrame:
    """``docs`` with the packed identifiers of each text in column ``packed``; every row and column stays."""
    return docs.withColumn(packed, tokenizer.encode(text))


def token_round_trip_query(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the identifiers and digest of the decoded bytes of every document."""
    tokenizer = Tokenizer(spark, vocabulary())
    encoded = encode_documents(documents(spark, root).select("doc_id", "text"), tokenizer).drop("text")
    decoded = encoded.withColumn("decoded", tokenizer.decode("ids"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
