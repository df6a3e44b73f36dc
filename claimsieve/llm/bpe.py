"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern and each piece is encoded by
itself. Within a piece, an Aho-Corasick automaton over the bytes (mapped to
Latin-1, one character per byte) finds the vocabulary's tokens at every
position. The encoder walks from the left taking the longest token, and steps
back to a shorter one whenever two neighbours could not stand side by side in
a true merge result. That neighbour test is memoised, and a position that led
nowhere is never tried again, so the walk is linear in the piece's length and
its result equals merging by rank.

Null texts encode like empty ones, to no tokens. Ids outside the vocabulary
cannot be decoded and raise an error.
"""

from __future__ import annotations

import base64
from array import array
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsieve.llm.tables import worker_state

#: Pre-tokenisation of the byte-level vocabularies (contractions, words, numbers, other, spaces).
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Entries kept in each of a worker's memos: encoded pieces and neighbour tests.
MEMO_ENTRIES = 250_000
#: Ids decoded at a time.
DECODE_IDS = 200_000


class _Memo(dict):
    """Computes missing entries and forgets those not used since half of the memo was filled."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES):
        super().__init__()
        self._compute, self._half, self._older = compute, entries // 2, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class BytePairEncoder:
    """Encodes pieces of text by merge rank, and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._token = {rank: raw for raw, rank in ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for raw, rank in ranks.items():
            self._automaton.add_word(raw.decode("latin-1"), rank)
        self._automaton.make_automaton()
        self._stands = _Memo(self._is_merge_result)
        self.piece = _Memo(self._encode_piece)

        if not all(bytes([i]) in ranks for i in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        size = max(ranks.values(), default=-1) + 1
        self._sizes = [len(self._token.get(i, b"")) for i in range(size)]
        self._shorter = [self._next_shorter(self._token.get(i, b"")) for i in range(size)]
        self._lengths = np.full(size, -1, np.int64)
        for raw, rank in ranks.items():
            self._lengths[rank] = len(raw)
        self._bytes = np.frombuffer(
            b"".join(self._token.get(i, b"") for i in range(size)), np.uint8
        )
        self._starts = np.concatenate(([0], np.cumsum(np.maximum(self._lengths, 0))))[:-1]

    def encode(self, text: str | None) -> bytes:
        """The token ids of a text as packed 32-bit integers."""
        return b"".join(map(self.piece.__getitem__, self._split(text))) if text else b""

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and each id's number of bytes."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self._lengths) or (self._lengths[ids] < 0).any()):
            raise ValueError("an id is not in the vocabulary")
        lengths = self._lengths[ids]
        parts = [self._bytes[:0]]
        for first in range(0, len(ids), DECODE_IDS):
            own = slice(first, first + DECODE_IDS)
            ends = np.cumsum(lengths[own])
            source = np.repeat(self._starts[ids[own]] - ends + lengths[own], lengths[own])
            parts.append(self._bytes[source + np.arange(len(source))])
        return np.concatenate(parts), lengths

    def _next_shorter(self, raw: bytes) -> int:
        """The longest vocabulary entry that is a proper prefix of a token, or -1."""
        return next((self._ranks[raw[:n]] for n in range(len(raw) - 1, 0, -1) if raw[:n] in self._ranks), -1)

    def _is_merge_result(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes by rank ends in exactly these two tokens."""
        left, right = self._token[pair[0]], self._token[pair[1]]
        return self._merge(left + right) == [left, right]

    def _merge(self, raw: bytes) -> list[bytes]:
        parts = [raw[i : i + 1] for i in range(len(raw))]
        while len(parts) > 1:
            found = [
                (rank, i)
                for i in range(len(parts) - 1)
                if (rank := self._ranks.get(parts[i] + parts[i + 1])) is not None
            ]
            if not found:
                break
            _, i = min(found)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self._ranks.get(raw)
        if whole is not None:
            return array("i", (whole,)).tobytes()
        text, stands = raw.decode("latin-1"), self._stands
        taken = [token for _, token in self._automaton.iter_long(text)]
        for pair in zip(taken, taken[1:]):
            if not stands[pair]:
                taken = self._step_back(text)
                break
        return array("i", taken).tobytes()

    def _step_back(self, text: str) -> list[int]:
        """The walk for a piece whose longest tokens do not all stand side by side."""
        sizes, stands, shorter = self._sizes, self._stands, self._shorter
        longest = {end + 1 - sizes[token]: token for end, token in self._automaton.iter(text)}
        blocked: set[int] = set()
        taken: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0:
                end = at + sizes[token]
                if end not in blocked and (not taken or stands[taken[-1], token]):
                    break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at = end
                token = longest.get(at, -1)
            else:
                blocked.add(at)
                token = taken.pop()
                at -= sizes[token]
        return taken


def read_vocabulary(path: str) -> bytes:
    """The rank file (lines of base64 token and rank), read where the job is started."""
    return Path(path).read_bytes()


def encoder(vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """The worker's encoder for a vocabulary."""

    def build() -> BytePairEncoder:
        lines = (line.split() for line in vocabulary.splitlines() if line.strip())
        return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)

    return worker_state((vocabulary, pattern), build)


def encode_text(text: Column, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (``array<int>``) of a text column, without special tokens."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoded = [encoder(vocabulary, pattern).encode(text) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    # Costly, so it is not to be repeated where its result is used twice.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, vocabulary: bytes) -> Column:
    """The bytes (``binary``) that a column of token ids stands for. Null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        raw, lengths = encoder(vocabulary).decode(flat)
        counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        offsets = pa.py_buffer(ends.astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(raw)])

    return decode(ids)
