"""Token counts of whole texts, exactly as the tokenizer library gives them.

Huge texts are encoded in overlapping chunks. Two neighbouring chunks are
spliced at a boundary that is provably stable: a white-space character after
any other one, where both encodings have a token boundary. A byte-level
pre-tokenizer never joins the two sides of such a place, whatever stands
around it, so the tokens on either side are those of the whole text. When the
overlap holds no such place, it is widened, up to the rest of the text.

Other texts are cut at the same kind of boundary. A stretch between two of
them always has the same tokens, so its count is remembered.

Null texts count like empty ones, as 0. Special strings inside a text are
handled as the tokenizer's settings say.
"""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsieve.llm.tables import text_slices, worker_state

#: Characters of a chunk; longer texts count as huge.
CHUNK_CHARS = 32_768
#: Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 512
#: Counts of stretches that a worker remembers. Memory only: a full memo is emptied.
MEMO_ENTRIES = 400_000

#: Stretches given to the library at a time.
BATCH_STRETCHES = 10_000

_STABLE = re.compile(r"(?<=\S)(?=[ \t\n\r])")
#: Cuts a text at its stable places, if it has no other white space than these four characters.
_STRETCHES = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_OTHER_SPACE = re.compile(r"[^\S \t\n\r]")


def _stretches(text: str) -> list[str]:
    return _STABLE.split(text) if _OTHER_SPACE.search(text) else _STRETCHES.findall(text)


class TokenCounter:
    """Counts tokens with a byte-level tokenizer given as its JSON text."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunk, self._overlap = chunk_chars, overlap_chars
        self._counts: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        stretches = [_stretches(text) if text and len(text) <= self._chunk else [] for text in texts]
        if len(self._counts) > MEMO_ENTRIES:
            self._counts.clear()
        unseen = list(set(chain.from_iterable(stretches)) - self._counts.keys())
        for first in range(0, len(unseen), BATCH_STRETCHES):
            part = unseen[first : first + BATCH_STRETCHES]
            encoded = self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self._counts.update(zip(part, map(len, encoded)))
        known = self._counts.__getitem__
        return [
            self.count_huge(text) if text and len(text) > self._chunk else sum(map(known, parts))
            for text, parts in zip(texts, stretches)
        ]

    def count_huge(self, text: str) -> int:
        """Tokens of a text of any length, encoded in overlapping chunks."""
        total, start, end = 0, 0, self._chunk
        left = self._encode(text, start, end)
        while end < len(text):
            overlap, splice = self._overlap, None
            begin = end
            while splice is None and begin > start:
                begin = max(start, end - overlap)
                stop = end + max(self._chunk, end - begin)
                right = self._encode(text, begin, stop)
                splice = self._common_boundary(text, left, right, begin, end)
                overlap *= 4
            if splice is None:  # the chunk has no stable place: right holds it whole
                left = right
            else:
                total += sum(first < splice for first, _ in left)
                left = [token for token in right if token[0] >= splice]
                start = splice
            end = stop
        return total + len(left)

    def _encode(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        """Tokens of a part of the text, by their offsets in the whole text."""
        offsets = self._tokenizer.encode(text[start:end], add_special_tokens=False).offsets
        return [(first + start, last + start) for first, last in offsets]

    @staticmethod
    def _common_boundary(text: str, left: list, right: list, begin: int, end: int) -> int | None:
        """The last stable place inside the overlap that no token of either chunk crosses."""
        within = [(a, b) for a, b in chain(left, right) if b > begin and a < end and b - a > 1]
        crossed = {place for a, b in within for place in range(a + 1, b)}
        places = [found.start() for found in _STABLE.finditer(text, begin + 1, end)]
        return next((place for place in reversed(places) if place not in crossed), None)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON file, read where the job is started."""
    return Path(path).read_text(encoding="utf-8")


def counter(tokenizer_json: str) -> TokenCounter:
    """The worker's counter for a tokenizer."""
    return worker_state(tokenizer_json, lambda: TokenCounter(tokenizer_json))


def count_tokens(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens (``bigint``) of each text, without added special tokens."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        own = counter(tokenizer_json)
        return pa.array([n for part in text_slices(texts.to_pylist()) for n in own.count(part)], pa.int64())

    return count(text)
