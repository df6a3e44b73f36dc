"""Language identification by character language models with rejection.

Each language gets an interpolated Kneser-Ney model over the characters of
its words, learned from a bounded sample of labelled texts. The n-grams of
all languages share one sorted array of hashes per order. A text gets the
language whose model needs the fewest nats per character. It is rejected when
even that one needs far more than texts of the language that the model has not
seen; short texts, whose figures vary more, are given more room.

A word is a run of letters, in lower case. A word's score doesn't depend on
its neighbours, so workers remember it. Texts that are null or have no letter
are ``und`` and rejected. Texts of a language nobody labelled get the nearest
one, or are rejected. Without labelled texts there is no model, and every text
is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.tables import stage, text_slices, worker_state

UNKNOWN = "und"
#: Characters in an n-gram.
ORDER = 5
#: Labelled texts per language that a model learns from.
TRAIN_TEXTS = 600
#: Labelled texts per language that its rejection limit is measured on.
CALIBRATION_TEXTS = 200
#: A text is rejected at this many standard deviations above the mean of its language's calibration texts.
#: The second number is for deviations times the root of a text's length, which give short texts their room.
REJECT_DEVIATIONS, REJECT_SHORT = 10.0, 4.0
#: Scores of words that a worker remembers. Memory only: a full memo is emptied.
MEMO_WORDS = 250_000
#: New words scored together.
WORDS_AT_ONCE = 20_000

_WORDS = re.compile(r"[^\W\d_]+").findall
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Words in lower case; none where all that stands for a word are signs such as fractions."""
    words = _WORDS(text.lower()) if text else []
    return words if any(map(str.isalpha, words)) or any(map(str.isalpha, "".join(words))) else []


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, each closed by a blank, and the place of each character in its word."""
    codes = np.frombuffer((" ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(codes == 32) + 1
    starts = np.concatenate(([0], ends[:-1]))
    return codes, np.arange(len(codes)) - np.repeat(starts, ends - starts)


def _grams(codes: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters that end at each place; blanks stand before the word."""
    value = np.full(len(codes), size, np.uint64)
    for back in range(size - 1, -1, -1):
        shifted = np.full(len(codes), 32, np.uint64)
        shifted[back:] = codes[: max(0, len(codes) - back)]
        shifted[place < back] = 32
        value = (value ^ shifted) * _MULTIPLIER
        value ^= value >> np.uint64(29)
    return value


@dataclass(frozen=True)
class LanguageModels:
    """Models of all languages: per order, sorted hashes with a column per language."""

    languages: tuple[str, ...]
    base: float
    gram_keys: tuple[np.ndarray, ...]
    gram_values: tuple[np.ndarray, ...]
    context_keys: tuple[np.ndarray, ...]
    context_values: tuple[np.ndarray, ...]

    def nats(self, words: list[str]) -> np.ndarray:
        """Negative log likelihood of each word under each language."""
        codes, place = _characters(words)
        chance = np.full((len(codes), len(self.languages)), self.base)
        shorter = None
        for n in range(1, len(self.gram_keys) + 1):
            contexts = _contexts(shorter, place, n)
            shorter = _grams(codes, place, n)
            chance *= _look_up(self.context_keys[n - 1], self.context_values[n - 1], contexts, 1.0)
            chance += _look_up(self.gram_keys[n - 1], self.gram_values[n - 1], shorter, 0.0)
        return np.add.reduceat(-np.log(chance), np.flatnonzero(place == 0), axis=0)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = values[at]
    found[keys[at] != wanted] = missing
    return found


def _contexts(shorter: np.ndarray | None, place: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size - 1`` characters before each place, given the n-grams of that size."""
    if shorter is None:
        return np.full(len(place), size, np.uint64)
    blanks = _grams(np.array([32], np.uint64), np.array([0]), size - 1)
    return np.where(place == 0, blanks, np.concatenate((blanks, shorter[:-1])))


def train(word_counts: dict[str, dict[str, int]], order: int = ORDER) -> LanguageModels:
    """Interpolated Kneser-Ney models from the word counts of each language."""
    languages = tuple(sorted(word_counts))
    found: list[list[tuple]] = [[] for _ in range(2 * order)]
    alphabet: set[int] = set()
    for language in languages:
        words = sorted(word_counts[language])
        codes, place = _characters(words)
        alphabet.update(np.unique(codes).tolist())
        times = np.repeat([word_counts[language][word] for word in words], [len(word) + 1 for word in words])
        grams: list[np.ndarray | None] = [None, *(_grams(codes, place, n) for n in range(1, order + 1))]
        # The longest n-grams count as often as they occur, shorter ones once per character before them.
        at = np.arange(len(codes))
        for n in range(order, 0, -1):
            keys, first, owner = np.unique(grams[n][at], return_index=True, return_inverse=True)
            counts = np.bincount(owner, times[at] if n == order else None).astype(float)
            first = at[first]
            contexts, context = np.unique(_contexts(grams[n - 1], place, n)[first], return_inverse=True)
            total, kinds = np.bincount(context, counts), np.bincount(context)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            found[n - 1].append((keys, (counts - discount) / total[context]))
            found[order + n - 1].append((contexts, discount * kinds / total))
            at = first
    tables = [_one_table(parts, float(i >= order)) for i, parts in enumerate(found)]
    keys, values = zip(*tables)
    return LanguageModels(
        languages, 1.0 / (len(alphabet) + 1), keys[:order], values[:order], keys[order:], values[order:]
    )


def _one_table(parts: list[tuple], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all languages with a column of values for each."""
    keys = np.unique(np.concatenate([own for own, _ in parts]))
    values = np.full((len(keys), len(parts)), missing)
    for column, (own, own_values) in enumerate(parts):
        values[np.searchsorted(keys, own), column] = own_values
    return keys, values


class TextScorer:
    """Scores whole texts, remembering words."""

    def __init__(self, models: LanguageModels):
        self._models = models
        self._rows: dict[str, int] = {}
        self._nats = np.zeros((MEMO_WORDS, len(models.languages)))

    def nats_per_character(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text under each language, NaN for texts without a letter, and the texts' lengths."""
        rows = [row for part in text_slices(texts) for row in self._score(part)]
        found = np.array(rows).reshape(len(texts), len(self._models.languages) + 1)
        return found[:, :-1], found[:, -1]

    def _score(self, texts: list[str | None]) -> list[np.ndarray]:
        words = [words_of(text) for text in texts]
        unseen = list(set(chain.from_iterable(words)) - self._rows.keys())
        if len(self._rows) + len(unseen) > MEMO_WORDS:
            self._rows.clear()
            unseen = list(set(chain.from_iterable(words)))
            self._nats = np.zeros((max(MEMO_WORDS, len(unseen)), len(self._models.languages)))
        for first in range(0, len(unseen), WORDS_AT_ONCE):
            part = unseen[first : first + WORDS_AT_ONCE]
            at = len(self._rows)
            self._nats[at : at + len(part)] = self._models.nats(part)
            self._rows.update(zip(part, range(at, at + len(part))))
        row = self._rows.__getitem__
        nothing = np.append(np.full(len(self._models.languages), np.nan), 1)
        found = []
        for own in words:
            length = sum(map(len, own)) + len(own)
            found.append(np.append(self._nats[list(map(row, own))].sum(0) / length, length) if own else nothing)
        return found


@dataclass(frozen=True)
class LanguageIdentifier:
    """Models, and per language the usual cross-entropy and what a text, and one of one character, may exceed it by."""

    key: str
    models: LanguageModels | None
    limits: tuple[tuple[float, float, float], ...] = ()

    def __hash__(self) -> int:
        return hash(self.key)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, LanguageIdentifier) and self.key == other.key

    def predict(self, text: Column) -> Column:
        """``lang, score, nats, rejected`` of each text; the score is the share of the winner, 0 to 1."""
        identifier = self

        @F.arrow_udf("lang string, score double, nats double, rejected boolean")
        def identify(texts: pa.Array) -> pa.Array:
            columns = identifier._predict(texts.to_pylist())
            return pa.StructArray.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, _RESULT_TYPES)],
                names=["lang", "score", "nats", "rejected"],
            )

        return identify(text)

    def own_nats(self, text: Column, lang: Column) -> Column:
        """``nats, length``: each text's cross-entropy under a given language, null where that can't be told."""
        identifier = self

        @F.arrow_udf("nats double, length double")
        def measure(texts: pa.Array, langs: pa.Array) -> pa.Array:
            nats, lengths = _scorer(identifier).nats_per_character(texts.to_pylist())
            column = {lang: i for i, lang in enumerate(identifier.models.languages)}
            places = [column.get(lang, -1) for lang in langs.to_pylist()]
            own = [float(n[i]) if i >= 0 and n[i] == n[i] else None for n, i in zip(nats, places)]
            kinds = [pa.array(own, pa.float64()), pa.array(lengths, pa.float64())]
            return pa.StructArray.from_arrays(kinds, names=["nats", "length"])

        return measure(text, lang)

    def _predict(self, texts: list[str | None]) -> tuple[list, list, list, list]:
        if self.models is None:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [None] * len(texts), [True] * len(texts)
        nats, lengths = _scorer(self).nats_per_character(texts)
        known = ~np.isnan(nats[:, 0])
        best = np.argmin(np.where(known[:, None], nats, 0.0), axis=1)
        least = nats[np.arange(len(nats)), best]
        share = 1.0 / np.exp(10.0 * np.minimum(least[:, None] - nats, 0.0)).sum(1)
        usual, wide, short = np.array(self.limits or [(np.inf, 0, 0)] * len(self.models.languages))[best].T
        limits = usual + np.maximum(wide, short / np.sqrt(lengths))
        return (
            [self.models.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)],
            np.where(known, share, 0.0).tolist(),
            [float(x) if ok else None for x, ok in zip(least, known)],
            (~known | (least > limits)).tolist(),
        )


_RESULT_TYPES = (pa.string(), pa.float64(), pa.float64(), pa.bool_())


def _scorer(identifier: LanguageIdentifier) -> TextScorer:
    """The worker's scorer for an identifier."""
    return worker_state(identifier, lambda: TextScorer(identifier.models))


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """``per_language`` ids of each language, chosen by hash: a hashed share first, so no language's rows meet."""
    counts = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    # One row per label, so no text of a common language has to travel to meet its count.
    likely = labelled.join(F.broadcast(counts), "lang").where(chance < F.lit(2.0 * per_language) / F.col("rows"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id", F.lit("sample")), "id"))
    return likely.withColumn("rank", rank).where(F.col("rank") <= per_language).select("id", "lang", "rank")


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    train_texts: int = TRAIN_TEXTS,
    calibration_texts: int = CALIBRATION_TEXTS,
) -> LanguageIdentifier:
    """Learn from at most ``train_texts`` + ``calibration_texts`` whole labelled texts per language."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = stage(_sample(labelled.select("id", "lang"), train_texts + calibration_texts), "language-sample")
    # Every fifth text or so calibrates, so small samples still have both kinds.
    calibrates = (F.col("rank") % (1 + train_texts // max(1, calibration_texts)) == 1) & (F.col("rank") > 1)
    sample = stage(labelled.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text", calibrates.alias("held")), "sample-texts")

    kind = sample.schema["lang"].dataType.simpleString()
    words = sample.where("not held").select("lang", "text").mapInArrow(_count_words, f"lang {kind}, word string, times bigint")
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    # The words of a bounded number of texts; the models made of them go to every worker.
    for lang, word, times in words.groupBy("lang", "word").agg(F.sum("times")).toLocalIterator():
        counts[lang][word] = times
    if not counts:
        return LanguageIdentifier("none", None)
    models = train(counts)
    digest = hash((models.languages, *(k.tobytes() for k in models.gram_keys)))
    unlimited = LanguageIdentifier(f"{digest:x}", models)
    held = stage(sample.where("held").select("lang", unlimited.own_nats(F.col("text"), F.col("lang")).alias("m")), "calibration")
    usual = held.where("m.nats is not null").groupBy("lang").agg(F.avg("m.nats").alias("usual"), F.stddev_pop("m.nats").alias("wide"))
    short = F.sqrt(F.avg(F.pow(F.col("m.nats") - F.col("usual"), 2) * F.col("m.length"))).alias("short")
    found = {
        r.lang: (r.usual, REJECT_DEVIATIONS * r.wide, REJECT_SHORT * r.short)
        for r in held.join(usual, "lang").groupBy("lang", "usual", "wide").agg(short).collect()
    }
    # A language without calibration texts rejects what random characters would not cost less.
    limits = tuple(found.get(lang, (-float(np.log(models.base)), 0.0, 0.0)) for lang in models.languages)
    return LanguageIdentifier(f"{hash((digest, limits)):x}", models, limits)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts.update((lang, word) for word in words_of(text))
        langs, words = zip(*counts) if counts else ((), ())
        columns = [pa.array(langs, batch.schema.field("lang").type), pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "times"])
