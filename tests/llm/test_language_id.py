import random

import numpy as np
from pyspark.sql import functions as F

from claimsieve.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ra"], "bb": ["sch", "ung", "ein", "ver", "ich"], "cc": ["ção", "que", "ão", "lhe", "os"]}


def text(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(40)).capitalize()


def test_held_out_texts_get_their_language_and_noise_is_rejected(spark):
    rng = random.Random(1)
    langs = list(SYLLABLES)
    rows = [(i, text(rng, langs[i % 3]), langs[i % 3]) for i in range(300)]
    rows += [(900, "never learned", None), (901, None, "aa")]
    identifier = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(i, text(rng, langs[i % 3])) for i in range(90)]
    odd = [(100, None), (101, ""), (102, "123 !?"), (103, "xqzw wvvx qqzzk xwqv jjxq " * 9), (104, "ka" * 60_000), (105, "½ ²")]
    df = spark.createDataFrame(fresh + odd + fresh[:1], "doc_id long, text string")
    got = {r.doc_id: r.p for r in df.select("doc_id", identifier.predict(F.col("text")).alias("p")).collect()}
    assert all(got[i].lang == langs[i % 3] and not got[i].rejected for i, _ in fresh)
    assert all(0.0 <= p.score <= 1.0 for p in got.values())
    assert [got[i].lang for i in (100, 101, 102, 105)] == ["und"] * 4
    assert all(got[i].rejected for i in (100, 101, 102, 103))
    assert got[104].lang == "aa"


def test_a_language_never_learned_is_rejected(spark):
    """Made-up words of the same letters as a learned language, and learned texts that are all very long."""
    rng = random.Random(2)
    rows = [(i, " ".join(text(rng, "aa") for _ in range(60 if i < 5 else 1)), "aa") for i in range(200)]
    rows += [(1_000 + i, " ".join(text(rng, "bb") for _ in range(400)), "bb") for i in range(8)]
    identifier = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert identifier.models.languages == ("aa", "bb")
    other = ["".join({"a": "k", "k": "a", "o": "t", "t": "o", "i": "l", "l": "i"}.get(c, c) for c in text(rng, "aa").lower()) for _ in range(50)]
    own = [text(rng, "aa") for _ in range(50)] + ["kalo", "Mi"]
    df = spark.createDataFrame([(t, t in own) for t in other + own], "text string, own boolean")
    got = df.select("own", identifier.predict(F.col("text")).alias("p")).collect()
    assert not any(r.p.rejected for r in got if r.own)
    assert sum(r.p.rejected for r in got if not r.own) >= 45


def test_without_labels_everything_is_unknown(spark):
    df = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert df.select(language_id.fit(df).predict(F.col("text")).alias("p")).first().p.lang == "und"


def test_next_characters_of_a_context_sum_to_one():
    words = {"aa": {"abba": 3, "baba": 2, "ab": 1}, "bb": {"cab": 2, "b": 4}}
    models = language_id.train(words)
    for start in ("", "a", "ab", "abb", "zz"):
        # The blank closes a word; z stands for every character that was never seen.
        total = sum(chance_of(models, start, c) for c in "abcz ")
        assert np.allclose(total, 1.0, atol=1e-9)


def chance_of(models, start, char):
    padded = start + char
    chance = np.full(2, models.base)
    codes = np.array([ord(c) for c in padded], np.uint64)
    place = np.arange(len(codes))
    shorter = None
    for n in range(1, language_id.ORDER + 1):
        contexts = language_id._contexts(shorter, place, n)
        shorter = language_id._grams(codes, place, n)
        chance = chance * language_id._look_up(models.context_keys[n - 1], models.context_values[n - 1], contexts[-1:], 1.0)[0]
        chance += language_id._look_up(models.gram_keys[n - 1], models.gram_values[n - 1], shorter[-1:], 0.0)[0]
    return chance
