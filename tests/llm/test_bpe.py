import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from claimsieve.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ALPHABET = list("aabcdeeth isnort  \n\t'st0123,.!-=é日本😀\x1c\x0b\x85ſ") + [" the", "ing", "<|endoftext|>", "    ", "----", "\r\n", "'s"]


@pytest.fixture(scope="module")
def library():
    lines = (line.split() for line in open(PATH, "rb"))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_merging_by_rank_and_decode_to_the_text(library):
    encoder = bpe.encoder(bpe.read_vocabulary(PATH))
    rng = random.Random(5)
    texts = ["".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 4, 40, 400]))) for _ in range(800)]
    texts += ["a" * 20_000, "ab" * 5_000, " " * 3_000 + "x", "=-" * 2_000]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), np.int32)
        assert ids.tolist() == library.encode_ordinary(text)
        raw, lengths = encoder.decode(ids.astype(np.int64))
        assert bytes(raw) == text.encode() and lengths.sum() == len(raw)


def test_columns_take_nulls_empty_texts_and_clashing_names(spark, library):
    vocabulary = bpe.read_vocabulary(PATH)
    rows = [(1, None, "x"), (2, "", "y"), (3, "the token is é", None), (3, "the token is é", None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    out = df.withColumn("ids", bpe.encode_text(F.col("text"), vocabulary))
    got = out.withColumn("raw", bpe.decode_ids(F.col("ids"), vocabulary)).orderBy("doc_id").collect()
    assert [r.ids for r in got] == [[], [], *[library.encode_ordinary("the token is é")] * 2]
    assert [bytes(r.raw).decode() for r in got] == ["", "", "the token is é", "the token is é"]
    assert out.where("doc_id > 9").count() == 0


def test_unknown_ids_are_an_error():
    with pytest.raises(ValueError):
        bpe.encoder(bpe.read_vocabulary(PATH)).decode(np.array([999_999]))
