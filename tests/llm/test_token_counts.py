import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsieve.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ALPHABET = list("aabcdeeth isnort  \n\t'st0123,.!-=é日本😀\x1c\x0b\x85 ") + [" the", "ing", "<|endoftext|>", "   ", "\r\n"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_small_chunks_splice_to_the_whole_text(library):
    counter = token_counts.TokenCounter(token_counts.read_tokenizer(PATH), chunk_chars=40, overlap_chars=6)
    rng = random.Random(7)
    for i in range(800):
        text = "".join(rng.choices(ALPHABET, k=rng.choice([1, 30, 300])))
        if i % 20 == 0:  # no stable place at all
            text = "".join(text.split())
        expected = len(library.encode(text, add_special_tokens=False))
        assert counter.count([text]) == [expected]
        assert counter.count_huge(text) == expected


def test_column_takes_nulls_empty_and_very_long_texts(spark, library):
    long = "word and another, " * 20_000
    rows = [(1, None), (2, ""), (3, "a b"), (4, long), (5, "ab" * 50_000)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    tokenizer = token_counts.read_tokenizer(PATH)
    got = {r.doc_id: r.n for r in df.select("doc_id", token_counts.count_tokens(F.col("text"), tokenizer).alias("n")).collect()}
    assert got == {i: len(library.encode(text or "", add_special_tokens=False)) for i, text in rows}
