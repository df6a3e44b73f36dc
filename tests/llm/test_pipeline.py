"""The corpus pipeline over small odd tables. The texts and the password are made up for the test."""

import random

import corpus_pipeline
from tests.llm.test_language_id import text

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def run(spark, rows, folder, **more):
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS).selectExpr("*", *[f"{v} as `{k}`" for k, v in more.items()])
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def documents(count):
    rng = random.Random(5)
    return [(i, text(rng, "aa"), "aa", "web") for i in range(count)]


def test_repeated_rows_clashing_names_and_secrets(spark, scratch_dir):
    rows = documents(60)
    rows[7] = (7, rows[7][1] + " password = hunter2hunter2", "aa", "web")
    odd = [rows[3], rows[3], (4, rows[5][1], "aa", "web"), (900, None, None, None), (901, "", "aa", None), (902, "12 34", "aa", "web")]
    found = run(spark, rows + odd, scratch_dir, _id="1", _copies="2", __host="'x'", spans="3")
    # Every document stays once; document 5, or its copy under the id 4.
    kept = sorted(r.doc_id for r in found)
    assert kept in ([*range(60)], [*range(5), 4, *range(6, 60)])
    assert all(r.exact and r.n_tokens == len(r.token_ids) for r in found)


def test_no_documents(spark, scratch_dir):
    assert run(spark, [], scratch_dir) == []


def test_secrets_are_masked(spark):
    docs = spark.createDataFrame([(1, "the password = hunter2hunter2 ends", "aa", "web", 34), (2, "clean", "aa", "web", 5)], DOCS)
    found = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert "hunter2" not in found[1].text and found[1].text.startswith("the ") and found[1].text.endswith(" ends")
    assert found[1].n_chars == len(found[1].text) and found[2].text == "clean"
