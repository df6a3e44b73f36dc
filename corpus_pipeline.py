"""Prepare a training corpus: from raw documents to token ids of a weighted, clean mix.

Each stage takes ``(spark, docs, root)`` and returns a table that is written
before the next stage reads it, so a lost executor never repeats earlier
stages. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.llm import bpe, language_id, mixing, ngram_join, secret_scan
from claimsieve.llm.tables import stage, text_batches, unused_prefix
from claimsieve.session import new_work_dir
from claimsieve.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that no learned language explains, and those without a letter."""
    text_batches(spark)
    identifier = language_id.fit(docs)
    return docs.where(~identifier.predict(F.col("text"))["rejected"])


def keep_one_per_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each class of equal or similar documents, keep one row: the one with the smallest id. Rows without an id stay.

    Where several texts share an id, each is a document of its own.
    """
    text_batches(spark)
    own = unused_prefix(docs)
    row, text = f"{own}row", f"{own}hash"
    known = docs.where("doc_id is not null").withColumns({row: F.col("doc_id").cast("bigint"), text: F.xxhash64("text")})
    texts = known.groupBy("doc_id").agg(F.min(text).alias("least"), F.max(text).alias("most"))
    shared = texts.where("least <> most").select("doc_id")
    if not shared.isEmpty():
        apart = known.join(shared, "doc_id", "left_semi").withColumn(row, F.xxhash64("doc_id", "text"))
        known = known.join(shared, "doc_id", "left_anti").unionByName(apart)
    found = ngram_join.similar_texts(known, row).where("id = class_id").select("id").distinct()
    kept = known.join(found.hint("shuffle_hash"), known[row] == found["id"], "left_semi")
    copy = F.row_number().over(Window.partitionBy(row).orderBy(F.lit(0)))
    kept = kept.withColumn(f"{own}copy", copy).where(F.col(f"{own}copy") == 1)
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    found = secret_scan.scan(docs, new_work_dir(spark, "secret-ledger")).where("size(spans) > 0").distinct()
    own = unused_prefix(docs)
    found = found.select("id", "blob", "spans").toDF(f"{own}id", f"{own}blob", f"{own}spans")
    same = docs["doc_id"].eqNullSafe(found[f"{own}id"]) & (secret_scan.blob_id(docs["text"]) == found[f"{own}blob"])
    nothing = F.array().cast(found.schema[f"{own}spans"].dataType)
    text = secret_scan.redact(F.col("text"), F.coalesce(f"{own}spans", nothing))
    return (
        docs.join(found.hint("shuffle_hash"), same, "left")
        .withColumn("text", text)
        .withColumn("n_chars", F.when(F.col(f"{own}blob").isNull(), F.col("n_chars")).otherwise(F.length("text")))
        .withColumn("n_chars", F.col("n_chars").cast(docs.schema["n_chars"].dataType))
        .select(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents until each source has its weight in the corpus."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it exactly."""
    text_batches(spark)
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = docs.withColumn("token_ids", bpe.encode_text(F.col("text"), vocabulary))
    decoded = bpe.decode_ids(F.col("token_ids"), vocabulary).cast("string")
    return encoded.withColumn("exact", decoded == F.coalesce("text", F.lit(""))).select(
        "doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "exact"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("similar_texts", keep_one_per_class),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = read_table(spark, root, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name)
    return docs
