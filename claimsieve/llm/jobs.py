"""Runnable jobs over a folder of corpus tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import (
    bpe,
    chat,
    hard_negatives,
    html_wrappers,
    language_id,
    mixing,
    neighbours,
    ngram_join,
    secret_scan,
    simhash,
    token_counts,
    top_scores,
    vectors,
    whitening,
)
from claimsieve.llm.tables import text_batches
from claimsieve.session import new_work_dir
from claimsieve.sources.tables import read_table

#: A text of more tokens does not fit the training context.
CONTEXT_TOKENS = 1024


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    text_batches(spark)
    return read_table(spark, root, name)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document in the five-word similarity join."""
    found = ngram_join.similar_texts(_texts(spark, root))
    return found.withColumnRenamed("id", "doc_id")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and its component of near copies."""
    found = simhash.near_copies(_texts(spark, root))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(_tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = _texts(spark, root).select(
        "doc_id", bpe.encode_text(F.col("text"), vocabulary).alias("ids")
    )
    decoded = encoded.withColumn("decoded", bpe.decode_ids(F.col("ids"), vocabulary))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the training context."""
    tokenizer = token_counts.read_tokenizer(_tokenizer_file("byte_bpe_50k.json"))
    counted = _texts(spark, root).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by id, is never learned from."""
    docs = _texts(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    identifier = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identifier.predict(F.col("text")).alias("p"))
    return found.select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), "p.rejected"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's target."""
    counted = mixing.copy_counts(_texts(spark, root))
    return counted.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, scanned with a ledger that starts empty."""
    found = secret_scan.scan(_texts(spark, root), new_work_dir(spark, "secret-ledger"))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    listed = F.concat_ws(
        ",",
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
    )
    return (
        found.withColumn("listed", listed)
        .select(
            F.col("id").alias("doc_id"),
            *map(number, ("assign", "access", "hex")),
            F.sha2("listed", 256).alias("base_sha256"),
            F.col("listed").alias("spans"),
        )
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Nearest embeddings of every twentieth one."""
    rows = read_table(spark, root, "embeddings")
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 20 == 0))


def embedding_top_scores(spark: SparkSession, root: str) -> DataFrame:
    """Highest integer scores of every fiftieth embedding, in 256ths of a component."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = vectors.complete(F.col("embedding"))
    rows = read_table(spark, root, "embeddings").where(finite).select("vec_id", scaled.alias("embedding"))
    return top_scores.highest(rows, rows.where(F.col("vec_id") % 50 == 0), 5)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight leading components, from entries in 1024ths that are counted from -100,000."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    finite = vectors.complete(F.col("embedding"))
    rows = read_table(spark, root, "embeddings").where(finite).select("vec_id", scaled.alias("embedding"))
    return whitening.whiten(rows)


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, scored in 256ths of a component.

    Every seventh row counts under the next of the ten labels, as if it had been labelled wrongly.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").where(vectors.complete(F.col("embedding")))
    rows = rows.select("vec_id", scaled.alias("embedding"), label.alias("label"))
    return hard_negatives.mine(rows, rows.where(F.col("vec_id") % 100 == 0))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = html_wrappers.extract_text(_texts(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as seen by each of its participants, with loss masks."""
    return chat.perspectives(read_table(spark, root, "conversations")).withColumnRenamed("conversation", "conv_id")
