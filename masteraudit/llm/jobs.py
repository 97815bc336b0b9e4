"""One runnable job per corpus operator: ``(spark, folder) -> DataFrame`` over the tables in ``folder``.

Tokenizer definitions come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masteraudit.llm import (
    clustering,
    mixing,
    nearest,
    packing,
    page_text,
    personal_data,
    quality,
    ranked_search,
    secret_scan,
    simhash,
    toxicity,
    vector_dedup,
)
from masteraudit.llm.shared import from_text
from masteraudit.llm.tokenizing import token_counter, tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each source in proportion; one row per piece."""
    definition = tokenizer_file(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, folder, "documents"), definition, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted."""
    return mixing.copies_to_take(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every whole document, and whether they exceed a context of 1024."""
    definition = tokenizer_file(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text"
    )

    def make():
        count = token_counter(definition)
        return lambda text: (count(text),)

    counted = from_text(docs, "text", make, [("n_tokens", T.LongType())])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more; one vector of each group is kept."""
    found = vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), 0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    return nearest.highest_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256.0)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    return page_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, folder, "labels"))
    return quality.scored(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = _table(spark, folder, "documents")
    return toxicity.graded(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents, false findings removed."""
    docs = _table(spark, folder, "documents")
    return secret_scan.secrets(docs, secret_scan.fit(secret_scan.labelled_findings(docs)))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of every benchmark item best."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds, with distances and centroid hashes."""
    return clustering.clustered(_table(spark, folder, "embeddings"), clusters=40, rounds=5)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much the patterns found by kind, a hash of these spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.fit(personal_data.labelled_windows(docs)))
    usual = F.filter("spans", lambda s: s["usual"])

    def count(kind: str) -> Column:
        return F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(joined(usual), 256).alias("base_sha256"), joined("spans").alias("spans")
    )
