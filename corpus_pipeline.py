"""From raw documents to packed training sequences: filter, de-duplicate, redact, mix, pack.

Each stage takes ``(spark, docs, sf_dir)``, works on every row its predecessor
kept and returns the columns of ``documents``; the last one returns packed
pieces.  ``run`` writes each stage's rows once and reads them again.

A null text counts as an empty one and stays null.  Rows with the same id, or
equal in every column, are documents of their own.  Columns that a stage does
not know pass through unchanged, whatever their names, up to packing, which
leaves them out.  An empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masteraudit.llm import mixing, packing, quality, secret_scan, simhash
from masteraudit.llm.shared import free_name, numbered, written
from masteraudit.llm.tokenizing import tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text the quality classifier rejects."""
    model, score = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), free_name(docs, "_quality")
    return quality.scored(docs, model, score).where(F.col(score) >= 0.7).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of every group of near-duplicate texts; all texts without words are one group."""
    row = free_name(docs, "_row")
    rows = numbered(docs, "distinct-texts", row)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), words=3, max_bits=3)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return rows.join(kept.hint("shuffle_hash"), row).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    forest = secret_scan.fit(secret_scan.labelled_findings(docs))
    clean = secret_scan.redacted(docs, forest)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the mixed documents into sequences of 2048 tokens, each source in proportion."""
    return packing.pack(docs, tokenizer_file(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
