"""The corpus pipeline on small documents made up for the test, with odd rows and columns of clashing names."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("_quality", "_row", "_size", "_copy", "_copies", "_null")
SCHEMA = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
STAGE = dict(corpus_pipeline.STAGES)


def row(doc_id, text, source="web"):
    return (doc_id, text, source, len(text or ""), *(f"{c} of {doc_id}" for c in CLASHING))


def unchanged(rows) -> bool:
    return all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in CLASHING)


@pytest.fixture(scope="module")
def good():
    rng = random.Random(7)
    words = ["river", "garden", "winter", "letter", "bridge", "music", "harbour", "market", "teacher", "window", "story", "village"]
    return [" ".join(rng.choices(words, k=60)).capitalize() + "." for _ in range(60)]


@pytest.fixture(scope="module")
def folder(spark, good, tmp_path_factory):
    """``documents`` and ``labels``: prose, shouting that is labelled as bad, one copied text, nulls and repeated rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [row(i, text, None if i % 3 == 0 else f"s{i % 2}") for i, text in enumerate(good)]
    rows += [row(100 + i, "BUY NOW!!! $$$ 777 >>> " * (5 + i)) for i in range(60)]
    rows += [row(200, good[1]), row(201, None), row(202, ""), rows[5], row(None, good[2])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 100)) for i in [*range(60), *range(100, 160)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_rejected_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGE["quality classifier"](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.where("doc_id is not null").collect()
    assert unchanged(rows)
    assert {r.doc_id for r in rows if r.doc_id not in (201, 202)} == {*range(60), 200}


def test_one_document_of_each_group_stays(spark, folder, good):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is null or doc_id < 100 or doc_id >= 200")
    kept = STAGE["SimHash near-dedup"](spark, docs, folder)
    rows = kept.collect()
    assert kept.columns == docs.columns and unchanged([r for r in rows if r.doc_id is not None])
    assert Counter(r.text or "" for r in rows) == Counter([*good, ""])


def test_secrets_go_and_sources_are_mixed(spark, folder, good):
    # Made-up credentials and made-up harmless numbers.
    rows = [row(i, f'{good[i]} set token = "{xxhash.xxh64_hexdigest(str(i))}" now') for i in range(60)]
    rows += [row(100 + i, f"call {10**15 + i * 7919} or some.person{i}@mail.example.com today") for i in range(60)]
    docs = spark.createDataFrame([*rows, row(200, None)], SCHEMA)
    clean = STAGE["secret scans"](spark, docs, folder)
    found = {r.doc_id: r for r in clean.collect()}
    assert clean.schema == docs.schema and unchanged(found.values())
    assert all(found[i].text == f'{good[i]} set token = "[secret]" now' and found[i].n_chars == len(found[i].text) for i in range(60))
    assert all(found[r[0]].text == r[1] for r in rows[60:]) and found[200].text is None

    mixed = STAGE["mixing sources to target weights"](spark, docs, folder)
    taken = mixed.collect()
    assert mixed.columns == docs.columns and unchanged(taken)
    # One source alone gets half as many words again as it has.
    words = sum(len((r[1] or "").split()) for r in rows)
    assert sum(len((r.text or "").split()) for r in taken) == pytest.approx(1.5 * words, rel=0.03)


def test_whole_run_packs_what_the_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} <= {None, *range(60), 200, 201, 202}
    assert len({r.doc_id for r in pieces}) > 50
    by_sequence = Counter()
    for r in pieces:
        by_sequence[r.sequence_id] += r.length
    assert max(by_sequence.values()) <= 2048


def test_an_empty_table_stays_empty(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
