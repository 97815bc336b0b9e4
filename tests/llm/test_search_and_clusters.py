"""Ranked search and clustering against plain versions, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from masteraudit.llm import clustering, ranked_search

DOCS = "doc_id long, text string, term string, score string, item_id string"
ITEMS = "item_id long, text string, rank string, term string, doc_id string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    known = [(i, c) for i, text in docs if i is not None and (c := terms_of(text))]
    count, size = len(known), sum(c.total() for _, c in known)
    holding = Counter(t for _, c in known for t in c)
    ranked = []
    for item, text in items:
        scores = []
        for i, c in known:
            m = 75 + 25 * c.total() * count // size
            score = sum(
                times * floor(1000 * log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in terms_of(text).items()
                if t in c
            )
            scores += [(-score, i)] if score > 0 else []
        ranked += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return ranked


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = np.random.default_rng(8)
    words = [f"w{n}" for n in (rng.zipf(1.3, 40_000) % 900)]
    docs, at = [], 0
    for i in range(900):
        size = int(rng.integers(1, 60))
        docs.append((i * 7 % 900, " ".join(words[at : at + size]).replace("w1 ", "W1, ")))
        at += size
    odd = [(2000, None), (2001, ""), (2002, " ,;\x7f"), (2003, "w5 " * 30_000), (2004, "Ünï Ünï ünï"), (2005, "w7\x00w7"), (None, "w7")]
    return [*docs, *odd, *[(3000 + i, docs[5][1]) for i in range(40)]]


def test_search_equals_scoring_every_document(spark, texts, monkeypatch):
    # Small shards, so that their results have to be merged, and small steps, so that lists stop being searched.
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 300)
    monkeypatch.setattr(ranked_search, "FIRST_LOOK", 16)
    items = [(i, " ".join(t for _, t in texts[i : i + 3])) for i in range(0, 60, 3)]
    items += [(100, texts[5][1]), (101, None), (102, ""), (103, "never seen"), (104, "Ünï w5 w5 W7")]
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in texts], DOCS)
    asked = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in items] + [(None, "w1", "", "", "")], ITEMS)
    found = ranked_search.best_documents(docs, asked, k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(texts, items, 20))


def test_search_of_empty_tables_finds_nothing(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.best_documents(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranked_search.best_documents(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.mark.parametrize("values", [[0], [1], [0, 3, 1], list(range(200)), [2**31, 5]])
def test_packed_numbers_come_back(values):
    numbers = np.array(values)
    raw = ranked_search.packed(numbers, int(numbers.max()).bit_length())
    blocks = np.arange(-(-len(numbers) // ranked_search.BLOCK))
    assert ranked_search.unpacked(raw, blocks).ravel()[: len(numbers)].tolist() == values


def plain_clusters(vectors: dict[int, np.ndarray], clusters: int, rounds: int) -> list[tuple]:
    ids = sorted(vectors)
    whole = np.stack([np.floor(vectors[i] * 256) for i in ids]).astype(int)
    order = sorted(range(len(ids)), key=lambda r: hashlib.sha256(f"2:{ids[r]}".encode()).hexdigest())
    centroids = whole[order[:clusters]].copy()
    for last in range(rounds + 1):
        far = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        if last < rounds:
            for c in set(cluster.tolist()):
                centroids[c] = whole[cluster == c].sum(axis=0) // (cluster == c).sum()
    near = far.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(i, c, d, near[cluster == c].sum(), near.sum(), names[c]) for i, c, d in zip(ids, cluster.tolist(), near.tolist())]


@pytest.mark.parametrize("clusters, rounds", [(6, 4), (1, 2), (400, 2)])
def test_clusters_equal_scanning_every_vector(spark, clusters, rounds):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (5, 8))
    vectors = {i: centres[i % 5] + rng.normal(0, 0.3, 8) for i in range(300)}
    vectors |= {300 + i: vectors[7] for i in range(20)}  # ties
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [float("nan")] * 8), (904, [None] * 8), (None, [1.0] * 8), (3, vectors[3].tolist())]
    rows = [(i, v, "clash", 1.5) for i, v in [*((i, v.tolist()) for i, v in vectors.items()), *odd]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, key double")
    found = clustering.clustered(frame, clusters=clusters, rounds=rounds, length=8)
    assert sorted(map(tuple, found.collect())) == plain_clusters(vectors, clusters, rounds)


def test_only_vectors_near_a_border_are_scanned_again(spark, monkeypatch):
    scanned = []
    placed = clustering.placed

    def counting(*args):
        rows = placed(*args)
        scanned.append(rows.count())
        return rows

    monkeypatch.setattr(clustering, "placed", counting)
    rng = np.random.default_rng(6)
    rows = [(i, (np.eye(8)[i % 8] * 9 + rng.normal(0, 0.1, 8)).tolist()) for i in range(800)]
    clustering.clustered(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), clusters=30, rounds=5, length=8)
    assert scanned[0] == 800 and all(n < 800 for n in scanned[2:])


def test_no_vectors_give_no_clusters(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert clustering.clustered(empty).where(F.lit(True)).count() == 0
