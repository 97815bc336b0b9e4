"""Vector operators against brute force, on small random vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from masteraudit.llm import nearest, vector_dedup


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    near = [base[i % 60] + rng.normal(0, 0.03 * (1 + i // 60), 16) for i in range(240)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate([*base, *near])]
    odd = [(900, None, "x"), (901, [], "x"), (902, [0.0] * 16, "x"), (903, [float("nan")] * 16, "x"), (904, [None] * 16, "x")]
    frame = spark.createDataFrame([*rows, *odd, rows[7], (None, rows[3][1], "x")], "vec_id long, embedding array<double>, id string")
    return frame, np.array([r[1] for r in rows])


@pytest.mark.parametrize("block", [1024, 20])
def test_near_duplicates_equal_all_pairs(data, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    frame, vectors = data
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(frame).where("vec_id is not null").collect()}
    missed = sum(links[i].sum() - found[i].n_links for i in range(len(unit)))
    assert 0 <= missed <= 0.01 * links.sum()
    assert all(found[i].component_id == i % 60 for i in range(60))
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903, 904))


def test_equal_vectors_are_linked_and_counted(spark):
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(5, 45)] + [(i, [0.99, 0.1, 0.0]) for i in range(3)] + [(99, [0.0, 0.0, 2.0]), (98, [1.0, 0.0])]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    wanted = [(i, 42, 0) for i in [0, 1, 2, *range(5, 45)]] + [(98, 0, 98), (99, 0, 99)]
    assert sorted(map(tuple, found)) == wanted


def test_a_vector_meets_about_as_many_others_at_any_size():
    def met(vectors, dims=64):
        tables, cuts = vector_dedup.tables_and_cuts(vectors, 0.95)
        rng = np.random.default_rng(1)
        a = rng.standard_normal((4000, dims))
        a /= np.linalg.norm(a, axis=1)[:, None]
        away = rng.standard_normal((4000, dims))
        away -= (away * a).sum(axis=1)[:, None] * a
        near = 0.95 * a + np.sqrt(1 - 0.95**2) * away / np.linalg.norm(away, axis=1)[:, None]
        cells = [vector_dedup.table_cells(x, tables, cuts) for x in (a, near)]
        return vectors * tables * vector_dedup.same_interval(0.0) ** cuts, (cells[0] == cells[1]).any(axis=1).mean()

    strangers, recall = zip(*(met(10**power) for power in (4, 5, 6, 7)))
    assert min(recall) > 0.99
    assert max(strangers) < 5 * min(strangers)


def test_highest_products_equal_brute_force(data):
    frame, vectors = data
    whole = np.vstack([np.floor(vectors * 256), np.zeros(16)])
    ids = np.array([*range(len(vectors)), 902])
    found = nearest.highest_products(frame, F.col("vec_id") % 50 == 0).collect()
    wanted = []
    for query in range(0, len(vectors), 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        wanted += [(query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == sorted(wanted)
