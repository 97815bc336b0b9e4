"""Graph jobs against brute force, and the report store's rerun, restart and refresh.

Graph links below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from masteraudit.operators import graphs
from masteraudit.session import checkpoint_root

LINK_SCHEMA = "folder string, role string, customer string, partner string"

# A hub ('1') named by many accounts, a chain a->b->c->d, a loop x->y->z->x,
# a self-link and a second folder where the same numbers mean other accounts.
EDGES = (
    [("3801", "BP", str(n), "1") for n in range(10, 30)]
    + [("3801", "BP", "a", "b"), ("3801", "PY", "b", "c"), ("3801", "BP", "c", "d"), ("3801", "BP", "b", "c")]
    + [("3801", "BP", "x", "y"), ("3801", "BP", "y", "z"), ("3801", "BP", "z", "x"), ("3801", "ZY", "s", "s")]
    + [("3802", "BP", "a", "q"), ("3802", "BP", "q", "a")]
)


def _components_brute(edges):
    parent = {}

    def find(u):
        while parent.setdefault(u, u) != u:
            u = parent[u]
        return u

    for u, v in edges:
        parent[find(u)] = find(v)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _reach_brute(edges):
    out = {}
    nodes = {u for u, _ in edges}
    succ = {}
    for u, v in edges:
        succ.setdefault(u, set()).add(v)
    for s in nodes:
        seen, todo = set(), list(succ.get(s, ()))
        while todo:
            n = todo.pop()
            if n not in seen:
                seen.add(n)
                todo.extend(succ.get(n, ()))
        terminals = sorted(n for n in seen if n not in succ and n != s)
        out[s] = (len(seen - {s}), terminals, s in seen)
    return out


def test_account_families(spark):
    checkpoint_root(spark)
    links = spark.createDataFrame(EDGES, LINK_SCHEMA)
    scopes = spark.createDataFrame([("J", "3801", 0), ("J", "3802", 1)], "job string, folder string, pos int")
    got = {r["account"]: (r["component"], r["size"]) for r in graphs.account_family_components(links, scopes).collect()}
    assert got == _components_brute([(c, p) for _, _, c, p in EDGES])


def test_account_families_of_several_jobs(spark, monkeypatch):
    """Jobs that share accounts keep their own families; the search sees no account names."""
    searched, stars = [], graphs._stars
    monkeypatch.setattr(graphs, "_stars", lambda edges, *keys: searched.append(edges.dtypes) or stars(edges, *keys))
    links = spark.createDataFrame(EDGES, LINK_SCHEMA)
    jobs = {"J": ["3801", "3802"], "K": ["3802"], "L": ["3801"]}
    scopes = spark.createDataFrame([(j, f, i) for j, fs in jobs.items() for i, f in enumerate(fs)], "job string, folder string, pos int")
    found = graphs.account_family_components(links, scopes).collect()
    for job, folders in jobs.items():
        got = {r["account"]: (r["component"], r["size"]) for r in found if r["job"] == job}
        assert got == _components_brute([(c, p) for f, _, c, p in EDGES if f in folders])
    assert searched == [[("u", "bigint"), ("v", "bigint")]]


def test_chain_resolution(spark):
    checkpoint_root(spark)
    links = spark.createDataFrame(EDGES, LINK_SCHEMA)
    got = {
        (r["folder"], r["customer"]): (r["n_reachable"], list(r["terminals"]), r["in_cycle"])
        for r in graphs.partner_chain_resolution(links).collect()
    }
    for folder in ("3801", "3802"):
        edges = {(c, p) for f, role, c, p in EDGES if f == folder and role == "BP" and c != p}
        want = _reach_brute(edges)
        assert {k[1]: v for k, v in got.items() if k[0] == folder} == want


def _root(spark):
    return f"{checkpoint_root(spark).rstrip('/')}/store-test-{uuid.uuid4().hex[:8]}"
