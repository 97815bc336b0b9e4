"""Laws the diagnostic and report jobs must obey on the real small tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from masteraudit import jobs
from masteraudit.rules import AuditRules


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_funnel_is_monotone_and_consistent(spark, folder):
    funnel = jobs.stage_funnel(spark, folder).collect()
    checked = Counter((r["job"], r["folder"]) for r in jobs.verdict_assignment(spark, folder).collect())
    for r in funnel:
        assert r["n_customers"] >= r["n_after_exceptions"]
        assert r["n_joined"] >= r["n_after_exceptions"]
        assert r["n_joined"] >= r["n_after_filters"] >= r["n_mismatches"]
        assert r["n_after_filters"] == checked.get((r["job"], r["folder"]), 0)


def test_role_chain_rows_match_coverage(spark, folder):
    chain = Counter((r["job"], r["folder"]) for r in jobs.role_chain_join(spark, folder).collect())
    cov = {(r["job"], r["folder"], r["role"]): r for r in jobs.link_coverage(spark, folder).collect()}
    for (job, f), n in chain.items():
        assert cov[(job, f, "ZY")]["n_rows"] == n
        for role in ("BP", "PY", "ZY"):
            c = cov[(job, f, role)]
            assert c["n_matched"] + c["n_unmatched"] == c["n_rows"]


def test_flag_and_pivot_sums(spark, folder):
    checked = Counter((r["job"], r["folder"]) for r in jobs.verdict_assignment(spark, folder).collect())
    dist = jobs.flag_distribution(spark, folder).groupBy("job", "folder", "flag").agg(F.sum("n_rows").alias("n")).collect()
    for r in dist:
        assert r["n"] == checked[(r["job"], r["folder"])]
    report = Counter((r["job"], r["folder"]) for r in jobs.partner_mismatch_report(spark, folder).collect())
    for r in jobs.verdict_pivot(spark, folder).collect():
        assert sum(r[f"n_v{i}"] for i in range(1, 7)) == report.get((r["job"], r["folder"]), 0)


def test_exclusion_breakdown_sums_to_customers(spark, folder):
    customers = Counter(r["folder"] for r in jobs.customer_survivorship(spark, folder).collect())
    totals = Counter()
    for r in jobs.exclusion_reason_breakdown(spark, folder).collect():
        totals[(r["job"], r["folder"])] += r["n_customers"]
    for (job, f), n in totals.items():
        assert n == customers[f]


def test_suggestion_fanout_sums_to_report(spark, folder):
    pairs = sum(r["pairs"] for r in jobs.suggestion_fanout_by_tax(spark, folder).collect())
    assert pairs == jobs.bill_to_suggestion_report(spark, folder).count()
    nonblank = jobs.suggestions_nonblank_tax(spark, folder).count()
    blank = sum(r["pairs"] for r in jobs.suggestion_fanout_by_tax(spark, folder).collect() if r["tax_key"] == "")
    assert nonblank + blank == pairs


def test_report_order_is_a_ranking(spark, folder):
    ordered = jobs.mismatch_report_order(spark, folder).collect()
    groups = {}
    for r in ordered:
        groups.setdefault((r["job"], r["folder"]), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r["seq"])
        assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r["comment_md_analyst"], r["customer"], r["bp"], r["py"], r["zy"]) for r in rows]
        assert keys == sorted(keys)


def test_review_sample_sizes_and_determinism(spark, folder):
    report = Counter((r["job"], r["folder"], r["comment_md_analyst"]) for r in jobs.partner_mismatch_report(spark, folder).collect())
    sample = jobs.review_sample(spark, folder, n=3, seed=7).collect()
    drawn = Counter((r["job"], r["folder"], r["comment_md_analyst"]) for r in sample)
    assert drawn == Counter({k: min(3, v) for k, v in report.items()})
    again = jobs.review_sample(spark, folder, n=3, seed=7).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))


def test_custom_rules_default_and_monotone(spark, folder):
    base = Counter(map(tuple, jobs.partner_mismatch_report(spark, folder).select(*jobs.REPORT_KEY).collect()))
    same = Counter(map(tuple, jobs.custom_rules_audit(spark, folder).collect()))
    assert same == base
    default = AuditRules()
    stricter = AuditRules(
        name_blacklist=default.name_blacklist + ("ооо",),
        excluded_groups=default.excluded_groups + ("B",),
        blocked_codes=default.blocked_codes + ("01",),
        placeholder_tax=default.placeholder_tax + ("0",),
    )
    fewer = Counter(map(tuple, jobs.custom_rules_audit(spark, folder, stricter).collect()))
    assert not (fewer - base)


def test_sketches_are_accurate(spark, folder):
    est = {r["folder"]: r for r in jobs.approx_distinct_customers(spark, folder).collect()}
    exact_c = Counter(r["folder"] for r in jobs.customer_survivorship(spark, folder).collect())
    links = jobs.link_ingest(spark, folder).collect()
    exact_p = {}
    for r in links:
        exact_p.setdefault(r["folder"], set()).add(r["partner"])
    for f, r in est.items():
        assert r["est_customers"] == exact_c.get(f, 0)
        assert r["est_partners"] == len(exact_p.get(f, ()))
    totals = Counter((r["folder"], r["role"]) for r in links)
    counts = Counter((r["folder"], r["role"], r["partner"]) for r in links)
    heavy = {(r["folder"], r["role"], r["partner"]): r["est_share"] for r in jobs.approx_heavy_partners(spark, folder).collect()}
    for (f, role, p), n in counts.items():
        share = n / totals[(f, role)]
        if share >= 0.01:
            assert abs(heavy[(f, role, p)] - share) <= 0.002
        if share < 0.005:
            assert (f, role, p) not in heavy


def test_issue_collapse_by_brute_force(spark, folder):
    rows = jobs.partner_mismatch_report(spark, folder).collect()
    groups = {}
    for r in rows:
        key = (r["job"], r["folder"], r["tax_id"], r["bp"], r["comment_md_analyst"])
        groups.setdefault(key, []).append((r["so"], r["customer"], r["py"], r["zy"]))
    want = {k: (*min(v), len(v)) for k, v in groups.items()}
    got = {
        (r["job"], r["folder"], r["tax_id"], r["bp"], r["comment_md_analyst"]): (r["so"], r["customer"], r["py"], r["zy"], r["n_rows"])
        for r in jobs.issue_collapse(spark, folder).collect()
    }
    assert got == want


def test_payer_load_by_brute_force(spark, folder):
    links = [r for r in jobs.link_ingest(spark, folder).collect() if r["role"] == "BP"]
    served, billed = {}, {}
    for r in links:
        served.setdefault((r["folder"], r["partner"]), set()).add(r["customer"])
        billed.setdefault(r["folder"], set()).add(r["customer"])
    got = {(r["folder"], r["partner"]): (r["n_customers"], r["share"], r["rank"]) for r in jobs.payer_load(spark, folder).collect()}
    for (f, p), custs in served.items():
        n = len(custs)
        rank = 1 + sum(1 for (f2, _), c in served.items() if f2 == f and len(c) > n)
        assert got[(f, p)][0] == n and got[(f, p)][2] == rank
        assert abs(got[(f, p)][1] - n / len(billed[f])) < 1e-12
    assert len(got) == len(served)


def test_link_reports_by_brute_force(spark, folder):
    links = jobs.link_ingest(spark, folder).collect()
    partners = {}
    for r in links:
        partners.setdefault((r["folder"], r["role"], r["customer"]), set()).add(r["partner"])
    want_multi = {k: sorted(v) for k, v in partners.items() if len(v) >= 2}
    got_multi = {(r["folder"], r["role"], r["customer"]): list(r["partners"]) for r in jobs.multi_link_customers(spark, folder).collect()}
    assert got_multi == want_multi

    known = {r["customer"] for r in jobs.customer_survivorship(spark, folder).collect()}
    dangling = {}
    for r in links:
        if r["partner"] not in known:
            d = dangling.setdefault(r["partner"], {"n": 0, "cust": set(), "roles": set(), "folders": set()})
            d["n"] += 1
            d["cust"].add((r["folder"], r["customer"]))
            d["roles"].add(r["role"])
            d["folders"].add(r["folder"])
    want = {p: (d["n"], len(d["cust"]), sorted(d["roles"]), sorted(d["folders"])) for p, d in dangling.items()}
    got = {
        r["partner"]: (r["n_links"], r["n_customers"], list(r["roles"]), list(r["folders"]))
        for r in jobs.dangling_partner_report(spark, folder).collect()
    }
    assert got == want


def test_orphans_by_brute_force(spark, folder):
    report = jobs.partner_mismatch_report(spark, folder).collect()
    links = jobs.link_ingest(spark, folder).collect()
    orphans, n_rows = set(), {}
    for r in report:
        if r["bp"] == r["py"] == r["zy"] == "":
            orphans.add((r["job"], r["folder"], r["customer"]))
            n_rows[(r["job"], r["folder"])] = n_rows.get((r["job"], r["folder"]), 0) + 1
    want = {}
    for job, f, c in orphans:
        for role in ("BP", "PY", "ZY"):
            mine = [r for r in links if r["folder"] == f and r["role"] == role]
            want[(job, f, c, role)] = (
                bool(mine),
                sum(r["customer"] == c for r in mine),
                sum(r["partner"] == c for r in mine),
                n_rows[(job, f)],
            )
    got = {
        (r["job"], r["folder"], r["customer"], r["role"]): (r["has_file"], r["as_customer"], r["as_partner"], r["n_orphan_rows"])
        for r in jobs.orphan_diagnosis(spark, folder).collect()
    }
    assert got == want


def test_stale_links_by_brute_force(spark, folder):
    import pandas as pd

    from tests.plain_audit import failed_folders, py_key, role_files

    files = pd.read_parquet(f"{folder}/export_files.parquet")
    rows = pd.read_parquet(f"{folder}/partner_links.parquet").astype(object)
    rows = rows.where(rows.notna(), None)
    failed = failed_folders(files)
    rf = role_files(files)
    rf = rf[rf.role.isin(["BP", "PY", "ZY"])].sort_values(["folder", "role", "modified_at", "path"], ascending=[True, True, False, True])
    current = {(f, r): g.iloc[0]["file_id"] for (f, r), g in rf.groupby(["folder", "role"])}
    seen = {}
    for r in rows.itertuples():
        if r.folder in failed:
            continue
        c, p = py_key(r.customer), py_key(r.partner)
        if not c or not p:
            continue
        seen.setdefault((r.folder, r.role, c, p), set()).add(r.file_id)
    want = {k: len(v) for k, v in seen.items() if current.get((k[0], k[1])) not in v}
    got = {(r["folder"], r["role"], r["customer"], r["partner"]): r["n_files"] for r in jobs.stale_link_report(spark, folder).collect()}
    assert got == want


def test_cross_folder_conflicts_by_brute_force(spark, folder):
    cust = {(r["folder"], r["customer"]): r for r in jobs.customer_survivorship(spark, folder).collect()}
    scopes = spark.read.parquet(f"{folder}/audit_scopes.parquet").dropDuplicates(["job", "folder"]).collect()
    want = {}
    for job in {s["job"] for s in scopes}:
        members = sorted((s["pos"], s["folder"]) for s in scopes if s["job"] == job)
        first = {}
        for _, f in members:
            for (cf, c), rec in cust.items():
                if cf == f:
                    first.setdefault(c, rec)
        for _, f in members:
            for (cf, c), rec in cust.items():
                if cf != f or first[c]["folder"] == f:
                    continue
                fields = [x for x in ("name", "tax_id", "block1", "block2") if rec[x] != first[c][x]]
                if fields:
                    want[(job, c, f)] = (first[c]["folder"], fields)
    got = {
        (r["job"], r["customer"], r["other_folder"]): (r["winner_folder"], list(r["fields"]))
        for r in jobs.cross_folder_customer_conflicts(spark, folder).collect()
    }
    assert got == want


def test_duplicate_rows_by_brute_force(spark, folder):
    base = jobs.base_ingest(spark, folder).collect()
    surv = {(r["folder"], r["customer"]): r for r in jobs.customer_survivorship(spark, folder).collect()}
    groups = {}
    for r in base:
        groups.setdefault((r["folder"], r["customer"]), []).append(r)
    want = {}
    for k, rows in groups.items():
        if len(rows) < 2:
            continue
        first = min(rows, key=lambda r: r["row_no"])
        taxes = {r["tax_id"].strip() for r in rows if r["tax_id"].strip()}
        names = {r["name"].strip() for r in rows if r["name"].strip()}
        want[k] = (len(rows), first["row_no"], surv[k]["name"] != first["name"].strip(), len(taxes), len(names))
    got = {
        (r["folder"], r["customer"]): (r["n_rows"], r["first_row_no"], r["name_from_later_row"], r["n_tax_ids"], r["n_names"])
        for r in jobs.duplicate_base_rows_report(spark, folder).collect()
    }
    assert got == want


def test_snapshot_delta_by_brute_force(spark, folder):
    import pandas as pd

    from tests.plain_audit import blank_nulls, code, failed_folders, py_id, py_key, role_files, survivorship

    files = pd.read_parquet(f"{folder}/export_files.parquet")
    base = pd.read_parquet(f"{folder}/base_rows.parquet").astype(object)
    base = base.where(base.notna(), None)
    failed = failed_folders(files)
    rf = role_files(files)
    rf = rf[rf.role == "Base"].sort_values(["folder", "modified_at", "path"], ascending=[True, False, True])

    def reduce(fid):
        part = base[base.file_id == fid]
        swap = sum(code(v) == "M" for v in part.block2) > sum(code(v) == "M" for v in part.block1)
        rows = [
            {
                "folder": r.folder, "row_no": r.row_no, "so": py_id(r.so), "customer": py_key(r.customer),
                **{c: blank_nulls(getattr(r, c)) for c in ("name", "tax_id", "cgrp", "grp4", "search_term2", "sdst", "a7")},
                "block1": blank_nulls(r.block2 if swap else r.block1), "block2": blank_nulls(r.block1 if swap else r.block2),
            }
            for r in part.itertuples()
        ]
        if not rows:
            return {}
        return {r["customer"]: r for r in survivorship(pd.DataFrame(rows)).to_dict("records")}

    want = {}
    for f, g in rf.groupby("folder"):
        if len(g) < 2 or f in failed:
            continue
        new, old = reduce(g.iloc[0]["file_id"]), reduce(g.iloc[1]["file_id"])
        for c in set(new) | set(old):
            if c not in old:
                want[(f, c)] = ("added", [])
            elif c not in new:
                want[(f, c)] = ("removed", [])
            else:
                diff = [x for x in ("name", "tax_id", "cgrp", "block1", "block2") if new[c][x] != old[c][x]]
                if diff:
                    want[(f, c)] = ("changed", diff)
    got = {(r["folder"], r["customer"]): (r["change"], list(r["fields"])) for r in jobs.base_snapshot_delta(spark, folder).collect()}
    assert got == want


def test_exception_reports_by_brute_force(spark, folder):
    import pandas as pd

    from tests.plain_audit import exceptions, py_id, py_key

    files = pd.read_parquet(f"{folder}/export_files.parquet")
    exc = pd.read_parquet(f"{folder}/exception_rows.parquet").astype(object)
    exc = exc.where(exc.notna(), None)
    winners = exceptions(files, exc)
    listed = {}
    for r in exc.itertuples():
        k = (py_id(r.so), py_key(r.customer))
        if k[0] and k[1]:
            listed.setdefault(k, []).append((r.file_id, r.comment_om if r.comment_om is not None else ""))
    want = {
        k: (len(v), len({f for f, _ in v}), len({c for _, c in v}), winners[k]) for k, v in listed.items() if len(v) >= 2
    }
    got = {
        (r["so"], r["customer"]): (r["n_listings"], r["n_files"], r["n_comments"], r["winning_comment"])
        for r in jobs.exception_conflicts(spark, folder).collect()
    }
    assert got == want


def test_stale_exceptions_by_brute_force(spark, folder):
    live = {
        (r["so"] if r["so"] else r["folder"], r["customer"])
        for r in jobs.customer_survivorship(spark, folder).collect()
    }
    stale_candidates = {(r["so"], r["customer"]): r["comment_om"] for r in jobs.exception_consolidation(spark, folder).collect()}
    got = {(r["so"], r["customer"]): r["comment_om"] for r in jobs.stale_exception_report(spark, folder).collect()}
    # Folders whose exports failed still count as customer masters here.
    assert set(got) <= {k for k in stale_candidates if k not in live}
    assert all(got[k] == stale_candidates[k] for k in got)
