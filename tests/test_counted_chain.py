"""Verdict counts from partner lists kept apart: equal to counting joined rows, and quick where their product is huge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from masteraudit.operators import diagnostics
from masteraudit.plans.audit import Audit
from masteraudit.sources.tables import ExportTables
from tests.conftest import export_file, make_tables


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_counts_equal_those_of_the_joined_rows(spark, data_dir, data):
    audit = Audit(ExportTables.read_parquet(spark, f"{data_dir}/{data}"))
    joined = audit.checked.withColumn("n", F.lit(1))
    for count in (diagnostics.verdict_counts, diagnostics.flag_distribution):
        assert sorted(map(tuple, count(audit.checked_counts).collect())) == sorted(map(tuple, count(joined).collect()))


def test_one_customer_with_thousands_of_partners_in_every_role(spark):
    size = 3000
    files = [export_file(1, "exports/3801/Base.xlsx"), export_file(2, "exports/3801/BP.xlsx")]
    base = [(1, "3801", 2, "3801", "1000001", "Firm", "77", "", "", "", "", "", "", "")]
    partners = {"BP": range(size), "PY": range(1, size + 1), "ZY": range(2, size + 2)}
    links = [(2, "3801", role, "1000001", str(2_000_000 + i)) for role, some in partners.items() for i in some]
    audit = Audit(make_tables(spark, files, base, links, [], [("3801", "3801", 0)]))
    found = diagnostics.verdict_counts(audit.checked_counts).first()
    assert found.n_checked == found.max_fanout == size**3
    # Bill-tos 2 to 2,999 occur in all three roles, and none is a known account.
    assert found.n_v3 == size - 2 and found.n_v2 == size**3 - (size - 2)
