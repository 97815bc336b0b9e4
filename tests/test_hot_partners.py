"""A partner that many links name: found first, and its links spread over all tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from masteraudit.operators.partners import hot_partners, partner_enrichment


@pytest.fixture
def plain_plans(spark):
    """Shuffled joins with a fixed number of partitions, so that tasks can be told apart."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_links_of_a_hot_partner_spread_and_keep_their_master_row(spark, plain_plans):
    # Partner P pays for a third of all customers, partner U is as common but unknown; the others pay for one each.
    payer = {0: "P", 1: "U"}
    rows = [("3801", "PY", f"c{i}", payer.get(i % 3, f"p{i}")) for i in range(6000)]
    links = spark.createDataFrame(rows, "folder string, role string, customer string, partner string")
    scopes = spark.createDataFrame([("a", "3801"), ("b", "3801")], "job string, folder string")
    known = [(job, p, f"{p} of {job}", None, "1", "2") for job in "ab" for p in ("P", *(f"p{i}" for i in range(2, 3000, 3)))]
    master = spark.createDataFrame(known, "job string, customer string, name string, tax_id string, block1 string, block2 string")

    hot = hot_partners(links.join(scopes, "folder"))
    assert sorted(map(tuple, hot.collect())) == [("a", "P"), ("a", "U"), ("b", "P"), ("b", "U")]
    plain = partner_enrichment(links, scopes, master)
    split = partner_enrichment(links, scopes, master, split_hot=True)
    assert split.columns == plain.columns
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))

    def largest_task(df):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert largest_task(plain) >= 2000
    assert largest_task(split) < 2 * 12000 / 8
