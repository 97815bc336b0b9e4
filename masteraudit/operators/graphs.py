"""Link graphs: account families (connected components) and bill-to chains.

Both are iterative DataFrame jobs.  Every round is written as a table under
the session's checkpoint folder and read back, which cuts the lineage and
lets a lost executor recompute only the current round.  Rounds that nothing
reads any more are removed.  Neither caps the
number of rounds; each stops when a round changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from masteraudit.session import new_work_dir, remove_work_dir


def _write_round(df: DataFrame) -> tuple[DataFrame, str, tuple[int, int]]:
    """One round computed and written once: the table, its path, and its row count with a checksum."""
    spark = df.sparkSession
    path = new_work_dir(spark, "graph-round")
    seen = Observation()
    checksum = F.coalesce(F.bit_xor(F.xxhash64(*df.columns)), F.lit(0))
    df.observe(seen, F.count("*").alias("n"), checksum.alias("checksum")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path, (seen.get["n"], seen.get["checksum"])


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy(*keys, "u").agg(F.min("v").alias("_m"))
    # Repeated edges are harmless here: the small-star step that always
    # follows takes minima per node and de-duplicates its own output.
    return (
        both.join(smallest, [*keys, "u"])
        .where(F.col("v") > F.col("u"))
        .select(*keys, F.col("v").alias("u"), F.least("_m", "u").alias("v"))
        .where(F.col("u") != F.col("v"))
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(*keys, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy(*keys, "u").agg(F.min("v").alias("_m"))
    return (
        down.join(smallest, [*keys, "u"])
        .select(*keys, F.col("v").alias("u"), F.col("_m").alias("v"))
        .unionByName(smallest.select(*keys, "u", F.col("_m").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _stars(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``u`` and ``v``, per graph ``keys``: every node but the smallest of its component, and that smallest node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    shrink each component to a star around its smallest node in a
    logarithmic number of rounds, and a hub node is handled by partial
    aggregation instead of one task collecting its neighbours.
    """
    linked = edges.where(F.col("u") != F.col("v"))
    current, at, state = _write_round(linked.select(*keys, F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    while state[0]:
        current, next_at, next_state = _write_round(_small_star(_large_star(current, keys), keys))
        remove_work_dir(edges.sparkSession, at)
        at = next_at
        if next_state == state:
            break
        state = next_state
    return current


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Component label (smallest node) of every node, per graph ``keys``.

    ``edges``: (*keys, u, v), undirected; self-loops only declare nodes.
    """
    given, _, _ = _write_round(edges.select(*keys, "u", "v"))
    nodes = given.select(*keys, F.explode(F.array("u", "v")).alias("node")).distinct()
    label = _stars(given, keys).select(*keys, F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(label, [*keys, "node"], "left").select(
        *keys, "node", F.coalesce("component", "node").alias("component")
    )


def account_family_components(links: DataFrame, scopes: DataFrame) -> DataFrame:
    """Families of accounts connected by any partner link within a job, with their sizes.

    The accounts of every job are numbered first.  The search then compares and
    groups plain numbers, where account names would be sorted in every round.
    """
    pairs = links.join(scopes.select("job", "folder").where(F.col("job").isNotNull()), "folder").select(
        "job", F.least("customer", "partner").alias("u"), F.greatest("customer", "partner").alias("v")
    )
    pairs, _, _ = _write_round(pairs.distinct())
    accounts = pairs.select("job", F.explode(F.array("u", "v")).alias("account")).distinct()
    # Written, so that every reader sees the same numbers.
    accounts, _, _ = _write_round(accounts.withColumn("id", F.monotonically_increasing_id()))
    edges = pairs.where(F.col("u") != F.col("v"))
    for end in ("u", "v"):
        ids = accounts.select("job", F.col("account").alias(end), F.col("id").alias(f"{end}_id"))
        edges = edges.join(ids, ["job", end]).drop(end)
    centre = _stars(edges.select(F.col("u_id").alias("u"), F.col("v_id").alias("v"))).select(F.col("u").alias("id"), F.col("v").alias("centre"))
    found, _, _ = _write_round(accounts.join(centre, "id", "left").select("job", "account", F.coalesce("centre", "id").alias("centre")))
    families = found.groupBy("centre").agg(F.min("account").alias("component"), F.count("*").alias("size"))
    return found.join(families, "centre").select("job", "account", "component", "size")


def partner_chain_resolution(links: DataFrame) -> DataFrame:
    """Bill-to chains followed to any depth, per folder.

    Edges run customer -> partner for every distinct BP link between two
    different accounts.  Reachability is built semi-naively: each round
    extends only the pairs found in the round before, until none is new.
    """
    edges = (
        links.where((F.col("role") == "BP") & (F.col("customer") != F.col("partner")))
        .select("folder", F.col("customer").alias("src"), F.col("partner").alias("dst"))
        .distinct()
    )
    delta, at, _ = _write_round(edges)
    edges, found = delta, [at]
    step = edges.select("folder", F.col("src").alias("dst"), F.col("dst").alias("next"))
    while True:
        # Every round adds a folder of its own, so found pairs are never written again.
        reach = edges.sparkSession.read.schema(edges.schema).parquet(*found)
        extended = (
            delta.join(step, ["folder", "dst"])
            .select("folder", "src", F.col("next").alias("dst"))
            .distinct()
            .join(reach, ["folder", "src", "dst"], "left_anti")
        )
        delta, at, (new, _) = _write_round(extended)
        if new == 0:
            remove_work_dir(edges.sparkSession, at)
            break
        found.append(at)
    sources = edges.select("folder", F.col("src").alias("dst")).distinct().withColumn("_has_out", F.lit(True))
    tagged = reach.join(sources, ["folder", "dst"], "left")
    return tagged.groupBy("folder", F.col("src").alias("customer")).agg(
        F.count_if(F.col("dst") != F.col("src")).alias("n_reachable"),
        F.sort_array(F.collect_list(F.when(F.col("_has_out").isNull() & (F.col("dst") != F.col("src")), F.col("dst")))).alias(
            "terminals"
        ),
        F.max(F.col("dst") == F.col("src")).alias("in_cycle"),
    )
