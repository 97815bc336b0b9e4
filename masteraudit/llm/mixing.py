"""Mix sources to target weights by systematic sampling.

A source's target says how many copies of each of its documents are expected.
The expected copies are summed along the source, one random offset is added,
and a document is emitted once for every whole number that its part of the sum
crosses.  One half of a source's documents stands in rising order of size and
the other in falling order, so the offset hardly matters and a source's sampled
words stay near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masteraudit.llm.shared import free_name, join_few, numbered, running_total

# Documents of similar size that one task puts in order at a time.
BUCKET_ROWS = 4096
# Above four times the binary logarithm of any text's words.
LARGEST_SCALE = 256


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words to take from each source: ``queue``, ``source_size``, ``docs``, ``target``.

    Sources, by code point and null last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight, again and again.  That ends
    at one level of words per weight which every source reaches or is capped
    below: the largest of the levels found by capping the sources one by one,
    those with the least room for their weight first.
    """
    sources = sizes.groupBy("queue", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # One row per source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    by_room = Window.orderBy("_room", "queue")
    capped = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    return (
        sources.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
        .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "_level", (F.col("_all") - F.coalesce(F.sum("_cap").over(capped), F.lit(0.0))) / F.sum("_weight").over(rest)
        )
        .withColumn("_level", F.max("_level").over(everything))
        .select("queue", "source_size", "docs", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))
    )


def sampled(rows: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``_row``, ``source`` and ``size``."""
    rows = rows.withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    targets = source_targets(rows, weights, share, most)
    rows = (
        join_few(rows, targets, "queue")
        .withColumn("_side", F.when(F.xxhash64("_row", F.lit(seed)) % 2 == 0, 1).otherwise(-1))
        .withColumn("scale", F.col("_side") * (F.floor(F.log2(F.col("size") + 1) * 4) - LARGEST_SCALE))
        .withColumn("_turned", F.col("_side") * F.col("size"))
        .withColumn("bucket", F.pmod(F.xxhash64("_row"), F.ceil(F.col("docs") / BUCKET_ROWS)))
        .withColumn("_one", F.lit(1))
    )
    ranked = running_total(rows, ["queue"], ["scale", "bucket"], ["_turned", "_row"], "_one", "rank")
    offset = F.pmod(F.xxhash64("queue", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(expected * (F.col("rank") + 1) + offset) - F.floor(expected * F.col("rank") + offset)
    return ranked.withColumn("copies", copies).drop("queue", "docs", "scale", "bucket", "_side", "_turned", "_one", "rank")


def word_count(text: str = "text"):
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def copies_to_take(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    One row per document, repeated rows each on their own.  A null or empty
    text has size 0, and a null source is a source of its own, the last one.
    ``copies`` is never above ``most``, rounded up.  No documents give no rows.
    """
    rows = numbered(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    return sampled(rows, weights, share, most, seed).drop("_row")


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """The mixed corpus: the given rows with all their columns, each as often as the mix takes it.

    A null or empty text counts no words and is taken like the others of its
    source; repeated rows count each on their own, and no rows give none.
    """
    row, size, copies, copy = (free_name(docs, name) for name in ("_row", "_size", "_copies", "_copy"))
    rows = numbered(docs.withColumn(size, word_count()), "mix", row)
    sizes = sampled(rows.select(F.col(row).alias("_row"), "source", F.col(size).alias("size")), weights, share, most, seed)
    taken = sizes.where("copies > 0").select(F.col("_row").alias(row), F.col("copies").cast("int").alias(copies))
    return (
        rows.join(taken.hint("shuffle_hash"), row)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), copies)))
        .select(*docs.columns)
    )
