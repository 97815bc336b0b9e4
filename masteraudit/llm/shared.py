"""Helpers that several corpus operators use: written tables, running totals, text columns, crowded cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masteraudit.session import new_work_dir

ARROW_TYPES = {
    T.LongType(): pa.int64(),
    T.IntegerType(): pa.int32(),
    T.DoubleType(): pa.float64(),
    T.BooleanType(): pa.bool_(),
    T.StringType(): pa.string(),
    T.BinaryType(): pa.binary(),
}


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    Later steps read the written rows, so they neither repeat the work nor see
    other rows if an executor is lost and a task runs again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, label: str, name: str = "_row") -> DataFrame:
    """The table written once, with a unique number for every row, repeated rows included."""
    return written(df.withColumn(name, F.monotonically_increasing_id()), label)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no given column has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


# Rows of a table, such as one row per source, that may be sent whole to every task.
FEW = 10_000


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Join with a table that is usually small: sent to every task if it is, so a hot key need not move."""
    return rows.join(F.broadcast(few) if few.limit(FEW + 1).count() <= FEW else few, key)


def running_total(
    df: DataFrame, within: Sequence[str], buckets: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``within``.

    Rows are taken by ``buckets``, then by ``order``.  Each bucket is summed
    first, and the running total of the buckets is taken level by level, so no
    task sorts more than one bucket, however many rows a ``within`` holds.
    The columns of ``within`` and ``buckets`` must not be null.
    """
    keys = [*within, *buckets]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    if len(buckets) > 1:
        sums = running_total(sums, within, buckets[:-1], buckets[-1:], "_sum", f"_before_{len(buckets)}")
    else:
        earlier = Window.partitionBy(*within).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("_before_1", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    before = f"_before_{len(buckets)}"
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_here", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .join(sums.select(*keys, before), keys)
        .withColumn(name, F.col("_here") + F.col(before))
        .drop("_here", before)
    )


def from_text(
    df: DataFrame,
    text: str,
    make: Callable[[], Callable[[str], tuple]],
    fields: Sequence[tuple[str, T.DataType]],
) -> DataFrame:
    """Replace column ``text`` by columns that a Python function returns for it.

    ``make`` builds the function once per task.  A null text counts as empty.
    The other columns pass through as they are.
    """
    keep = [f for f in df.schema.fields if f.name != text]
    names = [f.name for f in keep]
    added = [(name, ARROW_TYPES[kind]) for name, kind in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            rows = [work(x or "") for x in batch.column(text).to_pylist()]
            new = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *new], [*names, *(n for n, _ in added)])

    schema = T.StructType([*keep, *(T.StructField(name, kind) for name, kind in fields)])
    return df.mapInArrow(run, schema)


def crowded_cells(rows: DataFrame, member: str, block: int) -> DataFrame:
    """Group the rows of every ``cell`` that has more than one: columns ``lo``, ``hi``, ``members``.

    ``rows`` has ``cell`` (long), ``member`` and ``spread`` (long, a hash that
    differs between members).  A cell of more than ``block`` rows is cut into
    parts by ``spread``, and every two parts meet in a group of their own, so a
    group stays bounded while every two rows of a cell still meet.
    """
    sizes = rows.groupBy("cell").agg(F.count("*").alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / block)
    cut = rows.join(sizes, "cell").select("cell", member, F.pmod("spread", parts).alias("part"), parts.alias("_parts"))
    meets = cut.select(
        "cell", member, "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_other")
    )
    return (
        meets.groupBy("cell", F.least("part", "_other").alias("lo"), F.greatest("part", "_other").alias("hi"))
        .agg(F.collect_list(F.struct(F.col("part"), F.col(member).alias("member"))).alias("members"))
        .where(F.size("members") > 1)
    )
