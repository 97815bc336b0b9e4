"""A landing folder of export files, listed and read as it is.

Spark's file sources pass over hidden and empty files, so names come from the file system
itself.  Size and time come from the scan that reads the bytes: a file that is
replaced meanwhile shows its new size or time beside its new content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that Spark's file sources pass over.
HIDDEN = r"^[._]"
EXPORTS = "exports"


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, with ``content``: the columns of an export listing.

    The folder is the first one below ``exports``, or else below ``root``.  The
    content of hidden files is null.  ``file_id`` is a hash of the path.
    """
    top = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = top.getFileSystem(spark._jsc.hadoopConfiguration())
    start, rows = system.makeQualified(top).toString().rstrip("/") + "/", []
    found = system.listFiles(top, True)
    while found.hasNext():
        status = found.next()
        full = status.getPath().toString()
        rows.append((full, full.removeprefix(start), status.getLen(), status.getModificationTime()))
    listed = spark.createDataFrame(rows, "full string, path string, length bigint, ms bigint")
    parts = F.split("path", "/")
    folder = F.when((parts[0] == EXPORTS) & (F.size(parts) > 2), parts[1]).when(F.size(parts) > 1, parts[0]).otherwise("")
    listed = listed.select(
        "full", F.xxhash64("path").alias("file_id"), "path", folder.alias("folder"), F.element_at(parts, -1).alias("file_name"), "length", "ms"
    )
    passed_over = (F.col("length") == 0) | F.exists(parts, lambda p: p.rlike(HIDDEN))
    columns = ["file_id", "path", "folder", "file_name"]
    read = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    read = read.select(F.col("path").alias("full"), "length", F.col("modificationTime").alias("modified_at"), "content")
    read = read.join(F.broadcast(listed.where(~passed_over).select("full", *columns)), "full")
    others = listed.where(passed_over).select(
        *columns, "length", F.timestamp_millis("ms").alias("modified_at"), F.when(F.col("length") == 0, F.lit(b"")).alias("content")
    )
    return read.select(*columns, "length", "modified_at", "content").unionByName(others)
