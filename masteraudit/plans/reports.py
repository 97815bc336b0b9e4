"""Report sheets: the two reports with the column headers analysts read.

Values are exported as text with odd spaces cleaned and null words blanked;
the block columns take their report names (``OrBlk1`` for the primary block,
``OrBlk2`` for the second), and blank sales organisations show the folder.
``job`` and ``folder`` lead every row so sheets can be routed per section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masteraudit.functions import export_value
from masteraudit.functions.text import NULL_WORDS_EXPORT, strip_ws
from masteraudit.operators.ordering import sequence_within
from masteraudit.operators.suggest import status_rank
from masteraudit.session import write_once

# Mismatch sheet: report header and the mismatch-report column it shows, in sheet order.
MISMATCH_SHEET = (
    ("SO", "so"),
    ("Customer", "customer"),
    ("Name", "name"),
    ("Tax Number 1", "tax_id"),
    ("CGrp", "cgrp"),
    ("Grp4", "grp4"),
    ("Search Term 2", "search_term2"),
    ("SDst", "sdst"),
    ("A7", "a7"),
    ("OrBlk1", "block1"),
    ("OrBlk2", "block2"),
    ("Cust OrBlk Bill-to", "cust_type"),
    ("BP", "bp"),
    ("BP Name", "bp_name"),
    ("BP Tax Number 1", "bp_tax_id"),
    ("BP OrBlk1", "bp_block1"),
    ("BP OrBlk2", "bp_block2"),
    ("BP OrBlk Bill-to", "bp_type"),
    ("PY", "py"),
    ("PY Name", "py_name"),
    ("PY Tax Number 1", "py_tax_id"),
    ("PY OrBlk1", "py_block1"),
    ("PY OrBlk2", "py_block2"),
    ("ZY", "zy"),
    ("ZY Name", "zy_name"),
    ("ZY Tax Number 1", "zy_tax_id"),
    ("ZY OrBlk1", "zy_block1"),
    ("ZY OrBlk2", "zy_block2"),
    ("Check BP-PY-ZY", "check_roles"),
    ("Check Tax Number Cust&BP", "check_tax"),
    ("Check Cust&BP", "check_cust_bp"),
    ("Comment MD Analyst", "comment_md_analyst"),
    ("Комментарий OM", "comment_om"),
)

# Bill-to sheet: report header and the suggestion-report column it shows, in sheet order.
BILL_TO_SHEET = (
    ("SO", "so"),
    ("Customer", "customer"),
    ("Name", "name"),
    ("Tax Number 1", "tax_id"),
    ("CGrp", "cgrp"),
    ("Grp4", "grp4"),
    ("Search Term 2", "search_term2"),
    ("SDst", "sdst"),
    ("A7", "a7"),
    ("OrBlk1", "block1"),
    ("OrBlk2", "block2"),
    ("Cust OrBlk Bill-to", "cust_type"),
    ("BP now", "bp_now"),
    ("Check Cust&BP", "check_cust_bp"),
    ("BP SO", "bp_so"),
    ("BP Customer", "bp_customer"),
    ("BP Name", "bp_name"),
    ("BP Tax Number 1", "bp_tax_id"),
    ("BP CGrp", "bp_cgrp"),
    ("BP OrBlk1", "bp_block1"),
    ("BP OrBlk2", "bp_block2"),
    ("BP status", "bp_status"),
)


def _sheet(rows: DataFrame, layout) -> DataFrame:
    return rows.select("job", "folder", *[export_value(col).alias(header) for header, col in layout])


def mismatch_sheet(mismatches: DataFrame) -> DataFrame:
    """The mismatch report with its 33 sheet columns (after ``job`` and ``folder``)."""
    filled = mismatches.withColumn("so", F.when(F.col("so") == "", F.col("folder")).otherwise(F.col("so")))
    return _sheet(filled, MISMATCH_SHEET)


def bill_to_sheet(suggestions: DataFrame) -> DataFrame:
    """The bill-to suggestions with their 22 sheet columns (after ``job`` and ``folder``)."""
    return _sheet(suggestions.withColumn("folder", F.col("so")), BILL_TO_SHEET)


# Titles of a report's sections, and the line that an empty one shows.
MISMATCH_TITLE, SUGGESTION_TITLE, EXCEPTION_TITLE = " Несоответствия", " Привязка Bill-to по ИНН", "Exception"
NO_MISMATCHES, NO_EXCEPTIONS = "Нет несоответствий для SO ", "Нет записей-исключений"


def _stripped(column: str) -> Column:
    text = F.coalesce(strip_ws(column), F.lit(""))
    return F.when(F.lower(text).isin(*NULL_WORDS_EXPORT), F.lit("")).otherwise(text)


def report_sections(
    scopes: DataFrame, failed: DataFrame, mismatches: DataFrame, suggestions: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Every job's report as lines of cells: (job, section, title, seq, cells).

    First the mismatches of each readable folder in the job's order, then its
    bill-to suggestions, last the whole exception list.  ``exceptions`` keeps
    the ``precedence`` of each listing.  An empty section has one line, numbered 0.
    """
    by_place = Window.partitionBy("job").orderBy("pos", "folder")
    readable = scopes.join(failed, "folder", "left_anti").withColumn("place", F.row_number().over(by_place))
    n = readable.groupBy("job").agg(F.count("*").cast("int").alias("n"))
    jobs = scopes.select("job").distinct().join(n, "job", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    folders = readable.join(n, "job")
    head = ["job", "section", "title"]
    found = folders.select("job", "folder", F.col("place").alias("section"), F.concat("folder", F.lit(MISMATCH_TITLE)).alias("title"))
    matched = folders.select(
        "job", "folder", (F.col("place") + F.col("n")).alias("section"), F.concat("folder", F.lit(SUGGESTION_TITLE)).alias("title")
    )
    listed = jobs.select("job", (2 * F.col("n") + 1).alias("section"), F.lit(EXCEPTION_TITLE).alias("title"))

    columns = [c for _, c in MISMATCH_SHEET]
    order = ["comment_md_analyst", "customer", "bp", "py", "zy"]
    rows = sequence_within(mismatches, ["job", "folder"], [*order, *[c for c in columns if c not in order]])
    lines = rows.join(found, ["job", "folder"]).select(*head, "seq", F.array(*[_stripped(c) for c in columns]).alias("cells"))

    columns = [c for _, c in BILL_TO_SHEET]
    order = ["tax_id", "customer", "_status", "bp_customer"]
    ranked = suggestions.withColumns({"_status": status_rank("bp_status"), "folder": F.col("so")})
    rows = sequence_within(ranked, ["job", "folder"], [*order, *[c for c in columns if c not in order]])
    lines = lines.unionByName(rows.join(matched, ["job", "folder"]).select(*head, "seq", F.array(*columns).alias("cells")))

    rows = sequence_within(exceptions.withColumn("list", F.lit(EXCEPTION_TITLE)), ["list"], ["precedence", "so", "customer"])
    places = listed.groupBy("title").agg(F.collect_list(F.struct("job", "section")).alias("places"))
    each = rows.join(places, F.col("list") == F.col("title")).withColumn("place", F.explode("places"))
    each = each.select("place.job", "place.section", "title", "seq", F.array("so", "customer", "comment_om").alias("cells"))
    lines = write_once(lines.unionByName(each), "report-lines")

    empty = (
        found.select(*head, F.array(F.concat(F.lit(NO_MISMATCHES), "folder")).alias("cells"))
        .unionByName(matched.select(*head, F.array().cast("array<string>").alias("cells")))
        .unionByName(listed.select(*head, F.array(F.lit(NO_EXCEPTIONS)).alias("cells")))
        .join(lines.select("job", "section").distinct(), ["job", "section"], "left_anti")
    )
    return lines.unionByName(empty.withColumn("seq", F.lit(0).cast("bigint")))
