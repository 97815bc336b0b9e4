"""From decoded spreadsheet rows to the row tables of the audit.

The header row of each workbook tells which column holds which field; the
rows below it become Base, partner-link or exception rows with named fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masteraudit.sources.files import ANY_FOLDER_BUT_DATA, PARTNER_ROLES
from masteraudit.sources.headers import block_layout_resolution, header_alias_resolution
from masteraudit.sources.ingest import ATTRIBUTES

# Cells that spreadsheet readers take for missing values (exact case).
MISSING_CELLS = ("NA", "N/A", "#N/A", "NULL", "null", "NaN")


def field_positions(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per file a map ``places`` from field name to column position, from its header row.

    ``files`` has file_id, folder and file_name; ``cells`` are its decoded rows.
    """
    header = cells.where(F.col("row_no") == 1).select("file_id", F.col("cells").alias("header")).dropDuplicates(["file_id"])
    titled = files.select("file_id", "folder", "file_name").dropDuplicates(["file_id"]).join(header, "file_id")
    named = header_alias_resolution(titled).where(F.col("field") != "").select("file_id", "field", "position")
    layout = block_layout_resolution(titled, ANY_FOLDER_BUT_DATA)
    blocks = [layout.select("file_id", F.lit(b).alias("field"), F.col(f"{b}_pos").alias("position")) for b in ("block1", "block2")]
    found = named.unionByName(blocks[0]).unionByName(blocks[1]).where(F.col("position").isNotNull())
    return found.groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "position"))).alias("places"))


def cell_of(field: str) -> Column:
    """The cell of a field; '' where the column, the cell or its value is missing."""
    cell = F.get("cells", F.try_element_at("places", F.lit(field)) - 1)
    return F.when(cell.isNull() | cell.isin(*MISSING_CELLS), F.lit("")).otherwise(cell).alias(field)


def named_rows(cells: DataFrame, places: DataFrame) -> dict[str, DataFrame]:
    """The data rows as ``base_rows``, ``partner_links`` and ``exception_rows``, as the audit reads them."""
    rows = cells.where(F.col("row_no") > 1).join(places, "file_id", "left")
    return {
        "base_rows": rows.where(F.col("role") == "Base").select(
            "file_id", "folder", "row_no", *[cell_of(f) for f in ("so", "customer", *ATTRIBUTES, "block1", "block2")]
        ),
        "partner_links": rows.where(F.col("role").isin(*PARTNER_ROLES)).select(
            "file_id", "folder", "role", cell_of("customer"), cell_of("partner")
        ),
        "exception_rows": rows.where(F.col("role") == "Exception").select(
            "file_id", "row_no", *[cell_of(f) for f in ("so", "customer", "comment_om")]
        ),
    }
