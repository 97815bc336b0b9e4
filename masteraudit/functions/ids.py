"""Identifier repair: spreadsheet spellings of numbers to one canonical text.

Customer, partner, tax and sales-organisation cells arrive as ``0102345678``,
``102345678.0``, ``1.02345678E+08`` or padded with odd spaces.  ``repair_id``
maps them to one text; ``customer_key`` further drops leading zeros so that
padded and unpadded customer numbers join.  Values go through exact decimals,
never through floating point, so long numbers keep all their digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masteraudit.functions.text import clean_text

# Words that stand for a missing identifier (compared lower-cased).
MISSING_ID_WORDS = ("nan", "none", "<na>", "nat")

# [sign] mantissa (e|E) [sign] digits, the mantissa having at most one point
# and digits on at least one side of it.
SCIENTIFIC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"

# Digits, perhaps with the fraction that spreadsheets add.
PLAIN_NUMBER = r"^[0-9]+(?:\.0)?\z"

# Largest gap to the nearest integer for a value to count as that integer.
INTEGER_TOLERANCE = "0.000001"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scientific_integer(compact: Column) -> Column:
    """Plain digits of a scientific-notation value close to an integer, else null."""
    d12 = compact.try_cast("decimal(38,12)")
    nearest = F.round(d12, 0)
    near = F.abs(d12 - nearest) < F.lit(INTEGER_TOLERANCE).cast("decimal(38,12)")
    # Integers with more than 26 digits do not fit scale 12; they are exact
    # integers when the exponent covers every fractional digit of the mantissa.
    mantissa = F.regexp_extract(compact, r"^[+-]?([0-9]*)\.?([0-9]*)[eE]", 2)
    exponent = F.regexp_extract(compact, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int")
    d0 = compact.try_cast("decimal(38,0)")
    return (
        F.when(d12.isNotNull(), F.when(near, nearest.cast("decimal(38,0)").cast("string")))
        .when(d0.isNotNull() & (exponent >= F.length(mantissa)), d0.cast("string"))
    )


def scientific_integer(s: Column | str) -> Column:
    """For cleaned text in scientific notation close to an integer: its digits; else null."""
    s = _col(s)
    compact = F.replace(s, F.lit(" "), F.lit(""))
    sci = (F.instr(F.lower(s), "e") > 0) & compact.rlike(SCIENTIFIC)
    return F.when(sci, _scientific_integer(compact))


def repair_from_parts(raw: Column | str, s: Column | str, sci: Column | str) -> Column:
    """``repair_id`` from the raw cell, its cleaned text and ``scientific_integer`` of it."""
    raw, s, sci = _col(raw), _col(s), _col(sci)
    repaired = (
        F.when(raw.isNull(), F.lit(""))
        .when(is_digits(raw), raw)
        .when(F.lower(s).isin(*MISSING_ID_WORDS), F.lit(""))
        .when(sci.isNotNull(), sci)
        .when(s.endswith(".0"), s.substr(F.lit(1), F.length(s) - 2))
        .otherwise(s)
    )
    # Never null; saying so keeps the optimizer from inferring not-null
    # filters on joins and pushing copies of this expression below them.
    return F.coalesce(repaired, F.lit(""))


def is_digits(c: Column | str) -> Column:
    """True for a non-empty text of ASCII digits only."""
    return _col(c).rlike(r"^[0-9]+\z")


def plain_number(c: Column | str) -> Column:
    """The digits of a cell that holds nothing else but spaces around them or ``.0`` behind them; else null.

    Nearly all cells are like that, and for them this equals ``repair_id`` at a fraction of its work.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(PLAIN_NUMBER), F.substring_index(trimmed, ".", 1))


def repair_id(c: Column | str) -> Column:
    """Canonical identifier text; null and null words give ''.

    Scientific spellings within 1e-6 of an integer become that integer in
    plain digits; otherwise one trailing ``.0`` is dropped.  Leading zeros and
    values too large for 38 digits are kept as they are.
    """
    cleaned = clean_text(c)
    return repair_from_parts(c, cleaned, scientific_integer(cleaned))


def blank_id(c: Column | str) -> Column:
    """True exactly when ``repair_id(c)`` (and so ``customer_key(c)``) is ''.

    That happens for null, for cells that clean to '' or a null word, and for
    '.0'; scientific values never repair to ''.  Filtering on this keeps the
    filter small when the optimizer pushes it below the repair projection.
    """
    c = _col(c)
    cleaned = F.lower(clean_text(c))
    return F.when(F.trim(c).rlike(PLAIN_NUMBER), F.lit(False)).otherwise(c.isNull() | cleaned.isin("", ".0", *MISSING_ID_WORDS))


def key_of_id(repaired: Column | str) -> Column:
    """Join key of an already repaired identifier: all-digit values lose leading zeros."""
    r = _col(repaired)
    stripped = F.ltrim(r, F.lit("0"))
    key = F.when(r.startswith("0") & is_digits(r), F.when(stripped == "", F.lit("0")).otherwise(stripped)).otherwise(r)
    return F.coalesce(key, F.lit(""))


def customer_key(c: Column | str) -> Column:
    """Join key for customer and partner numbers: ``repair_id`` without leading zeros."""
    return key_of_id(repair_id(c))


def pad10(key: Column | str) -> Column:
    """Ten-digit form of a key of one to nine digits; anything else unchanged."""
    key = _col(key)
    return F.when(is_digits(key) & (F.length(key) <= 9), F.lpad(key, 10, "0")).otherwise(key)


def repaired_cells(cells: Column) -> Column:
    """``repair_id`` of every text in an array."""
    read = F.transform(cells, lambda c: F.struct(c.alias("raw"), F.when(~is_digits(c), clean_text(c)).alias("text")))
    return F.transform(read, lambda p: repair_from_parts(p["raw"], p["text"], scientific_integer(p["text"])))


def with_repaired(df: DataFrame, ids: dict[str, str] | None = None, keys: dict[str, str] | None = None) -> DataFrame:
    """Replace columns by their repaired ids (``ids``) or customer keys (``keys``).

    Both map an output column to an input column.  Plain numbers are read
    directly.  The other cells of a row are repaired as one array: written out
    for every column, the repair makes a generated method so long that the JVM
    never compiles it.
    """
    targets = {**(ids or {}), **(keys or {})}
    plain = {o: f"__plain_{i}" for i, o in enumerate(targets)}
    out = df.withColumns({plain[o]: plain_number(c) for o, c in targets.items()})
    any_other = reduce(Column.__or__, [F.col(p).isNull() for p in plain.values()])
    others = F.array(*[F.when(F.col(plain[o]).isNull(), F.col(c)) for o, c in targets.items()])
    out = out.withColumn("__others", F.when(any_other, repaired_cells(others)))

    def cell(i: int, o: str) -> Column:
        found = F.coalesce(F.col(plain[o]), F.get("__others", F.lit(i)))
        # Never null; saying so keeps the optimizer from inferring not-null filters that repeat the repair.
        return key_of_id(found) if o in (keys or {}) else F.coalesce(found, F.lit(""))

    return out.withColumns({o: cell(i, o) for i, o in enumerate(targets)}).drop("__others", *plain.values())
