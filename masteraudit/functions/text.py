"""Text and code normalisation as native Column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so that
it stays inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of these characters (no-break space, the U+2000..U+200B spaces and the
# byte-order mark) become one ordinary space before stripping.
ODD_SPACE_RUN = r"[\u00a0\u2000-\u200b\ufeff]+"

# The same characters, one by one, to detect them without a regular expression.
ODD_SPACE_CHARS = "\u00a0" + "".join(chr(c) for c in range(0x2000, 0x200C)) + "\ufeff"

# White space as Python's str.strip() sees it: tab to carriage return, the
# information separators U+001C..U+001F, space, U+0085, no-break space,
# U+1680, U+2000..U+200A, line and paragraph separators, U+202F, U+205F and
# the ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Cells that spreadsheet readers produce for a missing value (exact case).
NULL_WORDS_EXACT = ("nan", "None", "none", "<NA>")

# Null words compared case-insensitively when values are exported.
NULL_WORDS_EXPORT = ("nan", "none", "<na>")

# Code values that mean "missing" after upper-casing.
NULL_CODES = ("NAN", "<NA>", "NONE")

# Cyrillic letters that mark a name as written in Russian.
CYRILLIC_LETTER = "[А-Яа-яЁё]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def has_odd_space(c: Column | str) -> Column:
    """True when the text holds a no-break, typographic or zero-width space."""
    c = _col(c)
    return F.length(F.translate(c, ODD_SPACE_CHARS, "")) != F.length(c)


def clean_text(c: Column | str) -> Column:
    """Collapse odd space runs to one space, then strip; null gives ''."""
    c = _col(c)
    spaced = F.when(has_odd_space(c), F.regexp_replace(c, ODD_SPACE_RUN, " ")).otherwise(c)
    return F.coalesce(strip_ws(spaced), F.lit(""))


def export_value(c: Column | str) -> Column:
    """``clean_text`` with the null words blanked in any case."""
    cleaned = clean_text(c)
    return F.when(F.lower(cleaned).isin(*NULL_WORDS_EXPORT), F.lit("")).otherwise(cleaned)


def blank_nulls(c: Column | str) -> Column:
    """Null and the exact null words become ''; other cells are kept as given."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*NULL_WORDS_EXACT), F.lit("")).otherwise(c)


def code(c: Column | str) -> Column:
    """Group or block code: stripped and upper-cased; null and null words give ''."""
    up = F.upper(F.coalesce(strip_ws(c), F.lit("")))
    return F.when(up.isin(*NULL_CODES), F.lit("")).otherwise(up)


def has_cyrillic(c: Column | str) -> Column:
    """True when the text holds a Russian letter; false for null."""
    return F.coalesce(_col(c).rlike(CYRILLIC_LETTER), F.lit(False))


def contains_any(c: Column | str, needles: Sequence[str]) -> Column:
    """True when any needle occurs in the text as a literal substring."""
    # One search for all of them, so that the text is made only once.
    found = "|".join(re.escape(needle) for needle in needles)
    return F.coalesce(_col(c).rlike(found), F.lit(False)) if needles else F.lit(False)
