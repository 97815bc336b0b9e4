"""Scalar Column expressions shared by every stage of the audit."""

from masteraudit.functions.ids import customer_key, key_of_id, pad10, repair_id
from masteraudit.functions.text import (
    blank_nulls,
    clean_text,
    code,
    contains_any,
    export_value,
    has_cyrillic,
    strip_ws,
)

__all__ = [
    "blank_nulls",
    "clean_text",
    "code",
    "contains_any",
    "customer_key",
    "export_value",
    "has_cyrillic",
    "key_of_id",
    "pad10",
    "repair_id",
    "strip_ws",
]
