"""Scalar repairs: identifiers, keys, padding, text cleaning and codes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from masteraudit.functions import clean_text, code, customer_key, export_value, has_cyrillic, pad10, repair_id
from masteraudit.functions.ids import with_repaired

NBSP = "\u00a0"

ID_VECTORS = [
    (None, "", "", ""),
    ("nan", "", "", ""),
    ("NaT", "", "", ""),
    ("<NA>", "", "", ""),
    ("None", "", "", ""),
    ("0000012345", "0000012345", "12345", "0000012345"),
    ("000", "000", "0", "0000000000"),
    (NBSP + "12345.0\t", "12345", "12345", "0000012345"),
    ("12345.00", "12345.00", "12345.00", "12345.00"),
    ("7.707083893E+9", "7707083893", "7707083893", "7707083893"),
    ("12E3", "12000", "12000", "0000012000"),
    ("1.5e0", "1.5e0", "1.5e0", "1.5e0"),
    ("1e5d", "1e5d", "1e5d", "1e5d"),
    ("00A1", "00A1", "00A1", "00A1"),
    ("123456789012", "123456789012", "123456789012", "123456789012"),
    ("1e400", "1e400", "1e400", "1e400"),
    ("1.E8", "100000000", "100000000", "0100000000"),
    (".5e1", "5", "5", "0000000005"),
    ("1.02345678E+08", "102345678", "102345678", "0102345678"),
    (" 102345678 ", "102345678", "102345678", "0102345678"),
    ("102345678.0", "102345678", "102345678", "0102345678"),
    ("1.0.0", "1.0", "1.0", "1.0"),
    ("3801.0", "3801", "3801", "0000003801"),
    ("1e35", "1" + "0" * 35, "1" + "0" * 35, "1" + "0" * 35),
    ("123\n", "123", "123", "0000000123"),
]


@pytest.fixture(scope="module")
def id_rows(spark):
    df = spark.createDataFrame([(r[0],) for r in ID_VECTORS], "raw string")
    return {
        r["raw"]: r
        for r in df.select(
            "raw",
            repair_id("raw").alias("id"),
            customer_key("raw").alias("key"),
            pad10(customer_key("raw")).alias("padded"),
        ).collect()
    }


@pytest.mark.parametrize("raw,ident,key,padded", ID_VECTORS)
def test_identifier_vectors(id_rows, raw, ident, key, padded):
    row = id_rows[raw]
    assert (row["id"], row["key"], row["padded"]) == (ident, key, padded)


def test_projected_repair_matches_column_repair(spark):
    df = spark.createDataFrame([(r[0], r[0]) for r in ID_VECTORS], "a string, b string")
    out = with_repaired(df, ids={"a": "a"}, keys={"b": "b"}).collect()
    got = {(r["a"], r["b"]) for r in out}
    assert got == {(r[1], r[2]) for r in ID_VECTORS}


# Dropping one trailing ".0" is not idempotent on a doubled suffix, so the
# repeat law cannot hold for it; every other spelling must satisfy it.
NOT_IDEMPOTENT = {"1.0.0"}


def test_key_laws(spark):
    df = spark.createDataFrame([(r[0],) for r in ID_VECTORS if r[0] not in NOT_IDEMPOTENT], "raw string")
    rows = df.select(customer_key("raw").alias("k")).select(
        "k", customer_key("k").alias("kk"), customer_key(pad10("k")).alias("kp")
    ).collect()
    for r in rows:
        assert r["kk"] == r["k"]
        assert r["kp"] == r["k"]


def test_text_cleaning(spark):
    raw = ["  a" + NBSP + NBSP + "b  ", "\x1cX\t", None, "NaN", " <na> ", "inner  space", "\ufeffZ"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = {r["raw"]: (r["c"], r["e"]) for r in df.select("raw", clean_text("raw").alias("c"), export_value("raw").alias("e")).collect()}
    assert got["  a" + NBSP + NBSP + "b  "] == ("a b", "a b")
    assert got["\x1cX\t"] == ("X", "X")
    assert got[None] == ("", "")
    assert got["NaN"] == ("NaN", "")
    assert got[" <na> "] == ("<na>", "")
    assert got["inner  space"] == ("inner  space", "inner  space")
    assert got["\ufeffZ"] == ("Z", "Z")


def test_codes(spark):
    raw = ["m", " M", "M", None, "nan", " <NA> ", "pr", "TS"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = {r["raw"]: r["c"] for r in df.select("raw", code("raw").alias("c")).collect()}
    assert got["m"] == got[" M"] == got["M"] == "M"
    assert got[None] == got["nan"] == got[" <NA> "] == ""
    assert got["pr"] == "PR" and got["TS"] == "TS"
    again = df.select(code(code("raw")).alias("a"), code("raw").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in again)


def test_cyrillic_flag(spark):
    raw = ["Альфа", "Alpha", "ёлка", "Ёж", "Ӑ", "M", "ООО Test"]
    df = spark.createDataFrame([(r,) for r in raw], "name string")
    got = {r["name"]: r["f"] for r in df.select("name", has_cyrillic("name").alias("f")).collect()}
    assert got == {"Альфа": True, "Alpha": False, "ёлка": True, "Ёж": True, "Ӑ": False, "M": False, "ООО Test": True}
    assert df.select(F.count_if(has_cyrillic(F.lit(None).cast("string")))).first()[0] == 0
