"""Column expressions: parsing, rounding, name keys, status codes and labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.functions import exprs


def one(spark, col, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(col.alias("r")).collect()[0]["r"]


def test_lenient_numbers(spark):
    assert one(spark, exprs.to_number("v"), " 5.00 ") == 5.0
    assert one(spark, exprs.to_number("v"), "NaN") is None
    assert one(spark, exprs.to_number("v"), " ") is None
    assert one(spark, exprs.to_number("v"), "junk") is None
    assert one(spark, exprs.to_int("v"), "1") == 1
    assert one(spark, exprs.to_int("v"), "2.5") is None


def test_round_half_even_matches_numpy(spark):
    values = [6.25, 6.35, 2.675, 0.125, 41.66666, -2.5, 1e-9, 123456.785]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(exprs.round_even(F.col("v"), 2)).collect()]
    assert got == [float(x) for x in np.round(np.array(values), 2)]
    assert one(spark, exprs.round_even(F.col("v"), 1), 6.25, "double") == 6.2
    assert one(spark, exprs.round_even(F.lit(100.0) * 5000 / 12000, 1), None) == 41.7


def test_half_up_percentage(spark):
    assert one(spark, exprs.pct_half_up(F.lit(1), F.lit(8)), None) == 12.5
    assert one(spark, exprs.pct_half_up(F.lit(1), F.lit(3)), None) == 33.3
    assert one(spark, exprs.pct_half_up(F.lit(0), F.lit(3)), None) == 0.0


def test_normalize_and_strip(spark):
    # Made-up county names exercising accents, punctuation and designators.
    cases = {
        "Doña Ana County": ("DONA ANA COUNTY", "DONA ANA"),
        "  St. Mary's   Parish ": ("ST MARY S PARISH", "ST MARY S"),
        "Bayamón Municipio": ("BAYAMON MUNICIPIO", "BAYAMON"),
        "Juneau City and Borough": ("JUNEAU CITY AND BOROUGH", "JUNEAU"),
        "Richmond city": ("RICHMOND CITY", "RICHMOND CITY"),
        "Ĳssel ﬁeld": ("IJSSEL FIELD", "IJSSEL FIELD"),
        "County": ("COUNTY", "COUNTY"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    out = df.select("name", exprs.normalize_name("name").alias("n"))
    out = out.select("name", "n", exprs.strip_designator("n").alias("s"))
    got = {r["name"]: (r["n"], r["s"]) for r in out.collect()}
    assert got == cases


def test_state_codes_any_spelling(spark):
    df = spark.createDataFrame([("district of columbia",), ("U.S. Virgin Islands",), ("Texas ",), ("Atlantis",)],
                               "s string")
    got = [r[0] for r in df.select(exprs.state_code("s")).collect()]
    assert got == ["DC", "VI", "TX", None]


def test_status_characters(spark):
    rows = [(False, False, False), (True, False, False), (False, True, False), (False, False, True),
            (True, True, True), (True, False, True)]
    df = spark.createDataFrame(rows, "pa boolean, st boolean, ql boolean")
    got = [r[0] for r in df.select(exprs.status_char("pa", "st", "ql")).collect()]
    assert got == ["1", "3", "5", "9", "f", "b"]


def test_cost_labels(spark):
    rows = [(None, None, None, None), (0, 5.0, 0.0, 0.0), (1, 4.0, 0.0, 0.0), (1, None, None, None),
            (2, 0.25, 1.0, 50.0), (2, 0.333, 0.0, 0.0), (2, 0.125, 0.0, 10.0)]
    df = spark.createDataFrame(rows, "t int, a double, lo double, hi double")
    got = [r[0] for r in df.select(exprs.cost_label("t", "a", "lo", "hi")).collect()]
    assert got == ["n/a", "n/a", "$4.00", "$0.00", "25%, min $1.00, max $50.00", "33%", "13%, max $10.00"]


def test_restriction_label(spark):
    df = spark.createDataFrame([(True, False, True), (False, False, False)], "pa boolean, st boolean, ql boolean")
    got = [r[0] for r in df.select(exprs.restriction_label("pa", "st", "ql")).collect()]
    assert got == ["PA + QL", "unrestricted"]


@pytest.mark.parametrize("text, number", [("12D", None), ("5f", None), ("0x1F", None), (" 5. ", 5.0), ("-.25", -0.25), ("1e3", 1000.0), ("NaN", None)])
def test_numbers_have_no_type_suffix(spark, text, number):
    assert spark.createDataFrame([(text,)], "v string").select(exprs.to_number("v")).first()[0] == number
