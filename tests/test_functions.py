"""Lenient text readers checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions import  decimal_text, int_text, is_digits, normalise_spaces, valid_vin

PIECES = ["1", "01", " 1", "1 ", "\t7", "-1", "+2", "1.0", ".5", "5.", "NA", "", " ", "1e3", "NaN", "12a", "99999999999999999999"]


def _expected_int(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def _expected_decimal(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*", text)
    return float(m.group(1)) if m else None


def _evaluate(spark, values, column):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(column(F.col("t"))).collect()]


texts = st.lists(st.one_of(st.none(), st.sampled_from(PIECES), st.text(alphabet="0123456789 .+-aN\t", max_size=6)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_integer_and_decimal_reading(spark, values):
    assert _evaluate(spark, values, int_text) == [_expected_int(v) for v in values]
    assert _evaluate(spark, values, decimal_text) == [_expected_decimal(v) for v in values]


def test_digits_vin_and_spacing(spark):
    values = [" 12 ", "1 2", "-1", "", None, "007"]
    assert _evaluate(spark, values, is_digits) == [True, False, False, False, None, True]
    vins = ["1HGCM82633A004352", "1HGCM82633A00435", "1HGCM82633A00435I", "1hgcm82633a004352", None, "1HGCM82633A004352\n"]
    assert _evaluate(spark, vins, valid_vin) == [True, False, False, False, False, False]
    spaced = ["  a \t b  ", "\tx", "", None]
    assert _evaluate(spark, spaced, normalise_spaces) == ["a b", "x", "", None]
