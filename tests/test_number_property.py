"""The cell parser agrees with a plain-Python model on generated texts."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statsilo.functions import parse_value

PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def model(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not PATTERN.fullmatch(t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 12 else None


numbers = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "+", "-"]),
    st.from_regex(r"[0-9]{0,14}", fullmatch=True),
    st.sampled_from(["", "."]).flatmap(lambda dot: st.from_regex(r"[0-9]{0,9}", fullmatch=True).map(lambda d: dot + d if dot else "")),
    st.sampled_from(["", "e3", "E-2", "e+1", "e30", "e"]),
    st.sampled_from(["", " ", "\t"]),
)
# Deliberately malformed cell texts, made up for the test.
junk = st.sampled_from(["***", "-", "", "1,234", "１２３", "NaN", "inf", "1d", "x", "…", "–", ".", "+", "e5", " . "])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(numbers, junk, st.none()), min_size=200, max_size=400))
def test_parser_matches_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_value(F.col("t"))).collect()]
    assert got == [model(t) for t in texts]
