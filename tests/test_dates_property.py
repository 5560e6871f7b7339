"""Date parsing agrees with a plain-Python statement of the rule on random text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stocksmith.functions import parse_date

SHAPE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def expected(text: str | None):
    if text is None:
        return None
    t = text.strip(" ")
    if not SHAPE.fullmatch(t):
        return None
    y, m, d = (int(p) for p in t.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


pieces = st.sampled_from(["0", "1", "2", "9", "00", "02", "12", "13", "29", "30", "31", "2024", "1900", "0000", "-", " ", "/", "T", "+", "a"])
texts = st.one_of(
    st.none(),
    st.lists(pieces, max_size=7).map("".join),
    st.builds(
        lambda y, m, d, pad: f"{pad}{y:04d}-{m}-{d}{pad}",
        st.integers(0, 9999),
        st.integers(0, 14),
        st.integers(0, 33),
        st.sampled_from(["", " ", "  "]),
    ),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_parse_date_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert got == [expected(v) for v in values]
