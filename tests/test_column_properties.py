"""Column helpers against plain-Python statements of the same rules, on generated
strings that mix markers, blanks, line breaks and non-ASCII digits (all made up)."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.functions import columns as C

PIECES = ["reviews_", "ratings_", "_5.json", ".", "/", "a", "Kitchen", " ", "\n", "5", "+", "-", "٣", "é", ".csv"]
paths = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
numbers = st.one_of(
    st.integers(min_value=-(10**12), max_value=10**12).map(str),
    st.lists(st.sampled_from(["1", "0", "9", "+", "-", " ", "\n", ".", "O", "٣", "e"]), max_size=12).map("".join),
    st.sampled_from(["99999999999999999999", "-62135596800", "-62135596801", "253402300799", "253402300800"]),
)


def review_category(p):
    if p is None or "reviews_" not in p:
        return None
    tail = p.rsplit("reviews_", 1)[1]
    i = tail.find("_5.json")
    return None if i < 0 else tail[:i]


def rating_category(p):
    if p is None or "ratings_" not in p:
        return None
    return p.rsplit("ratings_", 1)[1].split(".", 1)[0]


def day_from_text(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    days = int(t) // 86400
    try:
        return dt.date(1970, 1, 1) + dt.timedelta(days=days)
    except OverflowError:
        return None


def votes(h):
    blank = "[ \t\n\r]*"
    integer = "(-?(?:0|[1-9][0-9]*))"
    m = re.fullmatch(rf"{blank}\[{blank}{integer}{blank},{blank}{integer}{blank}\]{blank}", h or "")
    if not m:
        return (None, None)
    a, b = int(m.group(1)), int(m.group(2))
    if not all(-(2**31) <= x < 2**31 for x in (a, b)):
        return (None, None)
    return (a, b)


@settings(max_examples=15, deadline=None)
@given(st.lists(paths, min_size=1, max_size=40))
def test_categories_from_paths(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = df.select(C.review_category("p"), C.rating_category("p")).collect()
    assert [tuple(r) for r in got] == [(review_category(v), rating_category(v)) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_epoch_text_days(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(C.utc_day_from_text("t")).collect()]
    assert got == [day_from_text(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["[", "]", ",", " ", "0", "2", "3", "-", "x", "\t", "\n", "\f", "12345678901"]), max_size=10
        ).map("".join),
        min_size=1,
        max_size=40,
    )
)
def test_vote_pairs(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "h string")
    a, b = C.vote_pair("h")
    got = [tuple(r) for r in df.select(a, b).collect()]
    assert got == [votes(v) for v in values]
