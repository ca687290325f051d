"""Text cleaning, cutting, length filter and tokens, checked against Python semantics."""

from __future__ import annotations

import unicodedata

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scamsieve.functions import text as TX

CONTROLS = regex.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]")
TOKENS = regex.compile(TX.TOKEN_PATTERN)


def py_clean(s: str) -> str:
    return CONTROLS.sub("", s.strip())


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r["x"] for r in df.select("i", expr("t").alias("x")).orderBy("i").collect()]


def test_whitespace_class_matches_python_strip(spark):
    # every code point Python's strip() removes is in the class, and nothing else
    singles = [chr(c) for c in range(0x3001)]
    got = run(spark, [f"a{c}" for c in singles], TX.strip_outer)
    assert got == [f"a{c}".strip() for c in singles]


def test_clean_edge_cases(spark):
    values = ["\xa0hello!　", "\x00 hello!", "a\tb\nc\rd", "abc\x07de", "  abcde  ", None]
    got = run(spark, values, TX.clean_text)
    assert got == ["hello!", " hello!", "a\tb\nc\rd", "abcde", "abcde", None]


def test_length_filter_counts_code_points(spark):
    five, six = "😀" * 5, "😀" * 6
    got = run(spark, [five, six, "hello", "hello!", None, "abc\x07de"], lambda c: TX.long_enough(TX.clean_text(c)))
    assert got == [False, True, False, True, False, False]


def test_truncate_keeps_surrogate_pairs_whole(spark):
    text = "é" * 511 + "😀" + "tail"
    got = run(spark, [text, "short", None], lambda c: TX.truncate(c, 512))
    assert got == [text[:512], "short", None]
    assert len(got[0]) == 512


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30), min_size=1, max_size=20))
def test_clean_matches_python(spark, values):
    assert run(spark, values, TX.clean_text) == [py_clean(v) for v in values]


# Letters assigned after the JVM's Unicode version would be unassigned (category C)
# there, so the comparison draws characters that older Unicode already assigned.
ASSIGNED_LONG_AGO = st.characters(blacklist_categories=("Cs", "Cn")).filter(
    lambda c: unicodedata.ucd_3_2_0.category(c) != "Cn"
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ASSIGNED_LONG_AGO, max_size=40), min_size=1, max_size=10))
def test_tokens_match_python_regex(spark, values):
    got = run(spark, values, lambda c: TX.tokens(c, 254))
    want = [TOKENS.findall(v.lower())[:254] for v in values]
    assert got == want


def test_token_rules(spark):
    got = run(spark, ["Héllo, WORLD!! 👉 x.test/a", "", "   ", None, "word " * 300], TX.tokens)
    assert got[0] == ["héllo", ",", "world", "!", "!", "👉", "x", ".", "test", "/", "a"]
    assert got[1] == [] and got[2] == [] and got[3] is None
    assert len(got[4]) == 254


def test_excerpt(spark):
    got = run(spark, ["a" * 100, "b" * 101], TX.excerpt)
    assert got == ["a" * 100, "b" * 100 + "..."]


def test_decomposed_text_is_kept(spark):
    nfd = unicodedata.normalize("NFD", "café au lait")
    assert run(spark, [nfd], TX.clean_text) == [nfd]
    df = spark.createDataFrame([(nfd,)], T.StructType([T.StructField("t", T.StringType())]))
    assert df.select(F.length(TX.clean_text("t"))).first()[0] == len(nfd)
