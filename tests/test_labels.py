"""Label standardisation against Python's strip and title case, on generated labels."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loyalist.functions.labels import label_position, lookup, standardize_label, yes_no_flag

ALPHABET = "abcXYZ éÉ-'3 \t\n_,.ñÑ"
# ASCII only, so that labels already in title form take the direct path.
ASCII_ALPHABET = "abAB -'3\t"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=50, max_size=50))
def test_matches_python_title_case(spark, labels):
    df = spark.createDataFrame([(s,) for s in labels] + [(None,)], "s string")
    got = [r[0] for r in df.select(standardize_label("s")).collect()]
    assert got == [s.strip().title() for s in labels] + [None]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=ASCII_ALPHABET, max_size=8), min_size=50, max_size=50))
def test_ascii_labels_match_python_title_case(spark, labels):
    df = spark.createDataFrame([(s,) for s in labels], "s string")
    got = [r[0] for r in df.select(standardize_label("s")).collect()]
    assert got == [s.strip().title() for s in labels]


def test_known_cases(spark):
    # made-up labels with stray spaces, case and punctuation
    cases = {"o'neil": "O'Neil", "PayPal": "Paypal", "3rd": "3Rd", "\tmale\n": "Male",
             "2-day shipping": "2-Day Shipping", "bi-weekly": "Bi-Weekly", " texas": "Texas", "": "",
             "FEMALE": "Female", "Female": "Female", "MacDonald": "Macdonald", "A1b": "A1B",
             "Zz9Zz": "Zz9Zz", "Ünïcode": "Ünïcode", "éCOLE": "École"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", standardize_label("s")).collect()} == cases


def test_flags_lookups_and_positions(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), (None,), ("No",)], "s string")
    assert [r[0] for r in df.select(yes_no_flag("s")).collect()] == [1, 0, 0, 0]
    assert [r[0] for r in df.select(lookup("s", {"Yes": 1})).collect()] == [1, None, None, None]
    assert [r[0] for r in df.select(label_position("s", ["No", "Yes"])).collect()] == [2, 0, 0, 1]


def test_top_value_ignores_nulls_and_takes_lowest_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,)], "s string")
    assert df.agg(F.mode("s", True)).first()[0] == "a"
