"""Golden cases for the column functions, on small rows built here (odd values included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import features


def one_column(spark, values, name="s", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_split_fields_drops_trailing_empty_fields(spark):
    df = one_column(spark, ["a|b|", "a||b", "|||", "", "a"])
    got = [r[0] for r in df.select(C.split_fields("s", "|")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], [], [], ["a"]]


@pytest.mark.parametrize("text,year", [
    ("01-Jan-1995", 1995), ("9-Mar-1971", 1971), ("", None), ("01-Jan-1900", 1900), ("1995-01-07", 7),
    ("x-y-2020-z", 2020), ("01-Jan- 1995", None), ("01-Jan-1995.0", None), ("01-Jan-99999999999", None),
    ("01-Jan-+1995", 1995), (None, None), ("unknown", None),
])
def test_release_year(spark, text, year):
    assert one_column(spark, [text]).select(C.release_year("s")).first()[0] == year


def test_title_ages_drop_sentinel_and_failures(spark):
    titles = spark.createDataFrame(
        [(1, "01-Jan-1995"), (2, "9-Mar-1971"), (3, ""), (4, "01-Jan-1900"), (5, "1995-01-07"), (6, "x-y-2020-z"),
         (7, None)], "item_id bigint, release_date string")
    got = {r.item_id: (r.release_year, r.age) for r in features.title_ages(titles).collect()}
    assert got == {1: (1995, 21), 2: (1971, 45), 5: (7, 2009), 6: (2020, -4)}


@pytest.mark.parametrize("text,value", [
    (" 35 ", None), ("35", 35), ("+35", 35), ("-35", -35), ("2147483647", 2147483647), ("2147483648", None),
    ("٣٥", None), ("3.5", None), ("", None),
])
def test_parse_int32(spark, text, value):
    assert one_column(spark, [text]).select(C.parse_int32("s")).first()[0] == value


@pytest.mark.parametrize("text,value", [
    ("4.5", 4.5), ("9", 9.0), ("-1e2", -100.0), (".5", 0.5), ("4.", 4.0), ("NaN", None), ("five", None),
    ("1e999", None), ("Infinity", None),
])
def test_parse_finite_double(spark, text, value):
    assert one_column(spark, [text]).select(C.parse_finite_double("s")).first()[0] == value


def test_trim_control_removes_carriage_return_and_tabs(spark):
    assert one_column(spark, ["\t 12\r"]).select(C.trim_control("s")).first()[0] == "12"


def test_time_categories_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(881250949,), (951804000,), (0,), (None,)], "ts bigint")
        got = [tuple(r) for r in features.time_categories(df).select("rated_at", "hour", "iso_weekday", "day_part")
               .collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        (dt.datetime(1997, 12, 4, 15, 55, 49), 15, 4, "afternoon"),
        (dt.datetime(2000, 2, 29, 6, 0, 0), 6, 2, "morning"),
        (dt.datetime(1970, 1, 1, 0, 0, 0), 0, 4, "night"),
        (None, None, None, None),
    ]


def test_integer_calendar_helpers_match_timestamps(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 * 113 - 10**6).alias("ts"))
    rows = df.select("ts", C.utc_hour("ts").alias("h"), C.iso_weekday("ts").alias("d"),
                     C.utc_date("ts").alias("day")).collect()
    for r in rows:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.ts)
        assert (r.h, r.d, r.day) == (t.hour, t.isoweekday(), t.date())


def test_leading_token(spark):
    df = one_column(spark, ["  21\t5", "021 x", "", "   ", "a"])
    assert [r[0] for r in df.select(C.leading_token("s")).collect()] == ["21", "021", "", "", "a"]


def test_one_hot_codebook_is_alphabetical_and_complete(spark):
    members = spark.createDataFrame(
        [("writer",), ("artist",), ("writer",), ("doctor",), (None,), (" nurse",)], "occupation string")
    got = {r.occupation: (r.idx, r.vec) for r in features.one_hot_codebook(members, "occupation").collect()}
    assert got == {" nurse": (0, [1, 0, 0, 0]), "artist": (1, [0, 1, 0, 0]), "doctor": (2, [0, 0, 1, 0]),
                   "writer": (3, [0, 0, 0, 1])}
    encoded = features.one_hot_encode(members, "occupation", "i", "v").collect()
    assert all(sum(r.v) == (0 if r.occupation is None else 1) and len(r.v) == 4 for r in encoded)


def test_one_hot_of_empty_vocabulary(spark):
    members = spark.createDataFrame([(None,)], "occupation string")
    assert features.one_hot_codebook(members, "occupation").count() == 0


def test_a_final_line_break_is_part_of_the_text(spark):
    texts = spark.createDataFrame([("7\r",), ("7\n",)], "t string")
    got = texts.select(C.parse_digits_long("t"), C.parse_int32("t"), C.parse_finite_double("t"), C.release_year(F.concat(F.lit("1-2-"), "t"))).collect()
    assert all(value is None for row in got for value in row)
    assert spark.createDataFrame([("a||\r",)], "t string").select(C.split_fields("t", "|")).first()[0] == ["a", "", "\r"]
