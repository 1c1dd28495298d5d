"""Cleaning, scoring, labelling and date parsing on small rows built here."""

import datetime as dt

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from murmur.functions import dates, text
from murmur.functions.stopwords import ENGLISH_STOP_WORDS
from murmur.operators.sentiment import score_text

# A small test lexicon in hundredths (made up for the test).
LEXICON = [("good", 70), ("great", 80), ("love", 50), ("bad", -70), ("terrible", -100)]

CLEAN_CASES = [
    ("This is GREAT!!! @sam #terrible", "great", "POSITIVE"),
    ("not good", "good", "POSITIVE"),
    ("I don't love it", "dont love", "POSITIVE"),
    ("good and bad", "good bad", "NEUTRAL"),
    ("bad bad good", "bad bad good", "NEGATIVE"),
    ("well-made, 10/10", "wellmade", "NEUTRAL"),
    ("#cafés café", "caf", "NEUTRAL"),
    ("good great\n", "good great", "POSITIVE"),
    ("sam@example.com", "samcom", "NEUTRAL"),
    ("bad<br>https://a.io/x", "badbrhttpsaiox", "NEUTRAL"),
    ("فيلم رائع", "", "NEUTRAL"),
    ("", "", "NEUTRAL"),
    ("tab\tsep em line", "tab sep em line", "NEUTRAL"),
    (None, None, None),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, score int")


@pytest.mark.parametrize("extra", [0, 50_000])
def test_clean_score_label(spark, lexicon, extra):
    """Also with many more words than the comments use."""
    lexicon = lexicon.union(spark.range(extra).selectExpr("concat('zz', id)", "cast(id % 9 as int)"))
    rows = [(i, c) for i, (c, _, _) in enumerate(CLEAN_CASES)]
    df = spark.createDataFrame(rows, "id int, comment string")
    out = {r["id"]: r for r in score_text(df, lexicon).collect()}
    for i, (_, cleaned, label) in enumerate(CLEAN_CASES):
        assert out[i]["cleaned_comment"] == cleaned, CLEAN_CASES[i]
        assert out[i]["sentiment"] == label, CLEAN_CASES[i]
    assert out[0]["polarity"] == pytest.approx(0.8)
    assert out[3]["polarity"] == 0.0 and out[3]["matched"] == 2
    assert out[len(CLEAN_CASES) - 1]["polarity"] is None


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CLEAN_CASES], "comment string")
    once = df.select(text.clean_text("comment").alias("c"))
    twice = once.select(text.clean_text("c").alias("c2"), "c")
    for r in twice.collect():
        assert r["c"] == r["c2"]
        if r["c"]:
            assert set(r["c"]) <= set("abcdefghijklmnopqrstuvwxyz ")
            assert "  " not in r["c"] and r["c"] == r["c"].strip()


def test_stop_list_is_sparks():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_normalize_keeps_scripts(spark):
    df = spark.createDataFrame([("  Été ДОМ فيلم 🙂\t\n",), (None,)], "c string")
    got = [r[0] for r in df.select(text.normalize_text("c")).collect()]
    assert got == ["été дом فيلم 🙂", None]


def test_report_words(spark):
    df = spark.createDataFrame([("Hello, WORLD<br>été_1 فيلم 🙂",)], "c string")
    assert df.select(text.report_words("c")).first()[0] == ["hello", "worldbrété_1", "فيلم"]


def test_search(spark):
    df = spark.createDataFrame([("ÉTÉ",), ("good",), ("c++ (great",), (None,)], "c string")
    def hits(cond):
        return sorted(r[0] for r in df.where(cond).collect())
    assert hits(text.contains_regex("c", "été")) == ["ÉTÉ"]
    assert hits(text.contains_regex("c", "g..d")) == ["good"]
    assert hits(text.contains_literal("c", "(GREAT")) == ["c++ (great"]
    assert hits(text.contains_literal("c", "c++")) == ["c++ (great"]
    with pytest.raises(Exception):
        df.where(text.contains_regex("c", "(")).collect()


DATE_CASES = [
    ("2024-03-04 09:05:00", dt.datetime(2024, 3, 4, 9, 5)),
    ("2024-03-04T09:05:00Z", dt.datetime(2024, 3, 4, 9, 5)),
    ("2024-03-04T09:05:00.250Z", dt.datetime(2024, 3, 4, 9, 5, 0, 250000)),
    ("Monday 4 March 2024 - 09:05", dt.datetime(2024, 3, 4, 9, 5)),
    ("Sunday 4 March 2024 - 09:05", dt.datetime(2024, 3, 4, 9, 5)),
    ("Monday 31 February 2024 - 09:05", None),
    ("2024-02-31 10:00:00", None),
    (" 2024-03-04 09:05:00", None),
    ("2024-03-04 09:05:00 ", None),
    ("not available", None),
    ("", None),
    ("4 March 2024 - 09:05", None),
    ("31/02/2024 25:61", None),
    (None, None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = [r[0] for r in df.select(dates.parse_event_time("s")).collect()]
    assert got == [want for _, want in DATE_CASES]


def test_parsing_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-04 09:05:00",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(dates.format_utc(dates.parse_event_time("s")),
                        dates.utc_date(dates.parse_long_form(F.lit("Monday 4 March 2024 - 23:30")))
                        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == "2024-03-04 09:05:00"
    assert got[1] == dt.date(2024, 3, 4)


def test_zoned_parsing(spark):
    df = spark.createDataFrame([("2024-03-04 09:05:00",), ("Monday 4 March 2024 - 09:05",),
                                ("2024-03-04T09:05:00Z",), ("2024-02-31 10:00:00",),
                                ("2024-03-04 09:05:60",), ("Monday 31 February 2024 - 09:05",)],
                               "s string")
    got = [r[0] for r in df.select(dates.format_utc(dates.parse_event_time("s", "Africa/Casablanca")))
           .collect()]
    # Casablanca is UTC+1 in March 2024; the ISO text keeps its own zone.
    assert got == ["2024-03-04 08:05:00", "2024-03-04 08:05:00", "2024-03-04 09:05:00",
                   None, None, None]
    same = [r[0] for r in df.select(dates.parse_event_time("s", "Etc/UTC")).collect()]
    utc = [r[0] for r in df.select(dates.parse_event_time("s")).collect()]
    assert same == utc
