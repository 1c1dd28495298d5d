"""Report filters and panels on small rows built here."""

import datetime as dt

import pytest

from murmur.operators import report

SCHEMA = ("doc_id string, source string, event_time timestamp, event_date date, "
          "item_id string, message_id string, comment string, topic string, sentiment string")


def row(i, t, source="youtube", topic="a", sentiment="POSITIVE", comment="x"):
    return (str(i), source, t, t.date(), "v", str(i), comment, topic, sentiment)


@pytest.fixture(scope="module")
def rows(spark):
    data = [row(1, dt.datetime(2024, 1, 1, 0, 0)),
            row(2, dt.datetime(2024, 1, 2, 10, 0), sentiment="NEUTRAL"),
            row(3, dt.datetime(2024, 1, 2, 23, 59, 59), source=None, topic=None),
            row(4, dt.datetime(2024, 1, 3, 0, 0), sentiment="NEGATIVE"),
            row(5, dt.datetime(2024, 1, 3, 0, 0), sentiment=None, comment="pear fig pear fig kiwi")]
    return spark.createDataFrame(data, SCHEMA)


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_date_bounds_cover_whole_days(rows):
    assert ids(report.filter_date_range(rows, dt.date(2024, 1, 2), dt.date(2024, 1, 2))) == ["2", "3"]
    assert ids(report.filter_date_range(rows, None, dt.datetime(2024, 1, 2))) == ["1"]
    assert ids(report.filter_date_range(rows, dt.datetime(2024, 1, 2, 10), None)) == ["2", "3", "4", "5"]
    assert ids(report.filter_date_range(rows, dt.date(2024, 1, 3), dt.date(2024, 1, 1))) == []
    assert len(ids(report.filter_date_range(rows))) == 5


def test_facets(rows):
    assert len(ids(report.filter_facets(rows))) == 5
    assert ids(report.filter_facets(rows, sources=[])) == []
    assert ids(report.filter_facets(rows, sources=[None])) == ["3"]
    assert ids(report.filter_facets(rows, topics=["a"], sentiments=["POSITIVE", "NEUTRAL"])) == ["1", "2"]


def test_panels(rows):
    m = report.summary_metrics(rows).first()
    assert (m["comments"], m["topics"], m["sources"]) == (5, 1, 1)
    dist = {r["sentiment"]: r["count"] for r in report.sentiment_distribution(rows).collect()}
    assert dist == {"POSITIVE": 2, "NEUTRAL": 1, "NEGATIVE": 1, None: 1}
    assert sum(r["count"] for r in report.source_distribution(rows).collect()) == 5
    share = report.positive_share(rows, "day").collect()
    by_day = {r["period"].date(): r for r in share}
    assert by_day[dt.date(2024, 1, 2)]["positive_percentage"] == 0.0
    assert by_day[dt.date(2024, 1, 1)]["positive_percentage"] == 100.0
    for r in share:
        assert 0 <= r["positive_percentage"] <= 100
        assert r["negative"] is not None


def test_top_words_ties(rows):
    top = report.top_words(rows.where("doc_id = '5'"), 2).collect()
    assert [(r["rank"], r["word"], r["count"]) for r in top] == [(1, "fig", 2), (2, "pear", 2)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    m = report.summary_metrics(empty).first()
    assert (m["comments"], m["topics"], m["sources"]) == (0, 0, 0)
    b = report.date_bounds(empty).collect()
    assert len(b) == 1 and b[0]["first_time"] is None
