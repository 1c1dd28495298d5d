"""Every panel of the dashboard over a few comments made up for the test."""

import datetime as dt

import pytest

from murmur.plans import dashboard
from murmur.sources.tables import SCHEMAS, read_folder_stream
from murmur.streaming import store

WRITTEN = dt.datetime(2024, 3, 2)
STORE = [
    ("1", "youtube", "2024-03-01 10:05:00", "v1", "m1", "Good bus, good seat", "buses", "POSITIVE", 1, WRITTEN),
    ("2", "youtube", "2024-03-01 10:50:00", "v1", "m2", "late bus", "buses", "NEGATIVE", 1, WRITTEN),
    ("3", "Twitter", "2024-03-01 23:30:00", "t1", "t1", "parks", "parks", "NEUTRAL", 1, WRITTEN),
    ("4", "Twitter", "not a date", "t2", "t2", "good parks", "parks", "POSITIVE", 1, WRITTEN),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dashboard"))
    spark.createDataFrame(STORE, SCHEMAS["comment_store"]).write.parquet(folder + "/comment_store.parquet")
    return folder


def panels(snapshot):
    found = {}
    for r in snapshot.collect():
        found.setdefault(r["panel"], set()).add(
            tuple(v for v in r.asDict().values() if v is not None)[1:])
    return found


METRICS = {
    "summary": {("comments", 3.0), ("topics", 2.0), ("sources", 2.0)},
    "sentiment_distribution": {("POSITIVE", 1.0), ("NEGATIVE", 1.0), ("NEUTRAL", 1.0)},
    "source_distribution": {("youtube", 2.0), ("Twitter", 1.0)},
    "sentiment_by_topic": {("buses", 50.0), ("parks", 0.0)},
    "positive_share": {("youtube", dt.datetime(2024, 3, 1, 10), 50.0), ("Twitter", dt.datetime(2024, 3, 1, 23), 0.0)},
}
OTHERS = {
    "filter_choices": {("source", "youtube"), ("source", "Twitter"), ("topic", "buses"), ("topic", "parks"),
                       ("sentiment", "POSITIVE"), ("sentiment", "NEGATIVE"), ("sentiment", "NEUTRAL")},
    "date_bounds": {("first_time", dt.datetime(2024, 3, 1, 10, 5)), ("last_time", dt.datetime(2024, 3, 1, 23, 30))},
    "top_words": {("bus", 1, 2.0), ("good", 2, 2.0), ("late", 3, 1.0), ("parks", 4, 1.0), ("seat", 5, 1.0)},
    "top_words_by_topic": {("buses", "bus", 1, 2.0), ("buses", "good", 2, 2.0), ("buses", "late", 3, 1.0),
                           ("buses", "seat", 4, 1.0), ("parks", "parks", 1, 1.0)},
    "search": {("buses", "1", dt.datetime(2024, 3, 1, 10, 5), "Good bus, good seat")},
}


def test_every_panel(spark, base):
    assert panels(dashboard.dashboard_report(spark, base)) == METRICS | OTHERS


def test_filters_keep_all_choices(spark, base):
    got = panels(dashboard.dashboard_report(spark, base, topics=["parks"]))
    assert got["summary"] == {("comments", 1.0), ("topics", 1.0), ("sources", 1.0)}
    assert got["filter_choices"] == OTHERS["filter_choices"] and "search" not in got


def test_day_panel_is_cut_in_utc(spark, base, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        shares = dashboard.refresh(spark, base, str(tmp_path / "out"), grain="day").where("panel = 'positive_share'")
        days = {r[0] for r in shares.selectExpr("unix_timestamp(period)").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == {int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp())}


def test_panels_from_streamed_counts(spark, base, tmp_path):
    root, landed = str(tmp_path / "report"), read_folder_stream(spark, base + "/comment_store.parquet", "comment_store")
    store.start_report(landed, root, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    for folder in ("batches", "folded"):
        counts = store.read_report(spark, root)
        assert panels(dashboard.refresh_with_counts(spark, counts, base, str(tmp_path / folder))) == METRICS | OTHERS
        store.compact_report(spark, root)


def test_refreshes_keep_their_own_folders(spark, base, tmp_path):
    found = []
    for term in ("good", "no such comment"):  # the second call stands for a restarted job
        dashboard.refresh_forever(spark, base, str(tmp_path), 0, refreshes=1, on_refresh=lambda s: found.append(panels(s)), term=term)
    assert "search" in found[0] and "search" not in found[1] and len(list(tmp_path.glob("refresh=*"))) == 2


def test_metrics_agree_with_the_report(spark, sf_dir):
    from murmur.plans import report

    snapshot = dashboard.dashboard_report(spark, sf_dir)
    shares = {(r["grp"], r["period"]): round(r["value"], 9)
              for r in snapshot.where("panel = 'positive_share'").collect()}
    assert shares == {(r["source"], r["period"]): round(r["positive_percentage"], 9)
                      for r in report.positive_share(spark, sf_dir, "hour").collect()}
    topics = {r["grp"]: round(r["value"], 9) for r in snapshot.where("panel = 'sentiment_by_topic'").collect()}
    assert topics == {r["topic"]: round(r["positive_percentage"], 9)
                      for r in report.sentiment_by_topic(spark, sf_dir).collect()}
