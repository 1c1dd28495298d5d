"""Feed health jobs on small feeds made up for the test."""

import datetime as dt

from murmur.operators import feeds, pages
from murmur.sources import sinks
from murmur.sources.tables import SCHEMAS
from murmur.streaming import log
from tests.test_feeds_small import T0, iso, item, polls

MINUTE = dt.timedelta(minutes=1)


def test_video_feed_losses(spark):
    def ago(n):
        return iso(T0 - n * MINUTE)

    first = [item("fresh", "a", ago(1)), item("edge", "b", ago(5)), item("old", "c", ago(6)),
             item("future", "d", ago(-9)), item("old2", "e", ago(7)), item("cut", "f", ago(30)),
             item("undated", "g", None), item(None, "no id", ago(40))]
    # Listed again later, where it would no longer be fresh, or would be among the newest.
    second = [item("fresh", "a", ago(1)), item("twice", "old", ago(60)), item("twice", "new", ago(-10))]
    df = polls(spark, [(1, "v", T0, first), (2, "v", T0 + 10 * MINUTE, second), (3, "none", T0, []), (4, "null", T0, None)])
    assert [tuple(r) for r in feeds.video_feed_losses(df).collect()] == [("v", 8, 4, 2, 1, 1)]


def test_feed_sends_the_newer_of_two_listings(spark):
    subs = spark.createDataFrame([(1, "buses", "v", False, False, True, T0)], SCHEMAS["subscriptions"])
    listed = [item("c", "a older", iso(T0 - 9 * MINUTE)), item("c", "newer", iso(T0))]
    sent = feeds.video_feed_messages(polls(spark, [(1, "v", T0, listed)]), subs).collect()
    assert [r["comment"] for r in sent] == ["newer"]


def test_subscription_digest(spark):
    wanted = spark.createDataFrame([(1, "videos", "v", "buses"), (1, "news", "buses", "buses"), (2, "tweets", "x", "x")],
                                   "subscription_id bigint, feed string, match_key string, topic string")
    rows = [(1, "youtube", "m1", T0, "POSITIVE"), (1, "youtube", "m1", T0, "POSITIVE"),
            (1, "youtube", "m2", T0 + MINUTE, "NEUTRAL"), (1, "youtube", None, T0, "NEGATIVE"),
            (1, "Twitter", "t", T0, "POSITIVE")]
    scored = spark.createDataFrame(
        rows, "subscription_id bigint, source string, message_id string, event_time timestamp, sentiment string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in feeds.subscription_digest(wanted, scored).collect()}
    assert got == {(1, "videos"): ("buses", 4, 2, 2, 1, 1, 50.0, T0 + MINUTE),
                   (1, "news"): ("buses", 0, 0, 0, 0, 0, None, None),
                   (2, "tweets"): ("x", 0, 0, 0, 0, 0, None, None)}


def test_fetch_backlog(spark):
    cards = spark.createDataFrame(
        [("a", T0), ("a", T0 + MINUTE), ("a", T0 + MINUTE), ("b", T0), ("c", T0), ("", T0), (None, T0), ("C", T0)],
        "link string, fetched_at timestamp")
    landed = spark.createDataFrame(
        [("a", None, T0, None), ("a", None, T0 + MINUTE, None), ("b", None, T0, None), ("b", None, T0, "<p"),
         ("c", None, T0, ""), ("C", "word", T0, "<p>")], SCHEMAS["web_pages"])
    got = sorted(tuple(r) for r in pages.fetch_backlog(cards, landed).collect())
    assert got == [("C", 1, T0, T0, 0), ("a", 3, T0, T0 + MINUTE, 2)]


def test_kafka_rows(spark):
    df = spark.createDataFrame([("é", "k", 1)], "value string, id string, other int")
    assert [(bytes(r[0]), bytes(r[1])) for r in sinks.kafka_rows(df, key="id").collect()] == [("é".encode(), b"k")]
    assert sinks.kafka_rows(df).columns == ["value"]


def test_kafka_records_become_log_rows(spark):
    records = spark.createDataFrame([(b"k", bytearray(b"{}"), "topic", 3, 77, T0, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = log.log_rows(records)
    assert {c: rows.schema[c].dataType for c in rows.columns} == {f.name: f.dataType for f in SCHEMAS["msg_log"]}
    assert rows.first().asDict() == {"log_offset": 77, "log_partition": 3, "log_time": T0, "value": b"{}"}


def test_tweets_need_a_complete_subscription(spark):
    subs = spark.createDataFrame([(1, "bus", "v", False, True, False, T0), (2, "bus", "", False, True, False, T0),
                                  (3, "bus", None, False, True, False, T0)], SCHEMAS["subscriptions"])
    tweets = spark.createDataFrame([(1, "bus", 1, ("ann",), "late", T0, T0)], SCHEMAS["tweets"])
    assert [r["subscription_id"] for r in feeds.tweet_feed_messages(tweets, subs).collect()] == [1]
