"""Feed rules on small polls, tweets and posts built here (made-up ids and text)."""

import datetime as dt

from pyspark.sql import functions as F

from murmur.operators import feeds
from murmur.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def item(cid, text, published):
    return {"snippet": {"topLevelComment": {"id": cid, "snippet": {"textDisplay": text,
                                                                   "publishedAt": published}}}}


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def polls(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["video_polls"])


def test_latest_five_sorted_in_row(spark):
    base = T0 - dt.timedelta(minutes=30)
    items = [item(f"c{i}", f"t{i}", iso(base + dt.timedelta(minutes=i))) for i in range(8)]
    items.reverse()  # the API listed them oldest first
    items += [item("a0", "tie", iso(base + dt.timedelta(minutes=7))), item("z", None, None),
              item("bad", "x", "yesterday")]
    df = polls(spark, [(1, "v1", T0, items), (2, "v1", T0, []), (3, "v1", T0, None)])
    got = [(r["rank"], r["comment_id"]) for r in
           feeds.latest_comments(df).orderBy("poll_id", "rank").collect()]
    assert got == [(1, "a0"), (2, "c7"), (3, "c6"), (4, "c5"), (5, "c4")]
    assert feeds.video_comments(df).count() == 11


def test_freshness_bound(spark):
    fetched = dt.datetime(2024, 3, 1, 12, 5, 0)
    items = [item("old", "x", "2024-03-01T11:59:59Z"), item("edge", "x", "2024-03-01T12:00:00Z"),
             item("future", "x", "2024-03-01T12:06:00Z")]
    kept = feeds.filter_recent(feeds.video_comments(polls(spark, [(1, "v", fetched, items)])))
    assert sorted(r["comment_id"] for r in kept.collect()) == ["edge", "future"]


def test_first_sighting_and_stale_comments(spark):
    subs = spark.createDataFrame(
        [(10, "scooters", "v", False, False, True, T0), (11, "bikes", "v", False, False, True, T0),
         (12, "", "v", False, False, True, T0), (13, "x", "w", False, False, False, T0)],
        SCHEMAS["subscriptions"])
    fresh = item("fresh", "hello", iso(T0 - dt.timedelta(minutes=2)))
    stale = item("stale", "old", iso(T0 - dt.timedelta(minutes=6)))
    later = T0 + dt.timedelta(minutes=3)
    df = polls(spark, [(1, "v", T0, [fresh, stale]),
                       (2, "v", later, [fresh, stale, item("new", "n", iso(later))])])
    msgs = feeds.video_feed_messages(df, subs)
    got = sorted((r["subscription_id"], r["message_id"], r["topic"]) for r in msgs.collect())
    assert got == [(10, "fresh", "scooters"), (10, "new", "scooters"),
                   (11, "fresh", "bikes"), (11, "new", "bikes")]
    date = msgs.where("message_id = 'fresh'").first()["date"]
    assert date == (T0 - dt.timedelta(minutes=2)).strftime("%Y-%m-%d %H:%M:%S")


def test_post_ids_and_first_ten(spark):
    urls = ["https://s.example/p/12?x=1", "https://s.example/p/12/", "https://s.example/p/12?n=/a/b",
            "https://s.example/p/25#top"]
    comments = [{"id": str(i), "text": f"t{i}", "author": None if i == 0 else {"id": "a", "name": "n"}}
                for i in range(12)]
    rows = [(u, T0, comments) for u in urls] + [("https://s.example/p/9", T0, None)]
    df = spark.createDataFrame(rows, SCHEMAS["social_posts"])
    out = feeds.post_comments(df)
    ids = {r["post_url"]: r["post_id"] for r in out.select("post_url", "post_id").distinct().collect()}
    assert [ids[u] for u in urls] == ["12", "", "b", "25#top"]
    assert out.groupBy("post_url").count().agg(F.max("count")).first()[0] == 10
    first = out.where("position = 1").first()
    assert first["author_id"] is None and first["id"] == "0"


def test_tweet_cap_and_exact_ids(spark):
    big = 1794000000000000001
    rows = [(big + i, "q", i + 1, {"username": "u"}, f"c{i}", T0, T0) for i in range(25)]
    rows.append((big, "q", 3, None, "other request", T0, T0 + dt.timedelta(hours=1)))
    df = spark.createDataFrame(rows, SCHEMAS["tweets"])
    capped = feeds.cap_per_request(df)
    assert capped.count() == 21
    rec = feeds.tweet_records(df).where("content = 'other request'").first()
    assert rec["tweet_id"] == big and rec["username"] is None
    subs = spark.createDataFrame([(1, "q", "v", False, True, False, T0),
                                  (2, "Q", "v", False, True, False, T0)], SCHEMAS["subscriptions"])
    msgs = feeds.tweet_feed_messages(df, subs).collect()
    assert len(msgs) == 21 and {m["subscription_id"] for m in msgs} == {1}
    assert str(big) in {m["message_id"] for m in msgs}
