"""Jobs without reference SQL, checked against brute-force versions: the page
jobs against the extractor run page by page in plain Python, routing and the
news feed against dictionaries built from those results, feeds_to_store
against SQL over the merged messages."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from murmur.functions import html as parser
from murmur.plans import feeds, pages, sql
from tests.compare import assert_same
from tests.conftest import duck


def _utc(t):
    if t is None:
        return None
    if getattr(t, "tzinfo", None) is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


@pytest.fixture(scope="module")
def landed(sf_dir):
    rows = pq.read_table(os.path.join(sf_dir, "web_pages.parquet")).to_pylist()
    cards, arts, comments = [], [], []
    for r in rows:
        url, kw, fetched, html = r["page_url"], r["keyword"], _utc(r["fetched_at"]), r["html"]
        if html is None:
            continue
        root = parser.parse(html)
        if kw is not None:
            for i, c in enumerate(parser.search_cards(root), 1):
                cards.append((url, fetched, kw, i, c["title"], c["date_text"], c["link"]))
        else:
            a = parser.article_fields(root)
            arts.append((url, fetched, a["title"], a["date_text"], a["tags"], a["body"]))
            for i, c in enumerate(parser.article_comments(root), 1):
                comments.append((url, fetched, i, c["comment_date"], c["comment_text"],
                                 c["reactions"]))
    return cards, arts, comments


def _bag(df, cols):
    return Counter(tuple(_utc(r[c]) for c in cols) for r in df.collect())


def test_page_jobs_match_page_by_page_parse(spark, sf_dir, landed):
    cards, arts, comments = landed
    assert _bag(pages.search_cards(spark, sf_dir), ["page_url", "fetched_at", "keyword",
                "card_position", "title", "date_text", "link"]) == Counter(cards)
    assert _bag(pages.extract_articles(spark, sf_dir), ["page_url", "fetched_at", "title",
                "date_text", "tags", "body"]) == Counter(arts)
    assert _bag(pages.article_comments(spark, sf_dir), ["page_url", "fetched_at", "position",
                "comment_date", "comment_text", "reactions"]) == Counter(comments)
    assert cards and arts and comments


def test_resolve_links_and_news_feed(spark, sf_dir, landed):
    cards, arts, _ = landed
    by_url = {}
    for a in arts:
        by_url.setdefault(a[0], []).append(a)
    want = Counter()
    for url, fetched, kw, pos, title, date_text, link in cards:
        for a in by_url.get(link, []) if link is not None else []:
            want[(url, fetched, pos, a[1], kw, title, link, a[2], a[3])] += 1
    cols = ["search_url", "search_fetched_at", "card_position", "article_fetched_at", "keyword",
            "card_title", "link", "title", "date_text"]
    assert _bag(pages.resolve_links(spark, sf_dir), cols) == want

    subs = pq.read_table(os.path.join(sf_dir, "subscriptions.parquet")).to_pylist()
    news_subs = [s for s in subs if s["news"] and s["keyword"]]
    dated = {(r["page_url"], _utc(r["fetched_at"])): r for r in
             pages.drop_invalid_dates(spark, sf_dir).collect()}
    expected = Counter()
    for url, fetched, kw, pos, title, date_text, link in cards:
        for a in by_url.get(link, []) if link is not None else []:
            d = dated.get((a[0], a[1]))
            if d is None:
                continue
            for s in news_subs:
                if s["keyword"] == kw:
                    expected[(s["subscription_id"], fetched, pos, a[1], "newsportal",
                              d["event_time"].strftime("%Y-%m-%d %H:%M:%S"), link,
                              a[2].strip(), kw, link)] += 1
    cols = ["subscription_id", "search_fetched_at", "card_position", "article_fetched_at",
            "source", "date", "videoId", "comment", "topic", "message_id"]
    assert _bag(feeds.news_feed_ingest(spark, sf_dir), cols) == expected


def test_route_subscriptions(spark, sf_dir, landed):
    cards, _, _ = landed
    con = duck(sf_dir)
    subs = con.execute(feeds.SUBSCRIPTION_FEEDS_SQL).fetchall()
    videos = set(con.execute(f"SELECT DISTINCT video_id, comment_id FROM ({feeds.VIDEO_COMMENTS_SQL}) "
                             "WHERE comment_id IS NOT NULL").fetchall())
    tweets = set(con.execute("SELECT DISTINCT search_query, CAST(tweet_id AS VARCHAR) FROM tweets")
                 .fetchall())
    news = {(c[2], c[6]) for c in cards if c[6] is not None}
    items = {"videos": videos, "tweets": tweets, "news": news}
    want = Counter()
    for sid, feed, key, topic in subs:
        for k, item in items[feed]:
            if k == key:
                want[(sid, feed, item, topic)] += 1
    got = _bag(feeds.route_subscriptions(spark, sf_dir), ["subscription_id", "feed", "item_id",
                                                           "topic"])
    assert got == want


def test_feeds_to_store_and_ingest(spark, sf_dir):
    import duckdb

    msgs = feeds.all_feed_messages(spark, sf_dir)
    parts = [feeds.video_messages(spark, sf_dir).count(), feeds.tweet_messages(spark, sf_dir).count(),
             feeds.news_messages(spark, sf_dir).count()]
    assert feeds.ingest_all_feeds(spark, sf_dir).count() == sum(parts) == msgs.count()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("m", msgs.toPandas())
    con.execute(f"CREATE VIEW lexicon AS SELECT * FROM read_parquet('{sf_dir}/lexicon.parquet')")
    expected = f"""
    WITH a AS (SELECT row_number() OVER () AS rid, *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS t,
                      {sql.tokens('comment')} AS toks
               FROM m WHERE comment IS NOT NULL
                        AND regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')),
    s AS (SELECT a.rid, count(l.word) AS matched, sum(l.score) AS score_sum
          FROM a, unnest(a.toks) AS u(w) LEFT JOIN lexicon l ON l.word = u.w GROUP BY a.rid)
    SELECT subscription_id, source, t AS event_time, CAST(t AS DATE) AS event_date,
           videoId AS item_id, message_id, comment, topic, array_to_string(toks, ' ') AS cleaned_comment,
           CASE WHEN coalesce(s.matched, 0) = 0 THEN 0.0
                ELSE CAST(s.score_sum AS DOUBLE) / (CAST(s.matched AS DOUBLE) * 100.0) END AS polarity,
           CASE WHEN coalesce(s.score_sum, 0) > 0 THEN 'POSITIVE'
                WHEN coalesce(s.score_sum, 0) = 0 THEN 'NEUTRAL' ELSE 'NEGATIVE' END AS sentiment
    FROM a LEFT JOIN s USING (rid) WHERE t IS NOT NULL
    """
    assert_same(feeds.feeds_to_store(spark, sf_dir), con, expected)
