"""Jobs that turn landed feed payloads into messages.

Each job takes ``(spark, base_dir)`` and reads the landed tables it needs
(``video_polls``, ``tweets``, ``web_pages``, ``social_posts``,
``subscriptions``, ``lexicon``) under ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import dates
from murmur.operators import feeds as ops
from murmur.operators import pages as page_ops
from murmur.operators.sentiment import enrich
from murmur.plans import sql
from murmur.session import run_dir
from murmur.sources import sinks
from murmur.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ----------------------------------------------------------------- videos

def video_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per top-level comment of each landed comment-API poll, publish time parsed."""
    return ops.video_comments(_t(spark, base_dir, "video_polls"))


def latest_comments(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` newest dated comments of each poll, as the API would list them by time."""
    return ops.latest_comments(_t(spark, base_dir, "video_polls"), n)


def unseen_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each polled comment once, at its first poll, unless the store already holds it."""
    return ops.unseen_comments(_t(spark, base_dir, "video_polls"),
                               _t(spark, base_dir, "comment_store"))


def filter_recent(spark: SparkSession, base_dir: str, limit: str = "5 minutes") -> DataFrame:
    """Polled comments published at most ``limit`` before the poll; later times pass."""
    comments = ops.video_comments(_t(spark, base_dir, "video_polls"))
    return ops.filter_recent(comments, limit).drop("published_at")


def video_feed_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, how many comments the feed sends and how many it loses, by cause."""
    return ops.video_feed_losses(_t(spark, base_dir, "video_polls"))


# ----------------------------------------------------------------- tweets

def tweet_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed tweet search results as id, username, content and time; ids stay exact."""
    return ops.tweet_records(_t(spark, base_dir, "tweets"))


def cap_per_request(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` results of each tweet search, in the provider's order."""
    return ops.cap_per_request(_t(spark, base_dir, "tweets"), limit)


# ----------------------------------------------------------------- subscriptions

def subscription_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per enabled feed of each complete subscription, with its match key."""
    return ops.subscription_feeds(_t(spark, base_dir, "subscriptions"))


def route_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed items of each subscription's enabled feeds."""
    cards = page_ops.search_cards(page_ops.parse_pages(_t(spark, base_dir, "web_pages"), search=True))
    return ops.route_subscriptions(_t(spark, base_dir, "subscriptions"),
                                   _t(spark, base_dir, "video_polls"),
                                   _t(spark, base_dir, "tweets"), cards)


# ----------------------------------------------------------------- messages per feed

def _publish(rows: DataFrame, out_dir: str, kafka: tuple[str, str] | None) -> None:
    messages = ops.with_json_value(rows)
    if kafka:
        sinks.publish_to_kafka(messages, *kafka)
    else:
        sinks.write_json_lines(messages, out_dir)


def video_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video comments as envelope messages for subscribed videos."""
    return ops.video_feed_messages(_t(spark, base_dir, "video_polls"),
                                   _t(spark, base_dir, "subscriptions"))


def tweet_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweets as envelope messages per subscription with tweets on."""
    return ops.tweet_feed_messages(_t(spark, base_dir, "tweets"),
                                   _t(spark, base_dir, "subscriptions"))


def news_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Found articles with a valid date as envelope messages per news subscription."""
    pages = _t(spark, base_dir, "web_pages")
    return ops.news_feed_messages(page_ops.search_cards(page_ops.parse_pages(pages, search=True)),
                                  page_ops.extract_articles(page_ops.parse_pages(pages, search=False)),
                                  _t(spark, base_dir, "subscriptions"))


def _ingest(spark: SparkSession, rows: DataFrame, job: str, out_dir: str | None,
            kafka: tuple[str, str] | None) -> DataFrame:
    """Write ``rows`` and publish them to a JSON-lines folder, or to the log where
    ``kafka`` names (servers, topic)."""
    path = out_dir or run_dir(spark, job)
    sinks.write_table(rows, path + "/rows")
    written = spark.read.parquet(path + "/rows")
    _publish(written, path + "/messages", kafka)
    return written


def video_feed_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      kafka: tuple[str, str] | None = None) -> DataFrame:
    """Video comment messages for subscribed videos, published as JSON."""
    return _ingest(spark, video_messages(spark, base_dir), "video_feed", out_dir, kafka)


def tweet_feed_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      kafka: tuple[str, str] | None = None) -> DataFrame:
    """Tweet messages per subscription, published as JSON."""
    return _ingest(spark, tweet_messages(spark, base_dir), "tweet_feed", out_dir, kafka)


def news_feed_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     kafka: tuple[str, str] | None = None) -> DataFrame:
    """Article messages per subscription, published as JSON."""
    return _ingest(spark, news_messages(spark, base_dir), "news_feed", out_dir, kafka)


def all_feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of the three feeds' messages in the shared envelope, duplicates kept."""
    return (ops.envelope_rows(video_messages(spark, base_dir))
            .unionByName(ops.envelope_rows(tweet_messages(spark, base_dir)))
            .unionByName(ops.envelope_rows(news_messages(spark, base_dir))))


def ingest_all_feeds(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     kafka: tuple[str, str] | None = None) -> DataFrame:
    """Merge every feed into one message set and publish it to the log."""
    return _ingest(spark, all_feed_messages(spark, base_dir), "all_feeds", out_dir, kafka)


def _scored_messages(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """The feeds' messages that have a comment and a date, cleaned, scored and labelled.

    All messages are written under ``path`` first, so that pages are parsed once
    and nothing is held in memory; those left out go to ``path``/rejects with
    reason ``no_comment`` or ``bad_date``.
    """
    reason = (F.when(F.col("comment").isNull(), F.lit("no_comment"))
              .when(F.col("event_time").isNull(), F.lit("bad_date")))
    dated = all_feed_messages(spark, base_dir).withColumn("event_time", dates.parse_canonical("date"))
    sinks.write_table(dated.withColumn("reason", reason), path + "/messages")
    messages = spark.read.parquet(path + "/messages")
    sinks.write_table(messages.where(F.col("reason").isNotNull()), path + "/rejects")
    return enrich(messages.where(F.col("reason").isNull()), _t(spark, base_dir, "lexicon"))


def feeds_to_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """From landed feeds straight to the scored comment table, partitioned by event date."""
    path = out_dir or run_dir(spark, "feeds_to_store")
    columns = ["subscription_id", "source", "event_time", "event_date", "item_id", "message_id",
               "comment", "topic", "cleaned_comment", "polarity", "sentiment"]
    scored = (_scored_messages(spark, base_dir, path)
              .withColumn("event_date", dates.utc_date("event_time"))
              .withColumnRenamed("videoId", "item_id").select(*columns))
    sinks.overwrite_partitions(scored, path + "/comments", ["event_date"])
    return spark.read.parquet(path + "/comments").select(*columns)


def subscription_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each subscription got from each of its feeds, also from those that brought nothing."""
    scored = _scored_messages(spark, base_dir, run_dir(spark, "subscription_digest"))
    return ops.subscription_digest(subscription_feeds(spark, base_dir), scored)


# ----------------------------------------------------------------- social posts

def post_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten comments of each landed social post, flattened, keyed by post id."""
    return ops.post_comments(_t(spark, base_dir, "social_posts"))


def post_comment_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post, the number of comments and of each lexicon label."""
    return ops.post_label_counts(_t(spark, base_dir, "social_posts"), _t(spark, base_dir, "lexicon"))


# ----------------------------------------------------------------- reference SQL

_VIDEO_ROWS = f"""
SELECT poll_id, CAST(pos AS INTEGER) AS position, video_id, {sql.utc('fetched_at')} AS fetched_at,
       it.snippet.topLevelComment.id AS comment_id,
       it.snippet.topLevelComment.snippet.textDisplay AS text,
       it.snippet.topLevelComment.snippet.publishedAt AS published_at,
       {sql.iso_time('it.snippet.topLevelComment.snippet.publishedAt')} AS published_time
FROM (SELECT poll_id, video_id, fetched_at, unnest(items) AS it,
             generate_subscripts(items, 1) AS pos FROM video_polls)
"""

VIDEO_COMMENTS_SQL = _VIDEO_ROWS

_LATEST = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY poll_id ORDER BY published_time DESC,
                                    comment_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({_VIDEO_ROWS}) WHERE published_time IS NOT NULL)
WHERE rank <= 5
"""

LATEST_COMMENTS_SQL = f"""
SELECT poll_id, rank, video_id, fetched_at, comment_id, text, published_time FROM ({_LATEST})
"""

UNSEEN_COMMENTS_SQL = f"""
SELECT video_id, comment_id, poll_id, fetched_at, text, published_time FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, comment_id
                               ORDER BY fetched_at, poll_id, position) AS rn
  FROM ({_VIDEO_ROWS}) WHERE comment_id IS NOT NULL) v
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM comment_store s
                             WHERE s.source = 'youtube' AND s.message_id = v.comment_id)
"""

FILTER_RECENT_SQL = f"""
SELECT poll_id, position, video_id, fetched_at, comment_id, text, published_time
FROM ({_VIDEO_ROWS})
WHERE published_time IS NOT NULL AND published_time >= fetched_at - INTERVAL 5 MINUTE
"""

TWEET_RECORDS_SQL = f"""
SELECT search_query, {sql.utc('fetched_at')} AS fetched_at, position, tweet_id,
       "user".username AS username, raw_content AS content, {sql.utc('created_at')} AS created_at
FROM tweets
"""

CAP_PER_REQUEST_SQL = f"""
SELECT search_query, {sql.utc('fetched_at')} AS fetched_at, position, tweet_id, raw_content
FROM tweets
QUALIFY row_number() OVER (PARTITION BY search_query, fetched_at ORDER BY position, tweet_id) <= 20
"""

SUBSCRIPTION_FEEDS_SQL = """
WITH s AS (SELECT * FROM subscriptions WHERE keyword IS NOT NULL AND keyword <> ''
           AND video_id IS NOT NULL AND video_id <> '')
SELECT subscription_id, 'videos' AS feed, video_id AS match_key, keyword AS topic
FROM s WHERE videos
UNION ALL SELECT subscription_id, 'tweets', keyword, keyword FROM s WHERE tweets
UNION ALL SELECT subscription_id, 'news', keyword, keyword FROM s WHERE news
"""

VIDEO_FEED_INGEST_SQL = f"""
WITH firsts AS (
  SELECT * FROM ({_LATEST}) WHERE comment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, comment_id ORDER BY fetched_at, poll_id) = 1),
fresh AS (SELECT * FROM firsts WHERE published_time >= fetched_at - INTERVAL 5 MINUTE)
SELECT s.subscription_id, f.comment_id AS message_id, 'youtube' AS source,
       strftime(f.published_time, '%Y-%m-%d %H:%M:%S') AS date, f.video_id AS videoId,
       f.text AS comment, s.keyword AS topic
FROM fresh f JOIN subscriptions s ON s.video_id = f.video_id
WHERE s.videos AND s.keyword IS NOT NULL AND s.keyword <> ''
"""

TWEET_FEED_INGEST_SQL = f"""
SELECT s.subscription_id, {sql.utc('t.fetched_at')} AS fetched_at, t.position,
       'Twitter' AS source, strftime({sql.utc('t.created_at')}, '%Y-%m-%d %H:%M:%S') AS date,
       CAST(t.tweet_id AS VARCHAR) AS videoId, t.raw_content AS comment, s.keyword AS topic,
       CAST(t.tweet_id AS VARCHAR) AS message_id
FROM tweets t JOIN subscriptions s ON s.keyword = t.search_query
WHERE s.tweets AND s.keyword <> '' AND s.video_id <> '' AND t.position BETWEEN 1 AND 20
"""

POST_FEED_INGEST_SQL = f"""
SELECT post_url, {sql.utc('fetched_at')} AS fetched_at, CAST(pos AS INTEGER) AS position,
       split_part(split_part(post_url, '/', -1), '?', 1) AS post_id,
       c.id AS id, c.text AS text, c.author.id AS author_id, c.author.name AS author_name
FROM (SELECT post_url, fetched_at, unnest(comments_full[1:10]) AS c,
             generate_subscripts(comments_full[1:10], 1) AS pos FROM social_posts)
"""

POST_COMMENT_SENTIMENT_SQL = f"""
WITH c AS (SELECT post_url, fetched_at, position, post_id, text, {sql.tokens('text')} AS toks
           FROM ({POST_FEED_INGEST_SQL})),
s AS (SELECT c.post_url, c.fetched_at, c.position, sum(l.score) AS score_sum
      FROM c, unnest(c.toks) AS u(w) LEFT JOIN lexicon l ON l.word = u.w
      GROUP BY c.post_url, c.fetched_at, c.position),
lab AS (SELECT c.*, CASE WHEN c.text IS NULL THEN NULL
                         WHEN coalesce(s.score_sum, 0) > 0 THEN 'POSITIVE'
                         WHEN coalesce(s.score_sum, 0) = 0 THEN 'NEUTRAL'
                         ELSE 'NEGATIVE' END AS label
        FROM c LEFT JOIN s USING (post_url, fetched_at, position))
SELECT post_url, fetched_at, any_value(post_id) AS post_id, CAST(count(*) AS BIGINT) AS comments,
       CAST(count(*) FILTER (WHERE label = 'POSITIVE') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE label = 'NEUTRAL') AS BIGINT) AS neutral,
       CAST(count(*) FILTER (WHERE label = 'NEGATIVE') AS BIGINT) AS negative
FROM lab GROUP BY post_url, fetched_at
"""

VIDEO_FEED_LOSSES_SQL = f"""
WITH c AS (SELECT video_id, comment_id, bool_or(published_time IS NOT NULL) AS dated
           FROM ({_VIDEO_ROWS}) WHERE comment_id IS NOT NULL GROUP BY video_id, comment_id),
k AS (SELECT video_id, comment_id, published_time >= fetched_at - INTERVAL 5 MINUTE AS fresh
      FROM ({_LATEST}) WHERE comment_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY video_id, comment_id
                                 ORDER BY fetched_at, poll_id, published_time DESC) = 1)
SELECT video_id, count(*) AS comments, count(*) FILTER (WHERE fresh) AS sent,
       count(*) FILTER (WHERE NOT fresh) AS stale,
       count(*) FILTER (WHERE dated AND fresh IS NULL) AS cut,
       count(*) FILTER (WHERE NOT dated) AS undated
FROM c LEFT JOIN k USING (video_id, comment_id) GROUP BY video_id
"""
