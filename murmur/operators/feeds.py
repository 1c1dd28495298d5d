"""Landed feed payloads to messages: video polls, tweet searches, subscriptions
and social posts.

Comments of one poll and of one post arrive in one row (an array), so
per-poll and per-post work (newest five, first ten, labels per post) is done
inside the row with array functions, with no shuffle. Cross-row rules (first
sighting of a comment, routing to subscriptions) are aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import dates, envelope, text
from murmur.operators.joins import broadcast_if_small
from murmur.operators.sentiment import score_text

MESSAGE_COLUMNS = ["source", "date", "videoId", "comment", "topic", "message_id"]


# ----------------------------------------------------------------- video polls

def _comment_struct(item: Column) -> Column:
    c = item.getField("snippet").getField("topLevelComment")
    published = c.getField("snippet").getField("publishedAt")
    return F.struct(c.getField("id").alias("comment_id"),
                    c.getField("snippet").getField("textDisplay").alias("text"),
                    published.alias("published_at"),
                    dates.parse_iso_z(published).alias("published_time"))


def video_comments(polls: DataFrame) -> DataFrame:
    """One row per element of each poll's item list; position is 1-based."""
    return polls.select("poll_id", "video_id", "fetched_at",
                        F.posexplode("items").alias("pos", "item")).select(
        "poll_id", (F.col("pos") + 1).cast("int").alias("position"), "video_id", "fetched_at",
        _comment_struct(F.col("item")).alias("c")).select(
        "poll_id", "position", "video_id", "fetched_at", "c.comment_id", "c.text",
        "c.published_at", "c.published_time")


def _newest_first(left: Column, right: Column) -> Column:
    lt, rt = left.getField("published_time"), right.getField("published_time")
    li, ri = left.getField("comment_id"), right.getField("comment_id")
    return (F.when(lt > rt, -1).when(lt < rt, 1)
            .when(li.isNull() & ri.isNull(), 0).when(li.isNull(), 1).when(ri.isNull(), -1)
            .when(li < ri, -1).when(li > ri, 1).otherwise(0))


def newest_per_poll(polls: DataFrame, n: int = 5) -> DataFrame:
    """Adds ``newest``: the poll's ``n`` newest dated comments, newest first
    (ties by comment id). Sorting happens inside each row."""
    dated = F.filter(F.transform("items", _comment_struct),
                     lambda c: c.getField("published_time").isNotNull())
    return polls.withColumn("newest", F.slice(F.array_sort(dated, _newest_first), 1, int(n)))


def latest_comments(polls: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest comments of each poll, ranked from 1."""
    top = newest_per_poll(polls, n)
    return top.select("poll_id", "video_id", "fetched_at",
                      F.posexplode("newest").alias("pos", "c")).select(
        "poll_id", (F.col("pos") + 1).cast("int").alias("rank"), "video_id", "fetched_at",
        "c.comment_id", "c.text", "c.published_time")


def first_sightings(comments: DataFrame, order: list[str], keys: list[str],
                    values: list[str]) -> DataFrame:
    """For each key, the row that comes first in ``order`` (ascending).

    ``min`` over a struct led by the order columns: one aggregation with
    map-side combining, so a comment repeated in many polls costs little.
    """
    rest = [c for c in values if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (comments.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, *[F.col("_first." + c).alias(c) for c in order + rest]))


def unseen_comments(polls: DataFrame, store: DataFrame) -> DataFrame:
    """Each polled comment once, at its first poll, unless the store holds it."""
    rows = video_comments(polls).where(F.col("comment_id").isNotNull())
    first = first_sightings(rows, ["fetched_at", "poll_id", "position"],
                            ["video_id", "comment_id"], ["text", "published_time"])
    # Repeated store rows of one message collapse map-side before the shuffle,
    # so a message stored many times is not a hot key of the anti-join.
    seen = (store.where(F.col("source") == "youtube")
            .select(F.col("message_id").alias("comment_id")).where(F.col("comment_id").isNotNull())
            .distinct())
    return (first.join(seen, "comment_id", "left_anti")
            .select("video_id", "comment_id", "poll_id", "fetched_at", "text", "published_time"))


def filter_recent(comments: DataFrame, limit: str = "5 minutes") -> DataFrame:
    """Comments published at most ``limit`` before their poll (inclusive);
    later and future times pass, undated ones do not."""
    bound = F.col("fetched_at") - F.expr(f"INTERVAL {limit}")
    return comments.where(F.col("published_time").isNotNull()
                          & (F.col("published_time") >= bound))


# ----------------------------------------------------------------- tweets

def tweet_records(tweets: DataFrame) -> DataFrame:
    """Tweets projected to id, username, content and time; ids stay exact."""
    return tweets.select("search_query", "fetched_at", "position", "tweet_id",
                         F.col("user.username").alias("username"),
                         F.col("raw_content").alias("content"), "created_at")


def cap_per_request(tweets: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` results of each search (search_query, fetched_at), by
    position then tweet id. A search holds a few dozen rows, so its window
    partition is small whatever the data size."""
    from pyspark.sql import Window

    w = Window.partitionBy("search_query", "fetched_at").orderBy("position", "tweet_id")
    return (tweets.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= int(limit))
            .select("search_query", "fetched_at", "position", "tweet_id", "raw_content"))


# ----------------------------------------------------------------- subscriptions

def _non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def subscription_feeds(subs: DataFrame) -> DataFrame:
    """One row per enabled feed of each complete subscription (keyword and video
    id both present): videos match on video id, tweets and news on keyword."""
    valid = subs.where(_non_empty("keyword") & _non_empty("video_id"))
    feeds = F.array(
        F.struct(F.lit("videos").alias("feed"), F.col("videos").alias("on"),
                 F.col("video_id").alias("match_key")),
        F.struct(F.lit("tweets").alias("feed"), F.col("tweets").alias("on"),
                 F.col("keyword").alias("match_key")),
        F.struct(F.lit("news").alias("feed"), F.col("news").alias("on"),
                 F.col("keyword").alias("match_key")),
    )
    return (valid.select("subscription_id", F.col("keyword").alias("topic"),
                         F.explode(feeds).alias("f"))
            .where(F.col("f.on") == F.lit(True))
            .select("subscription_id", "f.feed", "f.match_key", "topic"))


def route_items(feeds: DataFrame, items: DataFrame) -> DataFrame:
    """Join (feed, key, item_id) items to subscription feeds; each subscription
    gets its own copy. The subscription side is a small dimension."""
    subs = broadcast_if_small(feeds.withColumnRenamed("match_key", "key"))
    return (items.join(subs, ["feed", "key"])
            .select("subscription_id", "feed", "item_id", "topic"))


def video_items(polls: DataFrame) -> DataFrame:
    return (video_comments(polls).where(F.col("comment_id").isNotNull())
            .select(F.lit("videos").alias("feed"), F.col("video_id").alias("key"),
                    F.col("comment_id").alias("item_id")))


def tweet_items(tweets: DataFrame) -> DataFrame:
    return tweets.select(F.lit("tweets").alias("feed"), F.col("search_query").alias("key"),
                         F.col("tweet_id").cast("string").alias("item_id"))


def news_items(cards: DataFrame) -> DataFrame:
    return (cards.where(F.col("link").isNotNull())
            .select(F.lit("news").alias("feed"), F.col("keyword").alias("key"),
                    F.col("link").alias("item_id")))


def route_subscriptions(subs: DataFrame, polls: DataFrame, tweets: DataFrame,
                        cards: DataFrame) -> DataFrame:
    """Landed items of each subscription's enabled feeds, one row per
    (subscription, feed, item)."""
    items = (video_items(polls).unionByName(tweet_items(tweets))
             .unionByName(news_items(cards)).distinct())
    return route_items(subscription_feeds(subs), items)


def _feed_subscribers(subs: DataFrame, switch: str, key: str) -> DataFrame:
    return broadcast_if_small(
        subs.where((F.col(switch) == F.lit(True)) & _non_empty("keyword"))
        .select("subscription_id", F.col(key).alias("_key"), F.col("keyword").alias("topic")))


def video_feed_messages(polls: DataFrame, subs: DataFrame, n: int = 5,
                        limit: str = "5 minutes") -> DataFrame:
    """Video comments as messages for subscribed videos.

    Per poll the ``n`` newest dated comments; a comment counts once, at the
    earliest poll of its video that keeps it, and only if it is fresh at that
    poll; then every matching subscription gets it once.
    """
    top = latest_comments(polls, n).where(F.col("comment_id").isNotNull())
    first = first_sightings(top, ["fetched_at", "poll_id", "rank"], ["video_id", "comment_id"],
                            ["text", "published_time"])
    fresh = filter_recent(first, limit)
    subscribers = _feed_subscribers(subs, "videos", "video_id")
    routed = fresh.join(subscribers, fresh["video_id"] == subscribers["_key"])
    return routed.select(
        "subscription_id", F.col("comment_id").alias("message_id"),
        F.lit("youtube").alias("source"), dates.format_utc("published_time").alias("date"),
        F.col("video_id").alias("videoId"), F.col("text").alias("comment"), "topic")


def video_feed_losses(polls: DataFrame, n: int = 5, limit: str = "5 minutes") -> DataFrame:
    """Per video, how many of its comments the feed sends, and why it loses the others.

    The rules are those of :func:`video_feed_messages` without subscriptions:
    ``sent`` or ``stale`` is decided at the first poll that has the comment
    among its ``n`` newest, ``cut`` comments never are, ``undated`` ones have no
    publish time in any poll. The polls are read once; each comment's
    sightings are combined before the shuffle.
    """
    stale_before = F.col("fetched_at") - F.expr(f"INTERVAL {limit}")
    seen = F.transform("items", lambda item: F.struct(
        _comment_struct(item).getField("comment_id").alias("comment_id"),
        _comment_struct(item).getField("published_time").isNotNull().alias("dated"),
        F.lit(None).cast("boolean").alias("stale")))
    kept = F.transform("newest", lambda c: F.struct(
        c.getField("comment_id").alias("comment_id"), F.lit(True).alias("dated"),
        (c.getField("published_time") < stale_before).alias("stale")))
    sightings = newest_per_poll(polls, n).select(
        "video_id", "fetched_at", "poll_id", F.inline(F.concat(seen, kept)))
    first = F.min(F.when(F.col("stale").isNotNull(), F.struct("fetched_at", "poll_id", "stale")))
    comments = (sightings.where(F.col("comment_id").isNotNull()).groupBy("video_id", "comment_id")
                .agg(F.max("dated").alias("dated"), first.getField("stale").alias("stale")))
    return comments.groupBy("video_id").agg(
        F.count("*").alias("comments"),
        F.count_if(~F.col("stale")).alias("sent"),
        F.count_if("stale").alias("stale"),
        F.count_if(F.col("dated") & F.col("stale").isNull()).alias("cut"),
        F.count_if(~F.col("dated")).alias("undated"))


def tweet_feed_messages(tweets: DataFrame, subs: DataFrame, limit: int = 20) -> DataFrame:
    """Tweets as messages for each complete subscription (keyword and video id
    present) with tweets on; positions 1..``limit`` of each search, topic set to
    the keyword, no de-duplication."""
    kept = tweets.where(F.col("position").between(1, int(limit)))
    subscribers = _feed_subscribers(subs.where(_non_empty("video_id")), "tweets", "keyword")
    routed = kept.join(subscribers, kept["search_query"] == subscribers["_key"])
    tid = F.col("tweet_id").cast("string")
    return routed.select(
        "subscription_id", "fetched_at", "position", F.lit("Twitter").alias("source"),
        dates.format_utc("created_at").alias("date"), tid.alias("videoId"),
        F.col("raw_content").alias("comment"), "topic", tid.alias("message_id"))


def news_feed_messages(cards: DataFrame, articles: DataFrame, subs: DataFrame,
                       zone: str = "UTC") -> DataFrame:
    """Found articles with a valid date as messages, titled text, for
    subscriptions with news on; article times are read in ``zone``."""
    from murmur.operators.pages import drop_invalid_dates

    dated = drop_invalid_dates(articles, zone).select(
        F.col("page_url").alias("link"), F.col("fetched_at").alias("article_fetched_at"),
        "event_time", "title")
    linked = (cards.where(F.col("link").isNotNull())
              .select("keyword", F.col("fetched_at").alias("search_fetched_at"),
                      "card_position", "link")
              .join(dated, "link"))
    subscribers = _feed_subscribers(subs, "news", "keyword")
    routed = linked.join(subscribers, linked["keyword"] == subscribers["_key"])
    return routed.select(
        "subscription_id", "search_fetched_at", "card_position", "article_fetched_at",
        F.lit("newsportal").alias("source"), dates.format_utc("event_time").alias("date"),
        F.col("link").alias("videoId"), text.strip_ws("title").alias("comment"), "topic",
        F.col("link").alias("message_id"))


def envelope_rows(df: DataFrame) -> DataFrame:
    """The shared envelope columns with the subscription id."""
    return df.select("subscription_id", *MESSAGE_COLUMNS)


FEED_SOURCES = {"videos": "youtube", "tweets": "Twitter", "news": "newsportal"}


def subscription_digest(feeds: DataFrame, scored: DataFrame) -> DataFrame:
    """What each subscription feed brought: messages, labels and the last message's time.

    ``feeds`` are :func:`subscription_feeds` rows, ``scored`` messages with
    ``subscription_id``, ``source``, ``event_time`` and ``sentiment``. Messages
    are counted before the join, so only one row a feed is joined.
    """
    found = scored.groupBy("subscription_id", "source").agg(
        F.count("*").alias("messages"), F.countDistinct("message_id").alias("distinct_messages"),
        *[F.count_if(F.col("sentiment") == name).alias(name.lower())
          for name in ("POSITIVE", "NEUTRAL", "NEGATIVE")],
        F.max("event_time").alias("last_time"))
    source = F.create_map(*[F.lit(x) for pair in FEED_SOURCES.items() for x in pair])[F.col("feed")]
    counts = ["messages", "distinct_messages", "positive", "neutral", "negative"]
    return (feeds.withColumn("source", source).join(found, ["subscription_id", "source"], "left")
            .select("subscription_id", "feed", "topic",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    (F.col("positive") / F.col("messages") * 100).alias("positive_percentage"),
                    "last_time"))


def with_json_value(df: DataFrame) -> DataFrame:
    """Adds ``value``: the UTF-8 JSON envelope with every field (and the
    subscription id when present), nulls written as JSON null."""
    names = (["subscription_id"] if "subscription_id" in df.columns else []) + MESSAGE_COLUMNS
    return df.withColumn("value", envelope.encode_fields(**{c: c for c in names}))


# ----------------------------------------------------------------- social posts

def post_id(url: Column) -> Column:
    """Text after the last '/', cut before the first '?'."""
    return F.substring_index(F.substring_index(url, "/", -1), "?", 1)


def flatten_struct(c: Column, dtype, prefix: str = "", sep: str = "_") -> list[Column]:
    """One column per leaf of a struct, named by its path joined with ``sep``.

    Built by walking the schema, so any comment shape flattens; arrays and
    maps stay as they are.
    """
    from pyspark.sql import types as T

    cols = []
    for field in dtype.fields:
        name = prefix + sep + field.name if prefix else field.name
        child = c.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            cols += flatten_struct(child, field.dataType, name, sep)
        else:
            cols.append(child.alias(name))
    return cols


def post_comments(posts: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` comments of each post, fields flattened with '_'
    (a null author gives null author fields)."""
    element = posts.schema["comments_full"].dataType.elementType
    exploded = posts.select("post_url", "fetched_at", post_id(F.col("post_url")).alias("post_id"),
                            F.posexplode(F.slice("comments_full", 1, int(limit))).alias("pos", "c"))
    return exploded.select("post_url", "fetched_at",
                           (F.col("pos") + 1).cast("int").alias("position"), "post_id",
                           *flatten_struct(F.col("c"), element))


def post_label_counts(posts: DataFrame, lexicon: DataFrame, limit: int = 10) -> DataFrame:
    """Per post with at least one comment: comment count and labels per class.

    A null text has no label and counts in no class.
    """
    labelled = score_text(post_comments(posts, limit), lexicon, comment="text")
    return labelled.groupBy("post_url", "fetched_at", "post_id").agg(
        F.count("*").alias("comments"),
        *[F.count_if(F.col("sentiment") == name).alias(name.lower())
          for name in ("POSITIVE", "NEUTRAL", "NEGATIVE")])
