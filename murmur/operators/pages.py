"""Landed news pages: search cards, articles, reader comments and their links.

Each page is parsed exactly once, by :func:`parse_pages`, in a ``mapInPandas``
stage; every other operator here is a projection, explode or join of that
result and stays in the JVM. Callers that need several views of the same
pages should persist the parsed frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import dates
from murmur.functions import html as html_fn


def _ship_parser() -> None:
    # Serialise the self-contained HTML module with the task, so executors
    # need no installed copy of this package.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(html_fn)


def parse_pages(pages: DataFrame, search: bool) -> DataFrame:
    """Parse the search pages (keyword set) or the article pages, each once.

    Search pages give ``cards``; article pages give title, date text, tags,
    body and ``comments``. The other kind is left out before parsing."""
    _ship_parser()
    kind = F.col("keyword").isNotNull() if search else F.col("keyword").isNull()
    cols = pages.where(kind).select("page_url", "keyword", "fetched_at", "html")
    return cols.mapInPandas(html_fn.parse_batches, html_fn.PARSED_SCHEMA)


def search_cards(parsed: DataFrame) -> DataFrame:
    """One row per kept card of each search page, numbered from 1."""
    search = parsed.where(F.col("keyword").isNotNull() & F.col("ok"))
    return search.select("page_url", "fetched_at", "keyword",
                         F.posexplode("cards").alias("pos", "card")).select(
        "page_url", "fetched_at", "keyword", (F.col("pos") + 1).cast("int").alias("card_position"),
        F.col("card.title").alias("title"), F.col("card.date_text").alias("date_text"),
        F.col("card.link").alias("link"))


def extract_articles(parsed: DataFrame) -> DataFrame:
    """Title, date text, tags and body of each article page."""
    return (parsed.where(F.col("keyword").isNull() & F.col("ok"))
            .select("page_url", "fetched_at", "title", "date_text", "tags", "body"))


def article_comments(parsed: DataFrame) -> DataFrame:
    """One row per kept reader comment of each article page, numbered from 1."""
    arts = parsed.where(F.col("keyword").isNull() & F.col("ok"))
    return arts.select("page_url", "fetched_at",
                       F.posexplode("comments").alias("pos", "c")).select(
        "page_url", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.comment_date").alias("comment_date"),
        F.col("c.comment_text").alias("comment_text"), F.col("c.reactions").alias("reactions"))


def resolve_links(cards: DataFrame, articles: DataFrame) -> DataFrame:
    """Pair each card with the fetched article page its link names exactly.

    An inner equi-join: null links and unfetched pages drop out, an article
    fetched twice gives two rows. Both sides shuffle on the URL unless the
    optimiser finds one side small enough to broadcast.
    """
    c = cards.where(F.col("link").isNotNull()).select(
        F.col("page_url").alias("search_url"), F.col("fetched_at").alias("search_fetched_at"),
        "card_position", "keyword", F.col("title").alias("card_title"), "link")
    a = articles.select(F.col("page_url").alias("link"),
                        F.col("fetched_at").alias("article_fetched_at"), "title", "date_text")
    return c.join(a, "link").select(
        "search_url", "search_fetched_at", "card_position", "article_fetched_at", "keyword",
        "card_title", "link", "title", "date_text")


def fetch_backlog(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Links shown by search cards whose article was never fetched successfully.

    Cards and pages are each reduced to one row a link before they are joined,
    so a link found by very many searches is no hot key.
    """
    found = (cards.where("link <> ''").groupBy("link")
             .agg(F.count("*").alias("cards"), F.min("fetched_at").alias("first_seen"),
                  F.max("fetched_at").alias("last_seen")))
    tried = (pages.where(F.col("keyword").isNull()).groupBy(F.col("page_url").alias("link"))
             .agg(F.count("html").alias("fetched"),
                  F.count_if(F.col("html").isNull()).alias("failed")))
    return (found.join(tried, "link", "left").where(F.coalesce("fetched", F.lit(0)) == 0)
            .select("link", "cards", "first_seen", "last_seen",
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed_fetches")))


def drop_invalid_dates(articles: DataFrame, zone: str = "UTC") -> DataFrame:
    """Articles whose date text parses (long form usually), with the parsed time;
    ``zone`` is the site's clock for dates written without one."""
    return (articles.withColumn("event_time", dates.parse_event_time("date_text", zone))
            .where(F.col("event_time").isNotNull())
            .select("page_url", "fetched_at", "event_time", "title"))


def reactions_count(c) -> F.Column:
    """Reaction text, stripped, as a whole decimal number or null."""
    from murmur.functions.text import strip_ws

    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))
