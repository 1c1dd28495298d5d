"""Jobs over landed news pages (``web_pages``): cards, articles, reader comments.

Every job parses each page once (one ``mapInPandas`` stage); the rest of the
plan is built-in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import pages as ops
from murmur.operators.sentiment import enrich
from murmur.sources.tables import read_table


def parsed_pages(spark: SparkSession, base_dir: str, search: bool) -> DataFrame:
    """The landed search pages, or the article pages, each parsed once."""
    return ops.parse_pages(read_table(spark, base_dir, "web_pages"), search)


def search_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result cards (title, date text, link) of each landed search page."""
    return ops.search_cards(parsed_pages(spark, base_dir, search=True))


def extract_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, date text, tags and body of each landed article page."""
    return ops.extract_articles(parsed_pages(spark, base_dir, search=False))


def article_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reader comments of article pages with a date, a text and a reaction count."""
    return ops.article_comments(parsed_pages(spark, base_dir, search=False))


def resolve_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search card paired with the fetched article page its link names."""
    return ops.resolve_links(search_cards(spark, base_dir), extract_articles(spark, base_dir))


def news_fetch_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles that searches found but that were never fetched, or only without success."""
    return ops.fetch_backlog(search_cards(spark, base_dir), read_table(spark, base_dir, "web_pages"))


def drop_invalid_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles whose date text is a real date and time, with the parsed time."""
    return ops.drop_invalid_dates(extract_articles(spark, base_dir))


def article_comment_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reader comments of articles, cleaned, scored and labelled."""
    comments = article_comments(spark, base_dir).withColumn(
        "reactions_count", ops.reactions_count(F.col("reactions")))
    scored = enrich(comments, read_table(spark, base_dir, "lexicon"), comment="comment_text")
    return scored.select("page_url", "fetched_at", "position", "reactions_count",
                         "cleaned_comment", "polarity", "sentiment")
