"""Cleaning, lexicon scoring and labelling of comment text.

All of it is built-in Spark expressions. A lexicon is a table, or the constant
that :func:`murmur.functions.lexicon.in_row` makes of it; large ones are joined,
so streams score inside ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import lexicon as lx
from murmur.functions import text


def normalize_comments(df: DataFrame, comment: str = "comment",
                       out: str = "normalized_comment") -> DataFrame:
    """Trim outer Unicode white space and lower-case, keeping every script."""
    return df.withColumn(out, text.normalize_text(comment))


def clean_comments(df: DataFrame, comment: str = "comment", out: str = "cleaned_comment",
                   stop_words: Iterable[str] | None = None) -> DataFrame:
    """Reduce text to lower-case ASCII words without tags, punctuation or stop words."""
    return df.withColumn(out, text.clean_text(comment, stop_words))


def score_text(df: DataFrame, lexicon: DataFrame | Column, comment: str = "comment",
               stop_words: Iterable[str] | None = None) -> DataFrame:
    """Add ``cleaned_comment``, ``matched``, ``score_sum``, ``polarity`` and ``sentiment``."""
    cleaned = clean_comments(df, comment, stop_words=stop_words)
    return (lx.score_words(cleaned, "cleaned_comment", lexicon)
            .withColumn("polarity", lx.polarity(F.col("matched"), F.col("score_sum")))
            .withColumn("sentiment", lx.label(F.col("score_sum"))))


def enrich(df: DataFrame, lexicon: DataFrame | Column, comment: str = "comment") -> DataFrame:
    """:func:`score_text` without the intermediate sum columns."""
    return score_text(df, lexicon, comment).drop("matched", "score_sum")


def learn_lexicon(labelled: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each cleaned word by the labels of the comments that hold it, in -100..100.

    A word counts once a comment. ``lexicon_score`` is its score in ``lexicon``
    (the smallest, if repeated), null where it has none.
    """
    words = labelled.select("label", F.explode(F.array_distinct(text.clean_tokens("comment"))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count("*").alias("comments"), F.count_if(F.col("label") == "POSITIVE").alias("positive"),
        F.count_if(F.col("label") == "NEGATIVE").alias("negative"))
    score = F.round((F.col("positive") - F.col("negative")) * 100 / F.col("comments")).cast("int")
    current = lexicon.groupBy("word").agg(F.min("score").alias("lexicon_score"))
    return (counts.join(current, "word", "left")
            .select("word", "comments", "positive", "negative", score.alias("score"), "lexicon_score"))
