"""Lexicon polarity of cleaned comments.

Scores are integer hundredths (-100..100). A comment's polarity is the mean
score of its words found in the lexicon, repeats counted, or 0.0 when none is
found; its label is decided on the exact integer sum, never on a rounded mean.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest lexicon, in words, that travels with the tasks; a larger one is joined.
IN_ROW_WORDS = 20_000


def polarity(matched: Column, score_sum: Column) -> Column:
    """Mean score in -1..1: sum / (matched * 100); 0.0 when nothing matched."""
    return (F.when(matched.isNull(), F.lit(None).cast("double"))
            .when(matched == 0, F.lit(0.0))
            .otherwise(score_sum.cast("double") / (matched.cast("double") * F.lit(100.0))))


def label(score_sum: Column) -> Column:
    """POSITIVE / NEUTRAL / NEGATIVE on the sign of the exact integer sum."""
    return (F.when(score_sum > 0, F.lit("POSITIVE"))
            .when(score_sum == 0, F.lit("NEUTRAL"))
            .when(score_sum < 0, F.lit("NEGATIVE")))


def entries(lexicon: DataFrame) -> DataFrame:
    """One row for each word. Rows with a null word or score are ignored; a repeated word counts with its smallest score."""
    return (lexicon.where(F.col("word").isNotNull() & F.col("score").isNotNull())
            .groupBy("word").agg(F.min("score").alias("score")))


def in_row(lexicon: DataFrame, most: int = IN_ROW_WORDS) -> Column | None:
    """The lexicon as a constant: an array of maps, each holding the words of one hash bucket.

    None if it has more than ``most`` words. Buckets hold a few words each, as
    Spark looks through a map from its start. A stream can prepare the constant
    once and score every batch with it.
    """
    words = entries(lexicon).select("word", "score", F.hash("word").alias("hash")).limit(most + 1).collect()
    if len(words) > most:
        return None
    buckets: list[dict[str, int]] = [{} for _ in range(len(words) // 2 + 1)]
    for row in words:
        buckets[row.hash % len(buckets)][row.word] = row.score
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,bigint>>")


def score_words(df: DataFrame, cleaned: str, lexicon: DataFrame | Column, most: int = IN_ROW_WORDS) -> DataFrame:
    """Add ``matched`` and ``score_sum`` of the space-separated words in ``cleaned``; null stays null.

    lexicon: a table of word and score, or what :func:`in_row` made of it. A
    lexicon of up to ``most`` words is looked up inside the row, so that no
    comment is shuffled; a larger one is joined.
    """
    table = lexicon if isinstance(lexicon, Column) else in_row(lexicon, most)
    if table is None:
        return _joined_scores(df, cleaned, entries(lexicon))
    score = lambda word: F.get(table, F.pmod(F.hash(word), F.size(table)))[word]
    found = F.filter(F.transform(F.split(cleaned, " "), score), lambda x: x.isNotNull())
    return (df.withColumn("_found", found)
            .withColumn("matched", F.when(F.col(cleaned).isNotNull(), F.size("_found")))
            .withColumn("score_sum", F.aggregate("_found", F.lit(0).cast("bigint"), lambda total, x: total + x))
            .drop("_found"))


def _joined_scores(df: DataFrame, cleaned: str, words: DataFrame) -> DataFrame:
    """:func:`score_words` by joins: each distinct comment is scored once, and the sums go back to all its rows.

    Comments without a word match nothing; their join keys are spread so that they don't meet in one task.
    """
    texts = df.select(F.col(cleaned).alias("_text")).where("_text <> ''").distinct()
    sums = (texts.select("_text", F.explode(F.split("_text", " ")).alias("word"))
            .join(words, "word").groupBy("_text")
            .agg(F.count("*").alias("_m"), F.sum("score").alias("_s")))
    spread = F.concat(F.lit(" "), F.pmod(F.monotonically_increasing_id(), F.lit(1009)).cast("string"))
    present = F.col(cleaned).isNotNull()
    return (df.withColumn("_key", F.when(F.col(cleaned) != "", F.col(cleaned)).otherwise(spread))
            .join(sums, F.col("_key") == F.col("_text"), "left")
            .withColumn("matched", F.when(present, F.coalesce("_m", F.lit(0))).cast("int"))
            .withColumn("score_sum", F.when(present, F.coalesce("_s", F.lit(0)).cast("bigint")))
            .drop("_key", "_text", "_m", "_s"))
