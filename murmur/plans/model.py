"""Sentiment-model jobs over ``labelled_texts``: fit, save, reload and score."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import model as ops
from murmur.operators import sentiment
from murmur.plans import sql
from murmur.session import run_dir
from murmur.sources import sinks
from murmur.sources.tables import read_table, table_path


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labelled_texts")


def train_and_save(spark: SparkSession, base_dir: str, path: str | None = None) -> str:
    """Fit the classifier on the training split and save it; returns its path."""
    train, _ = ops.split(_labelled(spark, base_dir))
    path = path or posixpath.join(run_dir(spark, "sentiment_model"), "model")
    ops.save(ops.fit(train), path)
    return path


def train_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the model; returns per label the training rows and how
    many of them the reloaded model labels correctly."""
    path = train_and_save(spark, base_dir)
    train, _ = ops.split(_labelled(spark, base_dir))
    scored = ops.predict(ops.load(path), train)
    return (scored.groupBy("label")
            .agg(F.count(F.lit(1)).alias("train_rows"),
                 F.count_if(F.col("prediction") == F.col("label")).alias("train_correct"))
            .withColumn("model_path", F.lit(path)))


def model_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rows with their label and the reloaded model's prediction."""
    path = train_and_save(spark, base_dir)
    _, test = ops.split(_labelled(spark, base_dir))
    return ops.predict(ops.load(path), test).select("text_id", "label", "prediction")


def evaluate_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy next to the majority-label rate."""
    return ops.evaluate(model_sentiment(spark, base_dir))


def multilingual_labels(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every stored comment in any language: by the lexicon where it knows a
    word, else by the saved model; writes the relabelled comments as a table."""
    model = ops.load(train_and_save(spark, base_dir))
    labelled = ops.label_any_language(read_table(spark, base_dir, "comment_store"),
                                      read_table(spark, base_dir, "lexicon"), model)
    path = out_dir or run_dir(spark, "multilingual_labels")
    sinks.write_table(labelled, path)
    return spark.read.parquet(path).select("doc_id", "method", "sentiment")


def learn_lexicon(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word scores derived from the labelled comments, beside the current scores.

    The new scores are also written as table ``lexicon`` under ``out_dir``, in
    the form the scoring jobs read.
    """
    learned = sentiment.learn_lexicon(_labelled(spark, base_dir), read_table(spark, base_dir, "lexicon"))
    folder = out_dir or run_dir(spark, "learned_lexicon")
    sinks.write_table(learned.select("word", "score"), table_path(folder, "lexicon"))
    return learned


# ----------------------------------------------------------------- reference SQL

LEARNED_LEXICON_SQL = f"""
WITH w AS (SELECT label, unnest(list_distinct({sql.tokens('comment')})) AS word FROM labelled_texts),
c AS (SELECT word, count(*) AS comments, count(*) FILTER (WHERE label = 'POSITIVE') AS positive,
             count(*) FILTER (WHERE label = 'NEGATIVE') AS negative FROM w GROUP BY word)
SELECT word, comments, positive, negative,
       CAST(round(100.0 * (positive - negative) / comments) AS INTEGER) AS score,
       (SELECT min(l.score) FROM lexicon l WHERE l.word = c.word) AS lexicon_score
FROM c
"""
