"""Themes of comments: groups with similar wording, in any script."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import text
from murmur.functions.stopwords import ENGLISH_STOP_WORDS
from murmur.operators.columns import computed_once
from murmur.session import checkpointed

#: Words are hashed to this many features, which bounds the cluster centres.
FEATURES = 1 << 14


def assign(comments: DataFrame, themes: int = 12, seed: int = 7) -> DataFrame:
    """``topic``, ``sentiment``, the distinct ``words`` and the ``cluster`` of each comment.

    Clusters are those of k-means over weighted words, by angle. Comments
    without a topic or without a word other than stop words are left out.
    """
    words = F.array_distinct(F.filter(text.report_words("comment"), lambda w: ~w.isin(*ENGLISH_STOP_WORDS)))
    rows = computed_once(comments.where(F.col("topic").isNotNull()), words=words).where(F.size("words") > 0)
    rows = checkpointed(rows.select("topic", "sentiment", "words"))  # every step of the fit reads them
    if rows.isEmpty():
        return rows.withColumn("cluster", F.lit(0))
    steps = [HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES, binary=True),
             IDF(inputCol="counts", outputCol="weights"),
             Normalizer(inputCol="weights", outputCol="features"),
             KMeans(k=themes, seed=seed, predictionCol="cluster")]
    return Pipeline(stages=steps).fit(rows).transform(rows).select("topic", "sentiment", "words", "cluster")


def describe(assigned: DataFrame, n: int = 5) -> DataFrame:
    """One row per topic and theme: comments, positive share and ``n`` typical words.

    Themes are numbered from the largest of the topic. Typical words are those
    most of whose comments in the topic lie in the theme, weighed by their number.
    """
    assigned = checkpointed(assigned)  # read twice below; finding the clusters costs the most
    sizes = assigned.groupBy("topic", "cluster").agg(
        F.count("*").alias("comments"),
        (F.count_if(F.col("sentiment") == "POSITIVE") / F.count("*") * 100).alias("positive_percentage"))
    counts = (assigned.select("topic", "cluster", F.explode("words").alias("word"))
              .groupBy("topic", "cluster", "word").agg(F.count("*").alias("inside")))
    totals = counts.groupBy("topic", "word").agg(F.sum("inside").alias("total"))
    typical = Window.partitionBy("topic", "cluster").orderBy(
        F.desc(F.col("inside") * F.col("inside") / F.col("total")), "word")
    words = (counts.join(totals, ["topic", "word"]).withColumn("rank", F.row_number().over(typical))
             .where(F.col("rank") <= n).groupBy("topic", "cluster")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).getField("word").alias("words")))
    largest = Window.partitionBy("topic").orderBy(F.desc("comments"), "cluster")
    return (sizes.join(words, ["topic", "cluster"]).withColumn("theme", F.row_number().over(largest))
            .select("topic", "theme", "comments", "positive_percentage", "words"))
