"""Approximate distinct counts and heavy hitters for large reports.

Each comes from one aggregation over the rows: sketches of bounded size are
built in every task and merged.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import report_words


def _distinct(column: str) -> Column:
    """Distinct non-null values: exact up to a few thousand, a few percent off beyond."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column)), F.lit(0)).cast("double")


def approx_summary(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: exact ``comments`` and, for each ``{output: column}``, an
    estimate of the column's distinct non-null values."""
    return df.agg(F.count(F.lit(1)).alias("comments"), *[_distinct(c).alias(o) for o, c in columns.items()])


def approx_distinct_per_group(df: DataFrame, group: str, column: str, out: str = "items") -> DataFrame:
    """Per non-null ``group``: exact row count and an estimate of distinct non-null ``column`` values."""
    return (df.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.count(F.lit(1)).alias("comments"), _distinct(column).alias(out)))


def heavy_hitters(df: DataFrame, share: float = 0.01, comment: str = "comment") -> DataFrame:
    """Words that hold at least ``share`` of all word occurrences, with estimated counts.

    The sketch tracks 200 times as many words as can hold the share, so its
    counts are off by a small part of it. Words at three quarters of the share
    or more are returned: none that reaches it is missed, and none below half.
    """
    most = math.ceil(2 / share)
    words = df.select(F.explode(report_words(comment)).alias("word"))
    found = words.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(word, {most}, {100 * most})").alias("top"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= 0.75 * share * F.col("total"))
            .select(F.col("item").alias("word"), F.col("count").cast("double").alias("count_estimate")))
