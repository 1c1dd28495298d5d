"""The sentiment dashboard: every panel, refreshed on a fixed period.

:func:`refresh` reduces the filtered store to counts per period, source, topic
and label, from which all metric panels are built; only the word and search
panels read comment text. The panels are written together as one snapshot
(partitioned by panel), so a front end reads a consistent set.

On a large store, :func:`refresh_with_counts` takes those counts from the
streaming report (:func:`murmur.streaming.store.read_report`) instead.
"""

from __future__ import annotations

import posixpath
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import dates
from murmur.operators import report as ops
from murmur.plans.report import DEFAULT_PATTERN, report_rows
from murmur.session import checkpointed, run_dir

PANEL_COLUMNS = ["panel", "grp", "item", "period", "rank", "value", "text"]


def _panel(name: str, df: DataFrame, grp=None, item=None, period=None, rank=None,
           value=None, text=None) -> DataFrame:
    def col(c, t):
        if c is None:
            return F.lit(None).cast(t)
        return (F.col(c) if isinstance(c, str) else c).cast(t)

    return df.select(F.lit(name).alias("panel"), col(grp, "string").alias("grp"),
                     col(item, "string").alias("item"), col(period, "timestamp").alias("period"),
                     col(rank, "int").alias("rank"), col(value, "double").alias("value"),
                     col(text, "string").alias("text"))


def choice_panels(rows: DataFrame) -> list[DataFrame]:
    """What the filters offer: values of each facet and the date range of all rows."""
    return [
        _panel("filter_choices", ops.facet_values(rows), grp="facet", item="value"),
        _panel("date_bounds", ops.date_bounds(rows).unpivot(
            [], ["first_time", "last_time"], "bound", "time"), item="bound", period="time"),
    ]


def text_panels(rows: DataFrame, term: str = DEFAULT_PATTERN, top_n: int = 10,
                topic_n: int = 5) -> list[DataFrame]:
    """The panels that read comment text: top words and the comments a search finds."""
    return [
        _panel("top_words", ops.top_words(rows, top_n), item="word", rank="rank", value="count"),
        _panel("top_words_by_topic", ops.top_words_by_topic(rows, topic_n), grp="topic",
               item="word", rank="rank", value="count"),
        _panel("search", ops.search_comments(rows, term), grp="topic", item="doc_id",
               period="event_time", text="comment"),
    ]


# ----------------------------------------------------------------- panels from counts

COUNT_COLUMNS = ["window_start", "source", "topic", "sentiment", "count"]


def period_counts(rows: DataFrame, grain: str = "hour") -> DataFrame:
    """Rows per (period, source, topic, sentiment), periods cut in UTC. With grain
    ``hour`` these are the counts the streaming report keeps: use it to back-fill them."""
    return (rows.groupBy(dates.utc_trunc(grain, "event_time").alias("window_start"),
                         "source", "topic", "sentiment")
            .agg(F.count("*").alias("count")))


def count_panels(counts: DataFrame, grain: str = "hour") -> list[DataFrame]:
    """The metric panels from counts per period instead of raw rows.

    ``grain`` must not be finer than the counts' periods. Distinct topics and
    sources are exact.
    """
    if grain not in ops.GRAINS:
        raise ValueError(f"grain must be one of {ops.GRAINS}")
    n = F.sum("count")

    def by_label(lab: str):
        return F.sum(F.when(F.col("sentiment") == lab, F.col("count")).otherwise(0))

    summary = counts.agg(n.alias("comments"), F.countDistinct("topic").alias("topics"),
                         F.countDistinct("source").alias("sources"))
    labelled = counts.where(F.col("source").isNotNull() & F.col("sentiment").isNotNull())
    share = (labelled.groupBy(dates.utc_trunc(grain, "window_start").alias("period"), "source")
             .agg(by_label("POSITIVE").alias("positive"), n.alias("total")))
    topics = (counts.where(F.col("topic").isNotNull() & F.col("sentiment").isNotNull())
              .groupBy("topic").agg(by_label("POSITIVE").alias("positive"), n.alias("total")))
    pct = F.col("positive").cast("double") / F.col("total").cast("double") * F.lit(100.0)
    return [
        _panel("summary", summary, item=F.lit("comments"), value="comments"),
        _panel("summary", summary, item=F.lit("topics"), value="topics"),
        _panel("summary", summary, item=F.lit("sources"), value="sources"),
        _panel("sentiment_distribution", counts.groupBy("sentiment").agg(n.alias("c")),
               item="sentiment", value="c"),
        _panel("source_distribution", counts.groupBy("source").agg(n.alias("c")),
               item="source", value="c"),
        _panel("positive_share", share, grp="source", period="period", value=pct),
        _panel("sentiment_by_topic", topics, grp="topic", value=pct),
    ]


def _write_snapshot(spark: SparkSession, parts: list[DataFrame], out_dir: str) -> DataFrame:
    """Write the panels into a new folder: in an old one, panels that are empty now would keep their rows."""
    reduce(DataFrame.unionByName, parts).hint("rebalance", "panel").write.partitionBy("panel").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*PANEL_COLUMNS)


def refresh(spark: SparkSession, base_dir: str, out_dir: str, grain: str = "hour",
            term: str = DEFAULT_PATTERN, **filters) -> DataFrame:
    """One refresh: count the filtered store once, build every panel, write the snapshot."""
    rows = report_rows(spark, base_dir, **filters)
    counts = checkpointed(period_counts(rows, grain))
    return _write_snapshot(spark, choice_panels(report_rows(spark, base_dir))
                           + count_panels(counts, grain) + text_panels(rows, term), out_dir)


def refresh_with_counts(spark: SparkSession, counts: DataFrame, base_dir: str, out_dir: str,
                        grain: str = "hour", term: str = DEFAULT_PATTERN) -> DataFrame:
    """One refresh with metric panels from hourly ``counts`` and the others from
    the store; ``grain`` is ``hour`` or ``day``."""
    if grain not in ("hour", "day"):
        raise ValueError("panels from hourly counts need grain 'hour' or 'day'")
    rows = report_rows(spark, base_dir)
    return _write_snapshot(spark, choice_panels(rows) + count_panels(checkpointed(counts.select(*COUNT_COLUMNS)), grain)
                           + text_panels(rows, term), out_dir)


def dashboard_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     **filters) -> DataFrame:
    """The whole report, refreshed once; returns the written snapshot."""
    return refresh(spark, base_dir, out_dir or run_dir(spark, "dashboard"), **filters)


def refresh_forever(spark: SparkSession, base_dir: str, out_root: str,
                    period_seconds: float = 20.0, refreshes: int | None = None,
                    on_refresh: Callable[[DataFrame], None] | None = None, **filters) -> None:
    """Rebuild the report every ``period_seconds``.

    Each snapshot gets its own folder ``<out_root>/refresh=<start in nanoseconds>``,
    so that a restarted job goes on beside the earlier ones.
    """
    n = 0
    while refreshes is None or n < refreshes:
        started = time.monotonic()
        snap = refresh(spark, base_dir, posixpath.join(out_root, f"refresh={time.time_ns()}"), **filters)
        if on_refresh is not None:
            on_refresh(snap)
        n += 1
        time.sleep(max(0.0, period_seconds - (time.monotonic() - started)))
