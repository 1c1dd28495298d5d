"""Report queries over scanned store rows (the dashboard's panels).

Inputs are :func:`murmur.operators.store.store_scan` rows. Every panel is a
lazy plan; a caller that renders several panels should persist the filtered
frame once (see :mod:`murmur.plans.dashboard`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import dates, text

LABELS = ("POSITIVE", "NEUTRAL", "NEGATIVE")
GRAINS = ("second", "minute", "hour", "day")


# ---------------------------------------------------------------- filters

def _in_list(c: Column, values: Sequence) -> Column:
    non_null = [v for v in values if v is not None]
    cond = c.isin(*non_null) if non_null else F.lit(False)
    if len(non_null) < len(values):
        cond = cond | c.isNull()
    return cond


def filter_facets(df: DataFrame, topics: Sequence | None = None,
                  sources: Sequence | None = None,
                  sentiments: Sequence | None = None) -> DataFrame:
    """Keep rows whose topic, source and sentiment are each among the selected values.

    ``None`` puts no condition on a column; an empty list keeps nothing; a
    ``None`` inside a list matches null values. Comparison is exact.
    """
    out = df
    for name, values in (("topic", topics), ("source", sources), ("sentiment", sentiments)):
        if values is not None:
            out = out.where(_in_list(F.col(name), list(values)))
    return out


def _utc_literal(ts: _dt.datetime) -> Column:
    if ts.tzinfo is not None:
        ts = ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    seconds = ts.second + ts.microsecond / 1_000_000
    return F.make_timestamp(F.lit(ts.year), F.lit(ts.month), F.lit(ts.day), F.lit(ts.hour),
                            F.lit(ts.minute), F.lit(seconds).cast("decimal(16,6)"),
                            F.lit("UTC"))


def _start_bound(start) -> tuple[Column, _dt.date]:
    if isinstance(start, _dt.datetime):
        return _utc_literal(start), (start.astimezone(_dt.timezone.utc).date()
                                     if start.tzinfo else start.date())
    midnight = _dt.datetime(start.year, start.month, start.day)
    return _utc_literal(midnight), start


def filter_date_range(df: DataFrame, start: _dt.date | _dt.datetime | None = None,
                      end: _dt.date | _dt.datetime | None = None) -> DataFrame:
    """Keep rows inside ``[start, end]``.

    A date bound covers its whole day: a date ``end`` keeps times before the
    next midnight. A timestamp bound is exact and inclusive. ``None`` means the
    earliest or latest time, i.e. no condition. The same range is repeated on
    ``event_date`` so that a table partitioned by date is pruned.
    """
    out = df
    if start is not None:
        ts, day = _start_bound(start)
        out = out.where((F.col("event_time") >= ts) & (F.col("event_date") >= F.lit(day)))
    if end is not None:
        if isinstance(end, _dt.datetime):
            day = end.astimezone(_dt.timezone.utc).date() if end.tzinfo else end.date()
            out = out.where((F.col("event_time") <= _utc_literal(end))
                            & (F.col("event_date") <= F.lit(day)))
        else:
            nxt = _dt.datetime(end.year, end.month, end.day) + _dt.timedelta(days=1)
            out = out.where((F.col("event_time") < _utc_literal(nxt))
                            & (F.col("event_date") <= F.lit(end)))
    return out


def filtered(df: DataFrame, topics=None, sources=None, sentiments=None, start=None,
             end=None) -> DataFrame:
    """Both filters of the report, with defaults that keep every row."""
    return filter_date_range(filter_facets(df, topics, sources, sentiments), start, end)


# ---------------------------------------------------------------- facets and metrics

def facet_values(df: DataFrame) -> DataFrame:
    """Distinct (facet, value) for source, sentiment and topic, in one scan."""
    stacked = df.select(F.explode(F.array(
        F.struct(F.lit("source").alias("facet"), F.col("source").alias("value")),
        F.struct(F.lit("sentiment").alias("facet"), F.col("sentiment").alias("value")),
        F.struct(F.lit("topic").alias("facet"), F.col("topic").alias("value")),
    )).alias("f"))
    return stacked.select("f.facet", "f.value").distinct()


def date_bounds(df: DataFrame) -> DataFrame:
    """Earliest and latest event time; one row even when empty."""
    return df.agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def summary_metrics(df: DataFrame) -> DataFrame:
    """Row count and exact numbers of distinct non-null topics and sources.

    Rows are first counted by topic and source, so that only these few counts
    are looked at once for each number.
    """
    pairs = df.groupBy("topic", "source").agg(F.count(F.lit(1)).alias("n"))
    value = lambda name: F.struct(F.lit(name).alias("facet"), F.col(name).alias("value"))
    values = (pairs.select("n", F.explode(F.array(value("topic"), value("source"))).alias("v"))
              .groupBy("v.facet", "v.value").agg(F.sum("n").alias("n")))
    of = lambda name: F.col("facet") == name
    return values.agg(F.coalesce(F.sum(F.when(of("topic"), F.col("n"))), F.lit(0)).alias("comments"),
                      F.count(F.when(of("topic"), F.col("value"))).alias("topics"),
                      F.count(F.when(of("source"), F.col("value"))).alias("sources"))


def sentiment_distribution(df: DataFrame) -> DataFrame:
    """Rows per stored sentiment value (null is its own row)."""
    return df.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))


def source_distribution(df: DataFrame) -> DataFrame:
    """Rows per source value (null is its own row)."""
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("count"))


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment") == F.lit(lab)).alias(lab.lower()) for lab in LABELS]


def sentiment_pivot(df: DataFrame, grain: str = "second") -> DataFrame:
    """Label counts per (period, source), one column per label, zeros not nulls.

    Three conditional counts in one aggregation rather than ``pivot``: one
    pass, no distinct-values job, and absent labels count 0.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    rows = df.where(F.col("source").isNotNull() & F.col("sentiment").isNotNull())
    return (rows.groupBy(dates.utc_trunc(grain, "event_time").alias("period"), "source")
            .agg(*_label_counts(), F.count(F.lit(1)).alias("total")))


def with_positive_share(df: DataFrame) -> DataFrame:
    """``positive / total * 100``; neutral rows count in the total."""
    share = F.col("positive").cast("double") / F.col("total").cast("double") * F.lit(100.0)
    return df.withColumn("positive_percentage",
                         F.when(F.col("total") > 0, share).otherwise(F.lit(0.0)))


def positive_share(df: DataFrame, grain: str = "second") -> DataFrame:
    return with_positive_share(sentiment_pivot(df, grain))


def sentiment_series(df: DataFrame, grain: str = "second") -> DataFrame:
    """The positive share in long form: (period, source, variable, value)."""
    return (positive_share(df, grain)
            .select("period", "source", "positive_percentage")
            .unpivot(["period", "source"], ["positive_percentage"], "variable", "value"))


def sentiment_by_topic(df: DataFrame) -> DataFrame:
    """Label counts per topic with the topic's positive share."""
    rows = df.where(F.col("topic").isNotNull() & F.col("sentiment").isNotNull())
    counts = rows.groupBy("topic").agg(*_label_counts(), F.count(F.lit(1)).alias("total"))
    return with_positive_share(counts)


# ---------------------------------------------------------------- words and search

def word_frequencies(df: DataFrame, comment: str = "comment") -> DataFrame:
    """Occurrences of every word of the raw text, punctuation removed, case folded.

    The aggregation is partial per task, so a very common word is summed
    map-side before the shuffle.
    """
    words = df.select(F.explode(text.report_words(comment)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(df: DataFrame, n: int = 10, comment: str = "comment") -> DataFrame:
    """The ``n`` most frequent words, ties by word; ranks 1..n.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps its best ``n`` and only those are merged, with no global sort.
    """
    freq = word_frequencies(df, comment)
    best = freq.orderBy(F.desc("count"), F.asc("word")).limit(int(n))
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return best.select(F.row_number().over(w).alias("rank"), "word", "count")


def topic_word_counts(df: DataFrame, comment: str = "comment",
                      stop_words: Sequence[str] | None = None) -> DataFrame:
    """Occurrences of cleaned words (the scorer's tokens) per non-null topic."""
    rows = df.where(F.col("topic").isNotNull())
    words = rows.select("topic", F.explode(text.clean_tokens(comment, stop_words)).alias("word"))
    return words.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words_by_topic(df: DataFrame, n: int = 5, comment: str = "comment",
                       stop_words: Sequence[str] | None = None) -> DataFrame:
    """Top ``n`` cleaned words per topic, by falling count then word.

    The rank filter becomes a WindowGroupLimit, which keeps ``n`` rows per topic
    in each task before the shuffle; input rows per topic are distinct words, so
    a hot topic does not make a hot partition.
    """
    counts = topic_word_counts(df, comment, stop_words)
    w = Window.partitionBy("topic").orderBy(F.desc("count"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= int(n))
            .select("topic", "rank", "word", "count"))


SEARCH_COLUMNS = ["doc_id", "source", "event_time", "topic", "comment", "sentiment"]


def search_comments(df: DataFrame, term: str, literal: bool = False) -> DataFrame:
    """Rows whose raw comment matches ``term`` anywhere, ignoring case.

    ``term`` is a Java regular expression, or plain text when ``literal``.
    An empty term returns no rows.
    """
    if not term:
        return df.where(F.lit(False)).select(*SEARCH_COLUMNS)
    match = (text.contains_literal("comment", term) if literal
             else text.contains_regex("comment", term))
    return df.where(F.col("comment").isNotNull() & match).select(*SEARCH_COLUMNS)


# ---------------------------------------------------------------- store health and items

def store_write_lag(store_with_time: DataFrame, late_after_s: int = 86_400) -> DataFrame:
    """How long comments took from event time to the store, per source and event date.

    Input: stored rows with ``event_time`` and ``written_at``. Quantiles are
    ``percentile_approx`` sketches (bounded memory per group, so a hot source
    or day never gathers its rows in one place); counts are exact.
    """
    lag = (F.unix_micros("written_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    rows = (store_with_time.where(F.col("event_time").isNotNull())
            .select("source", dates.utc_date("event_time").alias("event_date"),
                    lag.alias("lag_s")))
    return rows.groupBy("source", "event_date").agg(
        F.count(F.lit(1)).alias("comments"),
        F.percentile_approx("lag_s", 0.5, 10_000).alias("median_lag_s"),
        F.percentile_approx("lag_s", 0.95, 10_000).alias("p95_lag_s"),
        F.count_if(F.col("lag_s") >= late_after_s).alias("late"),
        F.count_if(F.col("lag_s") < 0).alias("written_before_event"))


def sentiment_by_item(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most commented items of each topic with their label counts.

    Counts are one aggregation per (topic, item) with map-side combining, so a
    hot video holding a tenth of the comments is summed in every task before
    the shuffle; the ranking keeps ``n`` rows per topic before its shuffle.
    """
    rows = df.where(F.col("topic").isNotNull() & F.col("item_id").isNotNull())
    counts = rows.groupBy("topic", "item_id").agg(
        F.count(F.lit(1)).alias("comments"), *_label_counts())
    w = Window.partitionBy("topic").orderBy(F.desc("comments"), F.asc("item_id"))
    share = F.col("positive").cast("double") / F.col("comments").cast("double") * F.lit(100.0)
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(n))
            .select("topic", "rank", "item_id", "comments", "positive", "neutral", "negative",
                    share.alias("positive_percentage")))


def label_agreement(scored: DataFrame) -> DataFrame:
    """Rows per (source, stored label, lexicon label): where the two scorers agree."""
    return (scored.groupBy("source", "stored_sentiment", F.col("sentiment").alias("new_sentiment"))
            .agg(F.count(F.lit(1)).alias("count")))


def topic_trend(df: DataFrame) -> DataFrame:
    """Per topic and event day: comments, positive share, and their change from
    the topic's previous day with comments (null on its first day).

    Days are aggregated first (map-side combined), so the per-topic window
    holds one row per day, however hot the topic.
    """
    rows = df.where(F.col("topic").isNotNull())
    daily = rows.groupBy("topic", F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("sentiment") == F.lit("POSITIVE")).alias("positive"))
    share = F.col("positive").cast("double") / F.col("comments").cast("double") * F.lit(100.0)
    w = Window.partitionBy("topic").orderBy("day")
    with_share = daily.withColumn("positive_percentage", share)
    return with_share.select(
        "topic", "day", "comments", "positive_percentage",
        (F.col("comments") - F.lag("comments").over(w)).alias("comments_change"),
        (F.col("positive_percentage") - F.lag("positive_percentage").over(w))
        .alias("positive_percentage_change"))


def multi_topic_messages(store: DataFrame) -> DataFrame:
    """Messages stored under two or more topics, with how many topics each reached."""
    pairs = store.where(F.col("message_id").isNotNull() & F.col("topic").isNotNull())
    return (pairs.select("message_id", "topic").distinct().groupBy("message_id")
            .agg(F.count("*").alias("topics")).where("topics >= 2"))


def complaint_words(df: DataFrame, lexicon: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each topic that set its negative comments apart.

    Words are ranked by the log-likelihood ratio of "holds the word" against
    "is negative" over the topic's comments; lexicon words are left out, since
    they only restate the mood. Comments are reduced to counts per topic and
    word before anything is joined.
    """
    rows = df.where("topic IS NOT NULL AND comment IS NOT NULL AND sentiment IS NOT NULL").select(
        "topic", (F.col("sentiment") == "NEGATIVE").alias("bad"), "comment")
    topics = rows.groupBy("topic").agg(F.count("*").alias("n"), F.count_if("bad").alias("m"))
    words = (rows.select("topic", "bad", F.explode(F.array_distinct(text.clean_tokens("comment"))).alias("word"))
             .groupBy("topic", "word")
             .agg(F.count("*").alias("comments"), F.count_if("bad").alias("negative")))
    known = lexicon.where(F.col("word").isNotNull()).select("word").distinct()
    wide = "decimal(19,0)"
    # Compared as products of whole numbers: a quotient could round two unequal shares to one.
    more_often = (F.col("negative").cast(wide) * F.col("n").cast(wide)
                  > F.col("m").cast(wide) * F.col("comments").cast(wide))
    counts = words.join(known, "word", "left_anti").join(topics, "topic").where(more_often)

    def cell(observed: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / F.col("n")
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    held, bad, held_bad = F.col("comments"), F.col("m"), F.col("negative")
    rest, good = F.col("n") - held, F.col("n") - bad
    score = 2 * (cell(held_bad, held, bad) + cell(held - held_bad, held, good)
                 + cell(bad - held_bad, rest, bad) + cell(good - held + held_bad, rest, good))
    w = Window.partitionBy("topic").orderBy(F.round("score", 6).desc(), "word")
    return (counts.withColumn("score", score).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= int(n))
            .select("topic", "rank", "word", "comments", "negative", "score"))
