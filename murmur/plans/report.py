"""Report jobs: the dashboard's panels over the scanned comment store.

Each job takes ``(spark, base_dir, **filters)``; the filters are those of
:func:`murmur.operators.report.filtered` (topics, sources, sentiments, start,
end) and default to keeping every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import report as ops
from murmur.operators import themes as theme_ops
from murmur.plans import sql
from murmur.plans.store import STORE_SCAN_SQL, scanned
from murmur.sources.tables import read_table


def report_rows(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Scanned store rows kept by the report filters."""
    return ops.filtered(scanned(spark, base_dir), **filters)


def filter_facets(spark: SparkSession, base_dir: str, topics=None, sources=None,
                  sentiments=None) -> DataFrame:
    """Scanned store rows whose topic, source and sentiment are selected."""
    return ops.filter_facets(scanned(spark, base_dir), topics, sources, sentiments)


def filter_date_range(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Scanned store rows inside a date range; date bounds cover whole days."""
    return ops.filter_date_range(scanned(spark, base_dir), start, end)


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct sources, sentiments and topics, offered as filter choices."""
    return ops.facet_values(scanned(spark, base_dir))


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest event time in the store, the default date range."""
    return ops.date_bounds(scanned(spark, base_dir))


def summary_metrics(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Comment count and exact numbers of distinct topics and sources."""
    return ops.summary_metrics(report_rows(spark, base_dir, **filters))


def sentiment_distribution(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Filtered comments per stored sentiment label."""
    return ops.sentiment_distribution(report_rows(spark, base_dir, **filters))


def source_distribution(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Filtered comments per source."""
    return ops.source_distribution(report_rows(spark, base_dir, **filters))


def sentiment_pivot(spark: SparkSession, base_dir: str, grain: str = "second",
                    **filters) -> DataFrame:
    """Label counts per period and source, one column per label."""
    return ops.sentiment_pivot(report_rows(spark, base_dir, **filters), grain)


def positive_share(spark: SparkSession, base_dir: str, grain: str = "second",
                   **filters) -> DataFrame:
    """Positive share per period and source; neutral comments count in the total."""
    return ops.positive_share(report_rows(spark, base_dir, **filters), grain)


def sentiment_series(spark: SparkSession, base_dir: str, grain: str = "second",
                     **filters) -> DataFrame:
    """The positive share in long form for a line chart."""
    return ops.sentiment_series(report_rows(spark, base_dir, **filters), grain)


def sentiment_by_topic(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Label counts and positive share per topic."""
    return ops.sentiment_by_topic(report_rows(spark, base_dir, **filters))


def word_frequencies(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Occurrences of every word of the filtered comments' raw text."""
    return ops.word_frequencies(report_rows(spark, base_dir, **filters))


def top_words(spark: SparkSession, base_dir: str, n: int = 10, **filters) -> DataFrame:
    """The ``n`` most frequent raw-text words of the filtered comments."""
    return ops.top_words(report_rows(spark, base_dir, **filters), n)


def top_words_by_topic(spark: SparkSession, base_dir: str, n: int = 5, **filters) -> DataFrame:
    """The ``n`` most frequent cleaned words of each topic."""
    return ops.top_words_by_topic(report_rows(spark, base_dir, **filters), n)


def complaint_words(spark: SparkSession, base_dir: str, n: int = 10, **filters) -> DataFrame:
    """The words that set each topic's negative comments apart from its others."""
    return ops.complaint_words(report_rows(spark, base_dir, **filters),
                               read_table(spark, base_dir, "lexicon"), n)


def comment_themes(spark: SparkSession, base_dir: str, themes: int = 12, **filters) -> DataFrame:
    """What people talk about: each topic's comments grouped by their wording."""
    rows = report_rows(spark, base_dir, **filters)
    return theme_ops.describe(theme_ops.assign(rows, themes))


# Search terms used when a job is run without one.
DEFAULT_PATTERN = "g..d"
DEFAULT_TEXT = "love it"


def search_comments(spark: SparkSession, base_dir: str, term: str = DEFAULT_PATTERN,
                    **filters) -> DataFrame:
    """Filtered comments whose raw text matches a case-insensitive Java regex."""
    return ops.search_comments(report_rows(spark, base_dir, **filters), term)


def search_comments_literal(spark: SparkSession, base_dir: str, term: str = DEFAULT_TEXT,
                            **filters) -> DataFrame:
    """Filtered comments containing a piece of text, case ignored."""
    return ops.search_comments(report_rows(spark, base_dir, **filters), term, literal=True)


# ----------------------------------------------------------------- reference SQL
# Over all scanned rows (the filters' defaults).

_SCAN = f"({STORE_SCAN_SQL})"

FACET_VALUES_SQL = f"""
SELECT DISTINCT 'source' AS facet, source AS value FROM {_SCAN}
UNION SELECT DISTINCT 'sentiment', sentiment FROM {_SCAN}
UNION SELECT DISTINCT 'topic', topic FROM {_SCAN}
"""

DATE_BOUNDS_SQL = f"SELECT min(event_time) AS first_time, max(event_time) AS last_time FROM {_SCAN}"

SUMMARY_METRICS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS comments, CAST(count(DISTINCT topic) AS BIGINT) AS topics,
       CAST(count(DISTINCT source) AS BIGINT) AS sources FROM {_SCAN}
"""

SENTIMENT_DISTRIBUTION_SQL = (f"SELECT sentiment, CAST(count(*) AS BIGINT) AS count "
                              f"FROM {_SCAN} GROUP BY sentiment")

SOURCE_DISTRIBUTION_SQL = (f"SELECT source, CAST(count(*) AS BIGINT) AS count "
                           f"FROM {_SCAN} GROUP BY source")

_COUNTS = """
CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') AS BIGINT) AS positive,
CAST(count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS BIGINT) AS neutral,
CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS BIGINT) AS negative,
CAST(count(*) AS BIGINT) AS total
"""

SENTIMENT_PIVOT_SQL = f"""
SELECT date_trunc('second', event_time) AS period, source, {_COUNTS}
FROM {_SCAN} WHERE source IS NOT NULL AND sentiment IS NOT NULL
GROUP BY date_trunc('second', event_time), source
"""

POSITIVE_SHARE_SQL = f"""
SELECT *, CAST(positive AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 AS positive_percentage
FROM ({SENTIMENT_PIVOT_SQL})
"""

SENTIMENT_SERIES_SQL = f"""
SELECT period, source, 'positive_percentage' AS variable, positive_percentage AS value
FROM ({POSITIVE_SHARE_SQL})
"""

SENTIMENT_BY_TOPIC_SQL = f"""
SELECT *, CAST(positive AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 AS positive_percentage
FROM (SELECT topic, {_COUNTS} FROM {_SCAN}
      WHERE topic IS NOT NULL AND sentiment IS NOT NULL GROUP BY topic)
"""

_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

WORD_FREQUENCIES_SQL = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(
               lower(regexp_replace(regexp_replace(comment, '{_WS}', ' ', 'g'),
                                    '[^\\p{{L}}\\p{{N}}_ ]', '', 'g')),
               '[^ ]+')) AS w FROM {_SCAN})
GROUP BY w
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_FREQUENCIES_SQL}) QUALIFY rank <= 10
"""

_TOPIC_WORDS_SQL = f"""
SELECT topic, w AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT topic, unnest(TOKENS) AS w FROM {_SCAN} WHERE topic IS NOT NULL)
GROUP BY topic, w
"""

SEARCH_COMMENTS_SQL = f"""
SELECT doc_id, source, event_time, topic, comment, sentiment FROM {_SCAN}
WHERE regexp_matches(comment, '(?i){DEFAULT_PATTERN}')
"""

SEARCH_COMMENTS_LITERAL_SQL = f"""
SELECT doc_id, source, event_time, topic, comment, sentiment FROM {_SCAN}
WHERE contains(lower(comment), lower('{DEFAULT_TEXT}'))
"""


def _top_words_by_topic_sql() -> str:
    counts = _TOPIC_WORDS_SQL.replace("TOKENS", sql.tokens("comment"))
    return f"""
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY count DESC, word) AS INTEGER)
       AS rank, word, count
FROM ({counts}) QUALIFY rank <= 5
"""


TOP_WORDS_BY_TOPIC_SQL = _top_words_by_topic_sql()


# ----------------------------------------------------------------- approximate panels

def approx_summary_metrics(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Exact row count with sketch estimates of distinct topics, sources, items
    and messages (exact below 100)."""
    from murmur.operators import approx

    return approx.approx_summary(report_rows(spark, base_dir, **filters),
                                 {"topics": "topic", "sources": "source", "items": "item_id",
                                  "messages": "message_id"})


def approx_items_per_topic(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Per topic: exact comment count and an estimate of distinct items."""
    from murmur.operators import approx

    return approx.approx_distinct_per_group(report_rows(spark, base_dir, **filters), "topic",
                                            "item_id")


def approx_top_words(spark: SparkSession, base_dir: str, share: float = 0.01,
                     **filters) -> DataFrame:
    """Words holding at least ``share`` of all word occurrences."""
    from murmur.operators import approx

    return approx.heavy_hitters(report_rows(spark, base_dir, **filters), share)


# ----------------------------------------------------------------- store health and items

def multi_topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages stored under more than one topic: how often subscriptions overlap."""
    return ops.multi_topic_messages(read_table(spark, base_dir, "comment_store"))


def store_write_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and event date: comments, median and 95th-percentile seconds from
    event time to store write, late writes (a day or more) and writes dated
    before their event."""
    from murmur.operators.store import with_event_time

    return ops.store_write_lag(with_event_time(read_table(spark, base_dir, "comment_store")))


def sentiment_by_item(spark: SparkSession, base_dir: str, n: int = 10, **filters) -> DataFrame:
    """The most commented items of each topic with their label counts and share."""
    return ops.sentiment_by_item(report_rows(spark, base_dir, **filters), n)


SENTIMENT_BY_ITEM_SQL = f"""
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY comments DESC, item_id)
                   AS INTEGER) AS rank, item_id, comments, positive, neutral, negative,
       CAST(positive AS DOUBLE) / CAST(comments AS DOUBLE) * 100.0 AS positive_percentage
FROM (SELECT topic, item_id, CAST(count(*) AS BIGINT) AS comments,
             CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') AS BIGINT) AS positive,
             CAST(count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS BIGINT) AS neutral,
             CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS BIGINT) AS negative
      FROM {_SCAN} WHERE topic IS NOT NULL AND item_id IS NOT NULL GROUP BY topic, item_id)
QUALIFY rank <= 10
"""


def topic_trend(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Per topic and day: volume, positive share and their day-over-day change."""
    return ops.topic_trend(report_rows(spark, base_dir, **filters))


TOPIC_TREND_SQL = f"""
WITH d AS (SELECT topic, event_date AS day, CAST(count(*) AS BIGINT) AS comments,
                  CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') AS DOUBLE)
                    / CAST(count(*) AS DOUBLE) * 100.0 AS positive_percentage
           FROM {_SCAN} WHERE topic IS NOT NULL GROUP BY topic, event_date)
SELECT topic, day, comments, positive_percentage,
       comments - lag(comments) OVER (PARTITION BY topic ORDER BY day) AS comments_change,
       positive_percentage - lag(positive_percentage) OVER (PARTITION BY topic ORDER BY day)
         AS positive_percentage_change
FROM d
"""

MULTI_TOPIC_MESSAGES_SQL = """
SELECT message_id, CAST(count(DISTINCT topic) AS BIGINT) AS topics
FROM comment_store WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(DISTINCT topic) >= 2
"""

COMPLAINT_WORDS_SQL = f"""
WITH r AS (SELECT topic, sentiment = 'NEGATIVE' AS bad, list_distinct({sql.tokens('comment')}) AS words
           FROM {_SCAN} WHERE topic IS NOT NULL AND comment IS NOT NULL AND sentiment IS NOT NULL),
t AS (SELECT topic, count(*) AS n, count(*) FILTER (WHERE bad) AS m FROM r GROUP BY topic),
w AS (SELECT topic, word, count(*) AS comments, count(*) FILTER (WHERE bad) AS negative
      FROM (SELECT topic, bad, unnest(words) AS word FROM r)
      WHERE word NOT IN (SELECT word FROM lexicon WHERE word IS NOT NULL) GROUP BY topic, word),
cells AS (SELECT topic, word, comments, negative, unnest([
            {{'o': negative, 'e': comments * m / n}},
            {{'o': comments - negative, 'e': comments * (n - m) / n}},
            {{'o': m - negative, 'e': (n - comments) * m / n}},
            {{'o': n - m - comments + negative, 'e': (n - comments) * (n - m) / n}}]) AS c
          FROM w JOIN t USING (topic) WHERE negative * n > m * comments),
s AS (SELECT topic, word, comments, negative,
             2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END) AS score
      FROM cells GROUP BY topic, word, comments, negative)
SELECT topic, CAST(rank AS INTEGER) AS rank, word, comments, negative, score
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, word) AS rank FROM s)
WHERE rank <= 10
"""
