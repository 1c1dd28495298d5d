import pytest

from murmur.plans import report, store
from tests.compare import assert_same
from tests.conftest import duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


STORE_CASES = [
    (store.store_scan, store.STORE_SCAN_SQL),
    (store.normalize_dates, store.NORMALIZED_DATES_SQL),
    (store.dedup_store, store.DEDUPED_STORE_SQL),
    (store.store_merge, store.MERGED_STORE_SQL),
    (store.normalize_comments, store.NORMALIZED_COMMENTS_SQL),
    (store.clean_comments, store.CLEANED_COMMENTS_SQL),
    (store.score_polarity, store.POLARITY_SQL),
    (store.label_sentiment, store.LABELS_SQL),
    (store.rescore_store, store.RESCORED_SQL),
]

REPORT_CASES = [
    (report.facet_values, report.FACET_VALUES_SQL),
    (report.date_bounds, report.DATE_BOUNDS_SQL),
    (report.summary_metrics, report.SUMMARY_METRICS_SQL),
    (report.sentiment_distribution, report.SENTIMENT_DISTRIBUTION_SQL),
    (report.source_distribution, report.SOURCE_DISTRIBUTION_SQL),
    (report.sentiment_pivot, report.SENTIMENT_PIVOT_SQL),
    (report.positive_share, report.POSITIVE_SHARE_SQL),
    (report.sentiment_series, report.SENTIMENT_SERIES_SQL),
    (report.sentiment_by_topic, report.SENTIMENT_BY_TOPIC_SQL),
    (report.word_frequencies, report.WORD_FREQUENCIES_SQL),
    (report.top_words, report.TOP_WORDS_SQL),
    (report.top_words_by_topic, report.TOP_WORDS_BY_TOPIC_SQL),
    (report.search_comments, report.SEARCH_COMMENTS_SQL),
    (report.search_comments_literal, report.SEARCH_COMMENTS_LITERAL_SQL),
]


@pytest.mark.parametrize("job,query", STORE_CASES + REPORT_CASES,
                         ids=[j.__name__ for j, _ in STORE_CASES + REPORT_CASES])
def test_job_matches_sql(spark, sf_dir, con, job, query):
    assert_same(job(spark, sf_dir), con, query)


def test_merge_in_batches_equals_one_merge(spark, sf_dir, con):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from murmur.operators.store import MERGE_KEY, MERGE_VALUES, merge_into, read_merged
    from murmur.sources.tables import read_table

    rows = read_table(spark, sf_dir, "comment_store")
    cut = rows.agg(F.expr("percentile_approx(unix_micros(written_at), 0.5)")).first()[0]
    early = rows.where(F.expr(f"unix_micros(written_at) <= {cut}"))
    late = rows.where(F.expr(f"unix_micros(written_at) > {cut}"))
    path = os.path.join(tempfile.mkdtemp(prefix="murmur-merge-"), "t")
    merge_into(early, path)
    merge_into(late, path)
    merge_into(late, path)
    merged = read_merged(spark, path).select(*MERGE_KEY, *MERGE_VALUES)
    assert_same(merged, con, store.MERGED_STORE_SQL)
    merge_into(read_merged(spark, path), path + "-compact")
    assert spark.read.parquet(path + "-compact").count() == merged.count()
