"""Every job that has reference SQL, compared with it on the odd tables (nulls,
repeated rows and keys) and at the smallest scale."""

import os

import pytest

from murmur.plans import feeds, messages, model, report, store
from tests.compare import assert_same
from tests.conftest import data_root, duck

CASES = [
    (messages.decode_messages, messages.DECODED_RECORDS_SQL),
    (messages.reject_messages, messages.REJECTED_RECORDS_SQL),
    (messages.backfill_store, messages.ENRICHED_MESSAGES_SQL),
    (messages.daily_positive_share, messages.DAILY_POSITIVE_SHARE_SQL),
    (store.store_scan, store.STORE_SCAN_SQL),
    (store.normalize_dates, store.NORMALIZED_DATES_SQL),
    (store.dedup_store, store.DEDUPED_STORE_SQL),
    (store.store_merge, store.MERGED_STORE_SQL),
    (store.normalize_comments, store.NORMALIZED_COMMENTS_SQL),
    (store.clean_comments, store.CLEANED_COMMENTS_SQL),
    (store.score_polarity, store.POLARITY_SQL),
    (store.label_sentiment, store.LABELS_SQL),
    (store.rescore_store, store.RESCORED_SQL),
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
    (feeds.video_comments, feeds.VIDEO_COMMENTS_SQL),
    (feeds.latest_comments, feeds.LATEST_COMMENTS_SQL),
    (feeds.unseen_comments, feeds.UNSEEN_COMMENTS_SQL),
    (feeds.filter_recent, feeds.FILTER_RECENT_SQL),
    (feeds.tweet_records, feeds.TWEET_RECORDS_SQL),
    (feeds.cap_per_request, feeds.CAP_PER_REQUEST_SQL),
    (feeds.subscription_feeds, feeds.SUBSCRIPTION_FEEDS_SQL),
    (feeds.video_feed_ingest, feeds.VIDEO_FEED_INGEST_SQL),
    (feeds.tweet_feed_ingest, feeds.TWEET_FEED_INGEST_SQL),
    (feeds.post_feed_ingest, feeds.POST_FEED_INGEST_SQL),
    (feeds.post_comment_sentiment, feeds.POST_COMMENT_SENTIMENT_SQL),
    (report.sentiment_by_item, report.SENTIMENT_BY_ITEM_SQL),
    (report.topic_trend, report.TOPIC_TREND_SQL),
    (store.label_agreement, store.LABEL_AGREEMENT_SQL),
    (feeds.video_feed_losses, feeds.VIDEO_FEED_LOSSES_SQL),
    (report.complaint_words, report.COMPLAINT_WORDS_SQL),
    (model.learn_lexicon, model.LEARNED_LEXICON_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, query):
    path, con = folder
    assert_same(job(spark, path), con, query)
