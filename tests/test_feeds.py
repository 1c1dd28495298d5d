import pytest

from murmur.plans import feeds
from tests.compare import assert_same
from tests.conftest import duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


CASES = [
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
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, sf_dir, con, job, query):
    df = job(spark, sf_dir)
    assert df.count() > 0
    assert_same(df, con, query)
