import pytest

from murmur.plans import messages as jobs
from tests.compare import assert_same
from tests.conftest import duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_decode_matches_sql(spark, sf_dir, con):
    assert_same(jobs.decode_messages(spark, sf_dir), con, jobs.DECODED_RECORDS_SQL)


def test_rejects_match_sql(spark, sf_dir, con):
    assert_same(jobs.reject_messages(spark, sf_dir), con, jobs.REJECTED_RECORDS_SQL)


def test_backfill_matches_sql(spark, sf_dir, con):
    assert_same(jobs.backfill_store(spark, sf_dir), con, jobs.ENRICHED_MESSAGES_SQL)


def test_daily_share_matches_sql(spark, sf_dir, con):
    assert_same(jobs.daily_positive_share(spark, sf_dir), con, jobs.DAILY_POSITIVE_SHARE_SQL)
