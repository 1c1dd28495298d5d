"""Store write lag against an exact computation, and the item/label panels
against their reference SQL."""

import pytest

from murmur.plans import report, store
from tests.compare import assert_same
from tests.conftest import duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_item_panel_matches_sql(spark, sf_dir, con):
    assert_same(report.sentiment_by_item(spark, sf_dir), con, report.SENTIMENT_BY_ITEM_SQL)


def test_topic_trend_matches_sql(spark, sf_dir, con):
    assert_same(report.topic_trend(spark, sf_dir), con, report.TOPIC_TREND_SQL)


def test_label_agreement_matches_sql(spark, sf_dir, con):
    assert_same(store.label_agreement(spark, sf_dir), con, store.LABEL_AGREEMENT_SQL)


def test_write_lag_against_exact(spark, sf_dir, con):
    import numpy as np

    from murmur.plans.store import STORE_SCAN_SQL
    got = {(r["source"], r["event_date"]): r for r in report.store_write_lag(spark, sf_dir).collect()}
    sql = STORE_SCAN_SQL.replace("SELECT doc_id,", "SELECT written_at, doc_id,", 1)
    exact = con.execute(f"""
        SELECT source, event_date,
               list(epoch_us(timezone('UTC', written_at)) - epoch_us(event_time)) AS lags
        FROM ({sql}) GROUP BY source, event_date""").fetchall()
    assert len(got) == len(exact)
    for source, day, lags in exact:
        r = got[(source, day)]
        lags = np.array(lags) / 1e6
        assert r["comments"] == len(lags)
        assert r["late"] == int((lags >= 86400).sum())
        assert r["written_before_event"] == int((lags < 0).sum())
        ranked = np.sort(lags)
        # the sketch returns a value whose rank is within 1/10000 of the target
        lo, hi = np.searchsorted(ranked, r["median_lag_s"], "left"), np.searchsorted(
            ranked, r["median_lag_s"], "right")
        target = 0.5 * len(lags)
        assert lo - 1 <= target <= hi + 1
