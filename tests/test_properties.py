"""Properties over generated text: cleaning is idempotent and ASCII-only,
decoding undoes encoding, and results do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from murmur.functions import envelope, text
from murmur.operators import messages as msg
from murmur.operators import report

ALPHABET = st.characters(codec="utf-8", exclude_categories=("Cs",))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=60)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_clean_idempotent_and_ascii(spark, comments):
    df = spark.createDataFrame([(c,) for c in comments], "c string")
    out = df.select(text.clean_text("c").alias("a")).select("a", text.clean_text("a").alias("b"))
    for r in out.collect():
        assert r["a"] == r["b"]
        if r["a"] is not None:
            assert set(r["a"]) <= set("abcdefghijklmnopqrstuvwxyz ")
            assert "  " not in r["a"] and r["a"] == r["a"].strip()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(ALPHABET, max_size=30)),
                          st.one_of(st.none(), st.text(ALPHABET, max_size=30))),
                min_size=1, max_size=20))
def test_decode_undoes_encode(spark, pairs):
    rows = [(i, 0, dt.datetime(2024, 1, 1), src, com) for i, (src, com) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "log_offset bigint, log_partition int, log_time timestamp, "
                                     "source string, comment string")
    enc = df.select("log_offset", "log_partition", "log_time",
                    envelope.encode_envelope("source", "log_time", "source", "comment", "source",
                                             "comment").cast("binary").alias("value"))
    dec = {r["log_offset"]: r for r in msg.decode_messages(enc).collect()}
    for i, (src, com) in enumerate(pairs):
        assert dec[i]["source"] == src and dec[i]["comment"] == com
        assert dec[i]["item_id"] == src and dec[i]["message_id"] == com


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from murmur.plans.report import report_rows
    rows = report_rows(spark, sf_dir)
    a = sorted(report.word_frequencies(rows).collect())
    b = sorted(report.word_frequencies(rows.repartition(3)).collect())
    c = sorted(report.word_frequencies(rows.coalesce(1)).collect())
    assert a == b == c
