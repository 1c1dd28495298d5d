"""Inputs that look right at first sight: invalid JSON, odd dates, broken markup."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmur.functions import dates
from murmur.functions import html as parser
from murmur.operators import messages
from murmur.streaming.log import preview

GOOD = '{"source":"youtube","date":"2024-03-04 09:05:00","comment":"a"}'
# Made up for the test: texts that lenient parsers take for one JSON object.
BAD = ["{'source':'youtube','comment':'a'}", GOOD + GOOD, GOOD + "," + GOOD, GOOD + " junk}", '{"comment":NaN}', "[" + GOOD + "]",
       '"{}"', "{", ""]


def test_only_one_valid_json_object_is_accepted(spark):
    rows = [(i, 0, dt.datetime(2024, 3, 4), bytearray(v.encode())) for i, v in enumerate([GOOD, f" {GOOD}\n", *BAD])]
    log = spark.createDataFrame(rows, "log_offset bigint, log_partition int, log_time timestamp, value binary")
    assert {r.log_offset for r in messages.decode_messages(log).collect()} == {0, 1}
    rejected = {r.log_offset: r.reason for r in messages.reject_messages(log).collect()}
    assert rejected == {i: "bad_json" for i in range(2, len(rows))}
    shown = {r.log_offset: r.comment for r in preview(log).collect()}
    assert shown == {i: "a" if i < 2 else None for i in range(len(rows))}


@pytest.mark.parametrize("text, micros", [
    ("2024-03-04T09:05:00Z", 0), ("2024-03-04T09:05:00.5Z", 500_000), ("2024-03-04T09:05:00.1234567Z", 123_456),
    ("2024-03-04T09:05:00.123456789Z", 123_456), ("2024-03-04 09:05:00\n", None), ("Monday 4 March 2024 - 09:05\n", None),
    ("2024-03-04T09:05:00Z\n", None), ("Monday 4 March 2024 - 09:05", 0)])
def test_date_texts(spark, text, micros):
    row = spark.createDataFrame([(text,)], "d string").select(F.unix_micros(dates.parse_event_time("d")).alias("t")).first()
    start = 1_709_543_100_000_000
    assert row.t == (None if micros is None else start + micros)


@pytest.mark.parametrize("markup, body", [
    ("<p>one<blockquote>quote</blockquote> tail</p>", "onequote tail"),
    ("<p><code>one<p>two", "one\ntwo"),
    ("<p>a<noscript>b</noscript></p><p>c", "ab\nc"),
    ("<p>a</p><![foo[x]]><p>b</p>", "a\nb"),
    ("<p>a<script>x</script></p>", "a")])
def test_article_body(markup, body):
    page = f'<div class="article-content">{markup}</div>'
    assert parser.parse_page(page, False)["body"] == body
