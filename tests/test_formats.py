"""Exported tables read back unchanged. The texts are made up to break formats."""

import datetime as dt

import pytest

from murmur.sources import formats
from murmur.sources.tables import SCHEMAS

TEXTS = [None, "", " ", "\ttab and blanks \t ", "two\nlines", "dos\r\nlines\r", 'say "hi", ok', '"', '""', "\\", "\\N",
         "\\n not a break", "\\b\\\\", "a\\", "'single'", "<b>&amp;</b>", "جميل", "日本 🚍", "null", "#x", ",", " ", "\x00",
         "1e5", "x" * 100_000]


@pytest.mark.parametrize("format", list(formats.OPTIONS))
def test_round_trip(spark, tmp_path, format):
    at = dt.datetime(2024, 3, 31, 1, 30, 0, 123456)
    rows = [(str(i), t, t, None, t, t, t, t, None if i % 3 else i, at if i % 2 else None) for i, t in enumerate(TEXTS)]
    rows += [rows[4], rows[4]]
    store = spark.createDataFrame(rows, SCHEMAS["comment_store"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    formats.write_as(store, str(tmp_path / "out"), format)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        copy = formats.read_as(spark, str(tmp_path / "out"), format, store.schema)
        assert copy.schema == store.schema
        assert sorted(map(repr, copy.collect())) == sorted(map(repr, store.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="format must be"):
        formats.write_as(spark.range(1), str(tmp_path / "out"), "xml")
