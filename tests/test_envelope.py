"""Decoding and rejecting log records built here (made-up messages)."""

import json

from murmur.operators import messages as msg

LOG_SCHEMA = "log_offset bigint, log_partition int, log_time timestamp, value binary"


def _log(spark, values):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 0, t, v) for i, v in enumerate(values)], LOG_SCHEMA)


def test_decode_and_reasons(spark):
    values = [
        b'{"source": "Twitter", "date": "2024-01-01 10:00:00", "videoId": 1794000000000000001, '
        b'"comment": "ok", "topic": "t", "message_id": "1794000000000000001"}',
        json.dumps({"source": "youtube", "commentDate": "2024-01-02 10:00:00",
                    "comment": "été"}).encode(),
        b'{oops',
        b'',
        b'{"source": "youtube", "date": "2024-01-01 10:00:00", "comment": "a\xff"}',
        b'{"source": "youtube", "date": "2024-01-01 10:00:00"}',
        b'{"source": "youtube", "date": "2024-01-01 10:00:00", "comment": null}',
        b'{"source": "youtube", "date": "31/02/2024", "comment": "x"}',
        b'{"source": "youtube", "date": null, "commentDate": "2024-01-01 10:00:00", "comment": "x"}',
        b'[1, 2]',
        b'{"source": "youtube", "date": "2024-01-01T10:00:00Z", "comment": "x", "extra": {"a": 1}}',
    ]
    log = _log(spark, values)
    log = log.unionByName(log.limit(1))  # a redelivered copy
    decoded = {r["log_offset"]: r for r in msg.decode_messages(log).collect()}
    assert decoded[0]["item_id"] == "1794000000000000001"
    assert decoded[1]["date"] == "2024-01-02 10:00:00"
    assert decoded[1]["comment"] == "été"
    assert decoded[8]["date"] is None
    assert decoded[10]["comment"] == "x"
    assert set(decoded) == {0, 1, 5, 6, 7, 8, 10}
    reasons = {r["log_offset"]: r["reason"] for r in msg.reject_messages(log).collect()}
    assert reasons == {2: "bad_json", 3: "bad_json", 4: "bad_json", 9: "bad_json",
                       5: "no_comment", 6: "no_comment", 7: "bad_date", 8: "bad_date"}
    accepted = msg.accepted_messages(log).collect()
    assert sorted(r["log_offset"] for r in accepted) == [0, 1, 10]
