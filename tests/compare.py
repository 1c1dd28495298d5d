"""Compare a Spark result with rows from reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def sql_rows(con, sql, cols):
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    a = Counter(spark_rows(df, cols))
    b = Counter(sql_rows(con, sql, cols))
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
