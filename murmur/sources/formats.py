"""Tables in other file formats, with every value unchanged after reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

OPTIONS = {
    "json": _TIMES,
    # Null is \\N, so that an empty text stays one; quotes are doubled.
    "csv": _TIMES | {"header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "orc": {},
    "parquet": {},
}

# CSV keeps one row a line, so that large files can be split among tasks:
# line breaks in texts are written as escapes, and so is the backslash.
_CSV_ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _each_text(df: DataFrame, pairs) -> DataFrame:
    texts = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            text = F.col(field.name)
            for old, new in pairs:
                text = F.replace(text, F.lit(old), F.lit(new))
            texts[field.name] = text
    return df.withColumns(texts)


def write_as(df: DataFrame, path: str, format: str) -> None:
    """Write ``df`` as ``json`` (one document a line), ``csv``, ``orc`` or ``parquet``."""
    if format not in OPTIONS:
        raise ValueError(f"format must be one of {', '.join(OPTIONS)}")
    rows = _each_text(df, _CSV_ESCAPES) if format == "csv" else df
    rows.write.format(format).options(**OPTIONS[format]).save(path)


def read_as(spark: SparkSession, path: str, format: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_as` wrote; damaged rows are an error."""
    options = OPTIONS[format] | ({"mode": "FAILFAST"} if format in ("json", "csv") else {})
    rows = spark.read.format(format).options(**options).schema(schema).load(path)
    return _each_text(rows, [(new, old) for old, new in reversed(_CSV_ESCAPES)]) if format == "csv" else rows
