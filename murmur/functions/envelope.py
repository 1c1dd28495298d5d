"""The JSON message envelope carried by the log.

Current schema: ``{source, date, videoId, comment, topic, message_id?}``.
Older schema: ``{source, commentDate, comment}``. Both decode with one
fixed ``StructType``; extra fields are ignored and missing ones are null.
Every field is read as a string, so a numeric ``videoId`` (a tweet id above
2^53) keeps its exact decimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only standard JSON counts: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("commentDate", T.StringType()),
    T.StructField("videoId", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("message_id", T.StringType()),
])

# The older notebook schema, decoded on its own by the preview stream.
LEGACY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("commentDate", T.StringType()),
    T.StructField("comment", T.StringType()),
])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: Column | str) -> Column:
    """The record bytes as text, or null when they are not valid UTF-8."""
    v = _col(value)
    return F.when(F.is_valid_utf8(v), v.cast("string"))


def is_json_object_text(text: Column | str) -> Column:
    """True when the text, without outer JSON white space, starts with '{' and
    ends with '}' (a top-level array, string or number is not an object)."""
    ws = F.lit(" \t\n\r")
    return (F.startswith(F.ltrim(_col(text), ws), F.lit("{"))
            & F.endswith(F.rtrim(_col(text), ws), F.lit("}")))


def decode_object(text: Column | str, schema: T.StructType) -> Column:
    """The fields of a text that is exactly one valid JSON object, else null.

    The text is read as the only element of an array: whatever follows the
    object makes the array invalid or longer than one.
    """
    array = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), T.ArrayType(schema), STRICT)
    return F.when(is_json_object_text(text) & (F.size(array) == 1), F.get(array, F.lit(0)))


def decode_envelope(text: Column | str) -> Column:
    """The envelope's fields, or null for anything but one valid JSON object."""
    return decode_object(text, ENVELOPE_SCHEMA)


def envelope_date(text: Column | str, env: Column | str) -> Column:
    """``date``, or ``commentDate`` when the ``date`` key is absent (older schema).

    A ``date`` key holding JSON null stays null; the key list is only
    computed for rows whose ``date`` is null.
    """
    e = _col(env)
    has_date_key = F.array_contains(F.json_object_keys(_col(text)), "date")
    return (F.when(e.getField("date").isNotNull(), e.getField("date"))
            .when(has_date_key, F.lit(None).cast("string"))
            .otherwise(e.getField("commentDate")))


def encode_envelope(source, date, video_id, comment, topic, message_id) -> Column:
    """UTF-8 JSON text with all six envelope keys; nulls are written as JSON null."""
    return F.to_json(
        F.struct(_col(source).alias("source"), _col(date).alias("date"),
                 _col(video_id).alias("videoId"), _col(comment).alias("comment"),
                 _col(topic).alias("topic"), _col(message_id).alias("message_id")),
        {"ignoreNullFields": "false"})


def encode_fields(**fields: Column | str) -> Column:
    """UTF-8 JSON text of the given fields in the given order, nulls kept."""
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in fields.items()]),
                     {"ignoreNullFields": "false"})
