"""Schemas and readers of the landed tables.

Every table is read with an explicit schema so that no job depends on
inference, and a missing optional column fails loudly at plan time.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _BIN = T.TimestampType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_COMMENT_SNIPPET = _schema(("textDisplay", _S), ("publishedAt", _S))
_TOP_LEVEL = _schema(("id", _S), ("snippet", _COMMENT_SNIPPET))
VIDEO_ITEMS = T.ArrayType(_schema(("snippet", _schema(("topLevelComment", _TOP_LEVEL),))))

POST_COMMENTS = T.ArrayType(_schema(("id", _S), ("text", _S),
                                    ("author", _schema(("id", _S), ("name", _S)))))

SCHEMAS: dict[str, T.StructType] = {
    "subscriptions": _schema(("subscription_id", _L), ("keyword", _S), ("video_id", _S),
                             ("news", _B), ("tweets", _B), ("videos", _B), ("created_at", _TS)),
    "lexicon": _schema(("word", _S), ("score", _I)),
    "msg_log": _schema(("log_offset", _L), ("log_partition", _I), ("log_time", _TS),
                       ("value", _BIN)),
    "comment_store": _schema(("doc_id", _S), ("source", _S), ("date", _S), ("video_id", _S),
                             ("message_id", _S), ("comment", _S), ("topic", _S),
                             ("sentiment", _S), ("batch_id", _L), ("written_at", _TS)),
    "video_polls": _schema(("poll_id", _L), ("video_id", _S), ("fetched_at", _TS),
                           ("items", VIDEO_ITEMS)),
    "tweets": _schema(("tweet_id", _L), ("search_query", _S), ("position", _I),
                      ("user", _schema(("username", _S))), ("raw_content", _S),
                      ("created_at", _TS), ("fetched_at", _TS)),
    "web_pages": _schema(("page_url", _S), ("keyword", _S), ("fetched_at", _TS), ("html", _S)),
    "social_posts": _schema(("post_url", _S), ("fetched_at", _TS),
                            ("comments_full", POST_COMMENTS)),
    "labelled_texts": _schema(("text_id", _L), ("comment", _S), ("label", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files) with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source needs a folder or a glob; a glob also lets a single
    landed Parquet file be replayed as a stream.
    """
    head, tail = posixpath.split(path.rstrip("/"))
    return posixpath.join(head, "[" + tail[0] + "]" + tail[1:])


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream; new files are picked up in
    modification-time order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_glob(table_path(base_dir, name)))


def read_folder_stream(spark: SparkSession, path: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder of Parquet files holding rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
