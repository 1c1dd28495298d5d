"""murmur: sentiment analytics over social-media and news feeds on Apache Spark.

The package turns landed feed payloads (comment-API polls, tweet searches,
news pages, social posts) and a JSON message log into one scored comment
table, and answers the reporting queries a sentiment dashboard needs.

Layout:

* ``functions``  column expressions (text cleaning, date parsing, JSON, lexicon scoring)
* ``sources``    table schemas, readers, stream sources and sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read tables by path and return or write results
* ``streaming``  Structured Streaming jobs with checkpoints and idempotent sinks

``python -m murmur --list`` lists every job; ``python -m murmur JOB BASE_DIR``
runs one.
"""

__version__ = "0.1.0"
