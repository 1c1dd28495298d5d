"""From raw documents to a tokenised training mix.

Each stage reads the table its predecessor wrote. All but the last return the
columns of the documents.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from murmur.llm import exact_copies, languages, mixing, near_copies, tokens
from murmur.session import run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the predicted language."""
    return languages.drop_unidentified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut the sources so that their words meet the target weights."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, with the vocabulary in the folder named by TOKENIZER_DIR."""
    return tokens.with_token_ids(docs, tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)))


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is a table in the shared
    checkpoint folder, from which the next stage starts."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
