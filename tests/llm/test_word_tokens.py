"""Word tokens against the tokenizers library and against merging pair by pair."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import word_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], word_tokens.VOCABULARY)


def pair_by_pair(ids, vocabulary):
    """Look through all pairs again after each merge."""
    ranks = dict(zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist()))
    while pairs := [(ranks[a << 32 | b], i) for i, (a, b) in enumerate(zip(ids, ids[1:])) if a << 32 | b in ranks]:
        rank, i = min(pairs)
        ids = [*ids[:i], int(vocabulary.made[rank]), *ids[i + 2:]]
    return ids


def test_merges_of_short_and_long_words(path):
    vocabulary, draw = word_tokens.read_vocabulary(path), random.Random(4)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(1, 150))) for _ in range(300)] + ["a", "aaaa", "é" * 32, "é" * 33]
    for word, coded in zip(words, word_tokens.encode_words(words, vocabulary)):
        data = word.encode()
        ids = [*vocabulary.starts[list(data[:-1])].tolist(), int(vocabulary.ends[data[-1]])]
        assert np.frombuffer(coded, "<u4").tolist() == pair_by_pair(ids, vocabulary), word


def test_equal_to_the_tokenizers_library(spark, path):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    draw = random.Random(1)
    signs = [*"abcdefghi  'sreTHE\n\t ÉéİΣß中🙂1½-!\x1c\x85́", "<|endoftext|>", "<|STARTOFTEXT|>", " <|startoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(300))) for _ in range(300)]
    texts += ["", " \n", "x1" * 5000, "".join(draw.choices("abcdefgh", k=20_000)), "the " * 100_000, "<|endoftext|>" * 3]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, texts[0]])], "n_tokens int, text string")
    vocabulary = word_tokens.read_vocabulary(path)
    rows = word_tokens.with_word_tokens(docs, vocabulary).withColumn("back", word_tokens.decode(F.col("token_ids"), vocabulary)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.back == tokenizer.decode(ids, skip_special_tokens=False)
    assert word_tokens.with_word_tokens(docs.limit(0), vocabulary).count() == 0
