"""Byte-level byte-pair encoding of texts, and decoding of the ids.

Spark splits each text into words. A task encodes the distinct words of its
rows: starting from single bytes, the neighbouring pieces whose joined bytes
have the lowest rank are merged until no joined pair has a rank. Ids travel as
binary: four bytes each, little-endian.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: English contractions, then letters, digits or other signs with at most one space before them,
#: then white space, of which the last character is left to a word that follows.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
         r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Texts and words handled at once, and encoded words a Python worker remembers.
TEXTS_AT_ONCE, WORDS_KEPT = 300, 200_000
LONG_WORD = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string from a file with one base64 string and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word. The lowest rank merges first, the leftmost pair among equals."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long(word, ranks)
    none = len(ranks) + 1 << 32
    cuts = list(range(len(word) + 1))
    joined = [ranks.get(word[i:i + 2], none) for i in range(len(word) - 1)]
    while joined and (lowest := min(joined)) < none:
        i = joined.index(lowest)
        del cuts[i + 1], joined[i]
        if i:
            joined[i - 1] = ranks.get(word[cuts[i - 1]:cuts[i + 1]], none)
        if i < len(joined):
            joined[i] = ranks.get(word[cuts[i]:cuts[i + 2]], none)
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """:func:`merge` with a heap of candidate pairs, so that time grows with n log n."""
    size = len(word)
    after, before = [*range(1, size + 1), 0], [*range(-1, size)]  # a piece starts at i and ends at after[i]
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = after[start]
        if not middle or middle == size or after[middle] != end:
            continue  # one of the two pieces has merged meanwhile
        after[start], after[middle], before[end] = end, 0, start
        for left in (before[start], start):
            if left >= 0 and after[left] < size:
                right = after[after[left]]
                if (rank := ranks.get(word[left:right])) is not None:
                    heapq.heappush(pairs, (rank, left, right))
    cuts = [0]
    while cuts[-1] < size:
        cuts.append(after[cuts[-1]])
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a text as binary; a null text gives no ids. Texts are encoded
    whole and without special tokens: their strings are ordinary text."""
    known: dict[bytes, list[int]] = {}

    def ids(words: pa.ListArray) -> Iterator[bytes]:
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary()).to_pylist()
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in distinct:
            if word not in known:
                known[word] = merge(word, ranks)
        pieces = [known[word] for word in distinct]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter(chain.from_iterable(pieces), "<u4", int(sizes.sum()))
        word_at = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word_at])])
        shift = (np.cumsum(sizes) - sizes)[word_at] - ends[:-1]
        out = flat[np.repeat(shift, sizes[word_at]) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return (out[a:b].tobytes() for a, b in zip(ends[offsets[:-1]], ends[offsets[1:]]))

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = (batch.slice(at, TEXTS_AT_ONCE) for at in range(0, len(batch), TEXTS_AT_ONCE))
            yield pa.array(list(chain.from_iterable(map(ids, parts))), pa.binary())

    return encoded(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), 0))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that encoded ids stand for: their pieces, joined. Null gives null."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(pieces, pa.large_binary())
        for batch in batches:
            texts = []
            for value in batch:
                if value.is_valid:
                    joined = table.take(pa.array(np.frombuffer(value.as_buffer(), "<u4")))
                    texts.append(joined.buffers()[2].to_pybytes() if len(joined) else b"")
                else:
                    texts.append(None)
            yield pa.array(texts, pa.binary())

    return decoded(ids)


def with_token_ids(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The documents with two more columns: token_ids (binary) and n_tokens.

    Every row stays, repeated rows too; a null text has no tokens. Columns of
    these names in the input are replaced.
    """
    coded = docs.withColumn("token_ids", encode(F.col("text"), ranks))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def documents_tokens(spark, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    Equal decoded_sha256 and text digests prove the round trip. The ranks come
    from ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_token_ids(docs, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))
