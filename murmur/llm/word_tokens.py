"""Byte-pair encoding with word ends, and decoding of the ids.

A text is put in composed, lower-case form and split into words. A word starts
as one piece per byte, the last one marked as the word's end. A segment tree
over the neighbouring pairs holds each pair's merge rank; its root names the
leftmost pair of the lowest rank. That pair merges, the ranks around it are
updated in logarithmic time, and so on until no pair can merge.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: English contractions, runs of letters, single digits, and runs of other signs; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE = regex.compile(r"\p{White_Space}+")
#: Words of up to this many bytes merge side by side, so many at once.
LONG_WORD, WORDS_AT_ONCE = 64, 1 << 13
#: Texts encoded at once, and runs of text a task remembers.
TEXTS_AT_ONCE, RUNS_KEPT = 200, 120_000
#: The weight of a pair that cannot merge, above all others, and the part of a weight that holds the pair's place.
NEVER, PLACE = 1 << 62, (1 << 32) - 1


def byte_signs() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself where it is
    visible, else one of those from code point 256 on, in turn."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in visible else next(hidden)) for byte in range(256)]


@dataclass
class Vocabulary:
    """Pieces, merges and special strings of a tokenizer.

    starts and ends hold the ids of each byte inside a word and at its end.
    pairs are the pairs of piece ids that can merge, each packed into one
    number, in ascending order, with their ranks; made holds the id of the
    merged piece by rank. specials are strings with ids of their own.
    """

    pieces: list[str]
    starts: np.ndarray
    ends: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    specials: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file: its pieces, merges and special strings."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids, merges = content["model"]["vocab"], content["model"]["merges"]
    specials = {token["content"]: token["id"] for token in content["added_tokens"]}
    pieces = [""] * (max([*ids.values(), *specials.values()]) + 1)
    for piece, number in (ids | specials).items():
        pieces[number] = piece
    signs = byte_signs()
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
    order = np.argsort(pairs)
    return Vocabulary(pieces, np.array([ids[s] for s in signs]), np.array([ids[s + WORD_END] for s in signs]),
                      pairs[order], order, np.array([ids[a + b] for a, b in merges]), specials)


def merge_words(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge the pieces of many words side by side, each with a segment tree of its own.

    ids: a row of pieces for each word, filled up with -1. Pieces that merged into their left neighbour become -1.
    """
    count, width = ids.shape
    leaves = 1 << (width - 1).bit_length()
    ids = np.column_stack([ids, np.full(count, -1)])  # a last place, -1, for neighbours that don't exist
    after = np.where(ids[:, 1:] >= 0, np.arange(1, width + 1), -1)
    before = np.tile(np.arange(-1, width), (count, 1))

    def weights(row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and place of the pairs that start at these pieces, as one number each."""
        left, right = ids[row, at], ids[row, after[row, at]]
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        return np.where((right >= 0) & (vocabulary.pairs[found] == pair), vocabulary.ranks[found] << 32 | at, NEVER)

    tree = np.full((count, 2 * leaves), NEVER)
    tree[:, leaves:leaves + width] = weights(np.arange(count)[:, None], np.arange(width))
    for first in (leaves >> k for k in range(1, leaves.bit_length())):
        tree[:, first:2 * first] = tree[:, 2 * first:4 * first].reshape(count, first, 2).min(2)
    row = np.flatnonzero(tree[:, 1] != NEVER)
    while len(row):
        best = tree[row, 1]
        at = best & PLACE
        gone, left = after[row, at], before[row, at]
        ids[row, at], ids[row, gone], after[row, at] = vocabulary.made[best >> 32], -1, after[row, gone]
        before[row, after[row, at]] = at
        node = np.stack([gone, at, np.where(left >= 0, left, at)])
        tree[row, leaves + node] = weights(row, node)
        node += leaves
        while node[0, 0] > 1:
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        row = row[tree[row, 1] != NEVER]
    return ids[:, :-1]


def merge_long(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """:func:`merge_words` for one long word, in plain Python, which has less to do for each merge."""
    count, ranks = len(ids), dict(zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist()))
    leaves = 1 << (count - 1).bit_length()
    after, before = [*range(1, count), -1], [*range(-1, count - 1)]

    def weight(at: int) -> int:
        rank = ranks.get(ids[at] << 32 | ids[after[at]]) if after[at] >= 0 else None
        return NEVER if rank is None else rank << 32 | at

    tree = [NEVER] * leaves + [weight(at) for at in range(count)] + [NEVER] * (leaves - count)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != NEVER:
        at = tree[1] & PLACE
        gone = after[at]
        ids[at], ids[gone], after[at] = int(vocabulary.made[tree[1] >> 32]), -1, after[gone]
        after[gone], left = -1, before[at]
        if after[at] >= 0:
            before[after[at]] = at
        for place in (gone, at, left) if left >= 0 else (gone, at):
            node = leaves + place
            tree[node] = weight(place)
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return [i for i in ids if i >= 0]


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """The ids of each word as bytes, four for each id, little-endian."""
    data = [word.encode("utf-8", "replace") for word in words]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    coded = [b""] * len(words)
    for i in np.flatnonzero(sizes > LONG_WORD):
        ids = [*vocabulary.starts[np.frombuffer(data[i][:-1], np.uint8)].tolist(), int(vocabulary.ends[data[i][-1]])]
        coded[i] = np.array(merge_long(ids, vocabulary), "<u4").tobytes()
    low = 0
    for high in (2 ** k for k in range(LONG_WORD.bit_length())):  # words of about the same length go together
        chosen = np.flatnonzero((sizes > low) & (sizes <= high))
        low = high
        for part in (chosen[at:at + WORDS_AT_ONCE] for at in range(0, len(chosen), WORDS_AT_ONCE)):
            text = np.frombuffer(b"".join(data[i].ljust(high, b"\0") for i in part), np.uint8).reshape(-1, high)
            place, last = np.arange(high), sizes[part, None] - 1
            ids = np.where(place < last, vocabulary.starts[text], np.where(place == last, vocabulary.ends[text], -1))
            ids = merge_words(ids, vocabulary)
            ends = 4 * np.cumsum((ids >= 0).sum(1))
            flat = ids[ids >= 0].astype("<u4").tobytes()
            for i, start, end in zip(part, [0, *ends[:-1].tolist()], ends.tolist()):
                coded[i] = flat[start:end]
    return coded


def text_runs(text: str, specials: dict[str, int]) -> Iterator[list[str] | bytes]:
    """A text as lists of runs without white space, and the ids of the special strings between them.

    A special string counts as one token where it stands in the text as it is.
    """
    longest = "|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))
    parts = regex.split(f"({longest})", text) if any(s in text for s in specials) else [text]
    for k, part in enumerate(parts):
        if k % 2:
            yield specials[part].to_bytes(4, "little")
            continue
        # Each letter is lower-cased on its own: a capital sigma has no final form.
        part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        # Python also splits at four separators that are no white space in Unicode.
        yield SPACE.split(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()


def encode_texts(texts: list[str], vocabulary: Vocabulary, known: dict[str, bytes]) -> list[bytes]:
    """The ids of each text as bytes. ``known`` remembers the ids of short runs of text without white space."""
    split = [list(text_runs(text, vocabulary.specials)) for text in texts]
    if len(known) > RUNS_KEPT:
        known.clear()
    new = list({run for parts in split for part in parts if isinstance(part, list) for run in part} - known.keys())
    words = list(map(WORDS.findall, new))
    distinct = list(set(chain.from_iterable(words)))
    coded = dict(zip(distinct, encode_words(distinct, vocabulary)))
    known.update(zip(new, (b"".join(map(coded.__getitem__, found)) for found in words)))
    out = [b"".join(part if isinstance(part, bytes) else b"".join(map(known.__getitem__, part)) for part in parts) for parts in split]
    for run in new:
        if len(run) > LONG_WORD:
            del known[run]
    return out


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Few texts at a time, so that a task never holds the results of a whole batch of long ones."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a text as binary; a null text gives no ids."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bytes] = {}
        for part in _parts(batches):
            yield pa.array(encode_texts([text or "" for text in part.to_pylist()], vocabulary, known), pa.binary())

    return encoded(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The pieces that encoded ids stand for, special strings included, with a space between. Null gives null."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = vocabulary.pieces.__getitem__
        for part in _parts(batches):
            yield pa.array([" ".join(map(piece, np.frombuffer(v.as_buffer(), "<u4").tolist())) if v.is_valid else None
                            for v in part], pa.string())

    return decoded(ids)


def with_word_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The documents with two more columns: token_ids (binary) and n_tokens.

    Every row stays, repeated rows too; a null or empty text has no tokens.
    Columns of these names in the input are replaced.
    """
    coded = docs.withColumn("token_ids", encode(F.col("text"), vocabulary))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def documents_word_tokens(spark, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    The vocabulary comes from ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_word_tokens(docs, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"))
