"""Text expressions: trimming, lower-casing, cleaning and tokenising comments.

Java's ``\\s`` and ``\\w`` are ASCII-only, so white space and word characters
are spelled out as explicit Unicode classes that behave the same in Spark
(Java regex) and in DuckDB (RE2).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.stopwords import ENGLISH_STOP_WORDS

# Unicode white space (Python's str.isspace set over the BMP): tab..carriage
# return, the four information separators, NEL and every Z-category separator.
WS_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
WS = "[" + WS_CHARS + "]"
# Unicode word characters: letters, numbers and underscore.
WORD = r"[\p{L}\p{N}_]"
# A mention or hashtag: the sign and the whole run of word characters after it.
TAG = "[@#]" + WORD + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), "^" + WS + "+|" + WS + "+$", "")


def normalize_text(c: Column | str) -> Column:
    """Strip outer white space, then lower-case; every script is kept. Null stays null."""
    return F.lower(strip_ws(c))


def clean_tokens(c: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """The scorer's tokens of a comment, as an array of lower-case ASCII words.

    Steps: lower-case; delete mentions and hashtags whole; keep only 'a'-'z'
    and white space (so 'well-made' fuses to 'wellmade'); split on white space;
    drop stop words, keeping order and repeats. Null gives null.
    """
    stop = list(ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    lowered = F.lower(_col(c))
    untagged = F.regexp_replace(lowered, TAG, "")
    # Deleting everything but a-z and white space, then taking runs of a-z,
    # equals "white space to space, delete the rest, split on spaces".
    letters = F.regexp_replace(untagged, "[^a-z" + WS_CHARS + "]", "")
    tokens = F.regexp_extract_all(letters, F.lit("[a-z]+"), 0)
    if not stop:
        return tokens
    stop_lits = [F.lit(w) for w in stop]
    return F.filter(tokens, lambda w: ~w.isin(*stop_lits))


def clean_text(c: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """The cleaned comment: the tokens of :func:`clean_tokens` joined by single spaces."""
    return F.array_join(clean_tokens(c, stop_words), " ")


def report_words(c: Column | str) -> Column:
    """Words of raw text for word counts: white space splits, anything that is
    not a Unicode letter, number or '_' is deleted, case is folded.
    """
    spaced = F.regexp_replace(_col(c), WS, " ")
    kept = F.regexp_replace(spaced, r"[^\p{L}\p{N}_ ]", "")
    return F.regexp_extract_all(F.lower(kept), F.lit("[^ ]+"), 0)


def contains_regex(c: Column | str, term: str) -> Column:
    """Case-insensitive (Unicode) regex search anywhere in the text. Invalid
    patterns raise at execution, as the Java regex compiler reports them."""
    return _col(c).rlike("(?iu)" + term)


def contains_literal(c: Column | str, term: str) -> Column:
    """Case-insensitive literal search: every character of ``term`` is literal."""
    return _col(c).rlike("(?iu)" + _quote_java(term))


def _quote_java(term: str) -> str:
    # \Q..\E quoting, splitting any \E inside the term.
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
