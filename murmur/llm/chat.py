"""Chat formatting: conversations as training text with a loss mask.

A template says how a turn is marked, which roles may follow each other and
which roles the model learns from. Each turn becomes segments of text, each
with a flag that tells whether it counts for the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the order of roles, and what must not appear in a text unescaped.

    ``follows`` maps each role to those that may come next; the empty role
    stands for the start of a conversation.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learned: Sequence[str] = ("assistant",)
    follows: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    control: Sequence[str] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column, template: Template) -> Column:
    """Put a backslash before each backslash and after the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for word in template.control:
        text = F.replace(text, F.lit(word), F.lit(word[0] + "\\" + word[1:]))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: drop each backslash and keep the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Each turn as segments of text with loss flags, in order.

    Columns: conv_id, position (from 1), valid, segments (text, loss). The text
    of a conversation is that of its segments, one after the other. valid tells
    whether the role may follow the one before it; a turn out of order is
    formatted all the same. Turns go by number, without one last, and among
    equals by role and text. A null role or text is empty; a null conv_id is a
    conversation of its own.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = rows.withColumn("position", F.row_number().over(order)).withColumn("last", F.lag("role", 1, "").over(order))
    moves = [F.lit(f"{last}\n{role}") for last, roles in template.follows.items() for role in roles]
    header = F.replace(escape(F.col("role"), template), F.lit("\n"), F.lit("\\\n"))
    segments = [(F.concat(F.lit(template.start), header, F.lit("\n")), F.lit(False)),
                (escape(F.col("text"), template), F.col("role").isin(*template.learned)),
                (F.lit(template.end), F.lit(False))]
    return rows.select("conv_id", "position", F.concat_ws("\n", "last", "role").isin(*moves).alias("valid"),
                       F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments]).alias("segments"))


def read_turns(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read role and text back from the formatted turns, and what is under the loss mask.

    Columns: conv_id, position, valid, role, text, learned (the unescaped text
    under the mask), n_chars (length of the formatted turn).
    """
    start, end = (re.escape(mark).replace("\\\n", "\n") for mark in (template.start, template.end))
    pattern = rf"(?s)^{start}((?:[^\\\n]|\\.)*+)\n(.*){end}$"
    masked = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: s.text), "")
    rows = formatted.select("conv_id", "position", "valid", F.array_join("segments.text", "").alias("whole"), masked.alias("masked"))
    return rows.select("conv_id", "position", "valid", unescape(F.regexp_extract("whole", pattern, 1)).alias("role"),
                       unescape(F.regexp_extract("whole", pattern, 2)).alias("text"), unescape(F.col("masked")).alias("learned"),
                       F.char_length("whole").alias("n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each conversation that was read back, with digests of its turns and of what is learned from it.

    The turns of a conversation pass through one task in order, a batch at a
    time: however long it is, only the state of its digests is kept.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "valid", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state, done = None, []

        def finished(rows: list) -> pa.RecordBatch:
            columns = zip(*[(c, n, ok, a.hexdigest(), chars, b.hexdigest(), size) for c, n, ok, a, chars, b, size in rows])
            kinds = [kind, pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    done += [state] if state else []
                    state = [row["conv_id"], 0, True, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2] &= row["valid"]
                state[3].update(f"{row['role']}\n{row['text']}\n".encode())
                state[4] += len(row["learned"])
                state[5].update(row["learned"].encode())
                state[6] += row["n_chars"]
            if done:
                yield finished(done)
                done = []
        if state:
            yield finished([state])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(digest, f"conv_id {kind}, n_turns long, valid boolean, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
