"""Training examples from conversations, one for each assistant turn.

A turn is written as ``<|im_start|>role``, a line break, its text,
``<|im_end|>`` and a line break.  Every assistant turn becomes an example: all
turns before it are its ``context``, and its text, the ``reply``, alone is
trained.  Contexts are written whole, so an example can be trained on without
the others.  Their length grows with the square of a conversation's turns;
``read_back`` therefore digests them where they are made and never shuffles them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surveil.llm.staging import texts, type_of
from surveil.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of control strings, of this template and of other common ones.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>)"
_PLAIN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")

#: Characters of context after which a task hands on its examples.
BATCH_CHARS = 4_000_000
#: A line break or backslash as a role line writes it.
_ROLE = re.compile(r"\\(n|\\)")


def escape(text: str) -> str:
    """Put a backslash into every control string; one more if it has some."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _in_order(rows: DataFrame, conv_col: str, *order: str) -> DataFrame:
    return rows.repartition(conv_col).sortWithinPartitions(conv_col, *order)


class _Writer:
    """Examples of the conversations of one task, turn by turn."""

    def __init__(self, trained: str) -> None:
        self.trained, self.conv, self.begun, self.text, self.example = trained, None, False, "", 0
        self.rows: list[tuple] = []
        self.held = 0

    def close(self, reply: str | None) -> None:
        self.rows.append((self.conv, self.example, len(self.text), self.text, reply))
        self.held += len(self.text)
        self.example += 1
        self.text += reply or ""

    def turn(self, conv: object, role: str, text: str) -> None:
        if self.begun and conv != self.conv:
            self.close(None)
            self.text, self.example = "", 0
        self.conv, self.begun = conv, True
        self.text += START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        if role == self.trained:
            self.close(escape(text))
        else:
            self.text += escape(text)
        self.text += END + "\n"


def expand_replies(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text", trained: str = "assistant") -> DataFrame:
    """Write every conversation as examples, one for each ``trained`` turn.

    One row for each example: the conversation, ``example`` (from 0),
    ``context_chars``, ``context`` (all turns before the reply, and its role
    line) and ``reply``, the only text that is trained.  The last row of a
    conversation has no reply; its context is the whole conversation.  Null
    texts and roles count as empty, turns that repeat a number are ordered by
    role and text, and null conversation ids form one conversation.
    """
    schema = StructType.fromDDL(f"conv {type_of(turns, conv_col)}, example long, context_chars long, "
                                "context string, reply string")
    arrow = to_arrow_schema(schema)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(arrow.names, r, strict=True)) for r in rows], schema=arrow)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(trained)
        for batch in batches:
            for conv, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv", "role", "text")), strict=True):
                writer.turn(conv, role or "", text or "")
                if writer.held > BATCH_CHARS:
                    yield batch_of(writer.rows)
                    writer.rows, writer.held = [], 0
        if writer.begun:
            writer.close(None)
            yield batch_of(writer.rows)

    ship_package(turns.sparkSession)
    named = texts(turns, text_col).select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                                          F.col(role_col).cast("string").alias("role"), F.col(text_col).alias("text"))
    return _in_order(named, "conv", "turn", "role", "text").mapInArrow(write, schema).withColumnRenamed("conv", conv_col)


def whole_contexts(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The rows to train on: each reply with its whole context."""
    return examples.where("reply is not null").select(conv_col, "example", "context", "reply")


def read_back(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Parse written examples and digest what they say, per conversation.

    ``n_turns``, ``turns_sha256`` (of role, line break, text, line break for
    each turn), ``loss_chars`` and ``loss_sha256`` (of the trained texts alone)
    and ``formatted_chars`` (of all rows, each with its whole context).  Only
    the replies are brought together by conversation, and read as a stream.
    """
    conv = type_of(examples, conv_col)
    parsed = StructType.fromDDL(f"conv {conv}, example long, chars long, n_turns long, turns_sha256 string, reply string")
    schema = StructType.fromDDL(f"conv {conv}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    arrow, out = to_arrow_schema(parsed), to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = [(None, None) if t is None else _digest_turns(t) for t in batch.column("whole").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(n) for n in ("conv", "example", "chars")), pa.array([n for n, _ in said], pa.int64()),
                pa.array([d for _, d in said], pa.string()), batch.column("reply").cast(arrow.field("reply").type)], schema=arrow)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, trained, chars = hashlib.sha256(), 0, 0
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                chars += r["chars"]
                if r["reply"] is not None:
                    text = unescape(r["reply"])
                    trained += len(text)
                    loss.update(text.encode())
                else:  # the last row of a conversation
                    done.append((r["conv"], r["n_turns"], r["turns_sha256"], trained, loss.hexdigest(), chars))
                    loss, trained, chars = hashlib.sha256(), 0, 0
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, d, strict=True)) for d in done], schema=out)

    ship_package(examples.sparkSession)
    rows = examples.select(F.col(conv_col).alias("conv"), F.col("example").cast("long").alias("example"),
                           (F.length("context") + F.coalesce(F.length("reply"), F.lit(0))).cast("long").alias("chars"),
                           F.when(F.col("reply").isNull(), F.col("context")).alias("whole"), "reply")
    return _in_order(rows.mapInArrow(parse, parsed), "conv", "example").mapInArrow(read, schema).withColumnRenamed("conv", conv_col)


def _digest_turns(conversation: str) -> tuple[int, str]:
    """The number of turns of a written conversation, and the digest of what they say."""
    said = hashlib.sha256()
    *turns, _ = conversation.split(END + "\n")
    for turn in turns:
        role, text = turn.removeprefix(START).split("\n", 1)
        role = _ROLE.sub(lambda m: "\n" if m[1] == "n" else m[1], role)
        said.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
    return len(turns), said.hexdigest()
