"""Format conversations as training text, with a mask of what the model learns to say."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Strings that steer chat models start with one of these characters and go on as given here.
#: Inside texts and roles a backslash after the first character makes them plain text.
CONTROL = r"(?:(?<=<)(?=\\*(?:\||/?s>))|(?<=\[)(?=\\*/?INST\])|(?<=\|)(?=\\*>))"
ESCAPE = re.compile(CONTROL)
UNESCAPE = re.compile(CONTROL + r"\\")


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives the text back exactly."""
    return ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub("", text)


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles are learnt, and which role may follow which.

    The machine's state is the last role; ``start`` is its first state, and a
    conversation is well formed if every step is listed and it ends in ``final``.
    """

    opening: str = "<|{role}|>"
    closing: str = "<|end|>\n"
    learnt: frozenset[str] = frozenset({"assistant"})
    start: str = ""
    steps: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )
    final: frozenset[str] = frozenset({"assistant"})

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """(text, is learnt) in order: the opening mark, the escaped text, the closing mark."""
        return [(self.opening.format(role=escape(role)), False), (escape(text), role in self.learnt), (self.closing, False)]

    def read(self, turn: str) -> tuple[str, str]:
        """The role and text of one formatted turn."""
        before, after = self.opening.split("{role}")
        role, _, text = turn.removeprefix(before).removesuffix(self.closing).partition(after)
        return unescape(role), unescape(text)


SEGMENTS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("learnt", T.ArrayType(T.BooleanType())),
        T.StructField("follows", T.BooleanType()),
        T.StructField("may_end", T.BooleanType()),
    ]
)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """A row for each turn, in order within its conversation: its text segments and their loss flags.

    ``follows`` tells whether the turn's role may follow the one before it, and
    ``may_end`` whether the conversation may end here.  Rows are ordered by turn
    (NULL last), then role and text, so ties and repeated rows have a fixed order.
    NULL roles and texts count as empty; rows without a conv_id form one
    conversation.  A conversation streams through its task turn by turn and is
    never held as a whole.
    """
    rows = (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = object(), template.start
        for batch in batches:
            out: list[tuple] = []
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != last:
                    last, state = conv, template.start
                role = role or ""
                parts = template.segments(role, text or "")
                follows = role in template.steps.get(state, ())
                state = role
                out.append((conv, turn, [p for p, _ in parts], [m for _, m in parts], follows, role in template.final))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ARROW, strict=True)] if out else [pa.array([], t) for t in ARROW], names=SEGMENTS.names)

    return rows.mapInArrow(run, SEGMENTS)


ARROW = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.bool_()), pa.bool_(), pa.bool_()]
DIGESTS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType()),
        T.StructField("well_formed", T.BooleanType()),
    ]
)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format the conversations and read them back: a row for each with its turns' and learnt text's digests.

    Reads the formatted turns in the order and partitions in which they are
    made.  A digest covers a whole conversation, so it is fed turn by turn in
    one task, with constant memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = object(), None
        for batch in batches:
            done = []
            for conv, _, parts, learnt, follows, may_end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != last or seen is None:
                    if seen:
                        done.append(closed(last, seen))
                    last, seen = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True, False]
                turn = "".join(parts)
                role, text = template.read(turn)
                said = "".join(unescape(p) for p, m in zip(parts, learnt, strict=True) if m)
                seen[0] += 1
                seen[1].update(f"{role}\n{text}\n".encode())
                seen[2] += len(said)
                seen[3].update(said.encode())
                seen[4] += len(turn)
                seen[5] &= follows
                seen[6] = may_end
            yield table(done)
        yield table([closed(last, seen)] if seen else [])

    def closed(conv: int | None, seen: list) -> tuple:
        return (conv, seen[0], seen[1].hexdigest(), seen[2], seen[3].hexdigest(), seen[4], seen[5] and seen[6])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=DIGESTS.names)

    return format_turns(turns, template).mapInArrow(run, DIGESTS)
