"""Chat training examples by prefix-target expansion.

Every assistant turn is an example of its own: all turns before it are the context, and only the reply is trained on.
A conversation is rendered once.  An example is a prefix of that rendering with a span for the reply, so a conversation
of n turns gives up to n examples without copying its text n times.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where backslashes stand between, so no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def expand(turns: DataFrame) -> DataFrame:
    """Rendered turns and the examples they end: ``conv_id, position, offset, rendered, reply_start, reply_end``.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts count as empty, a line break in a role as a space,
    and turns with equal numbers are put in order of role and text.  Rows of a conversation come out together and in
    order, ``offset`` characters after the conversation's start.  A row with a ``reply_start`` is an example: its text is
    the conversation up to ``reply_end``, its loss covers ``reply_start`` to ``reply_end``.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"\n", " ")
    rows = turns.select("conv_id", "turn", escape(role).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, offset = object(), 0, 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != current:
                    current, position, offset = conv_id, 0, 0
                head, tail = f"{START}{role}\n", f"{END}\n"
                reply = offset + len(head) if role == "assistant" else None
                out.append((position, offset, head + text + tail, reply, None if reply is None else reply + len(text)))
                position, offset = position + 1, offset + len(head) + len(text) + len(tail)
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", "position", "offset", "rendered", "reply_start", "reply_end"])

    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, offset long, rendered string, reply_start long, reply_end long")


def examples(expanded: DataFrame, rest: bool = False) -> DataFrame:
    """One complete example per assistant turn, from the output of ``expand`` in its order: ``conv_id, position, text, reply_start, reply_end``.

    ``text`` has all turns before the reply as context, and ends with the reply and its closing mark.  Only the characters from
    ``reply_start`` to ``reply_end`` are trained on.  With ``rest``, a conversation that doesn't end with a reply also has a last
    row without one: the whole conversation, of which nothing is trained on.
    """
    id_type = expanded.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context: list[str] = []
        open_row = None

        def example(conv_id: pa.Array, position: int, start: int | None, end: int | None) -> pa.RecordBatch:
            columns = [pa.array([position], pa.int64()), pa.array(["".join(context)]), pa.array([start], pa.int64()), pa.array([end], pa.int64())]
            return pa.RecordBatch.from_arrays([conv_id, *columns], names=["conv_id", "position", "text", "reply_start", "reply_end"])

        for batch in batches:
            for i, (position, rendered, start, end) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("position", "rendered", "reply_start", "reply_end")), strict=True)):
                if position == 0:
                    if open_row and rest:
                        yield example(*open_row, None, None)
                    context.clear()
                context.append(rendered)
                open_row = (batch.column("conv_id").slice(i, 1), position) if start is None else None
                if start is not None:
                    # One example a batch: together, those of a long conversation are far longer than the conversation.
                    yield example(batch.column("conv_id").slice(i, 1), position, start, end)
        if open_row and rest:
            yield example(*open_row, None, None)

    return expanded.mapInArrow(run, f"conv_id {id_type.simpleString()}, position long, text string, reply_start long, reply_end long")


def digests(formatted: DataFrame) -> DataFrame:
    """Checksums of each conversation as read back from the output of ``examples`` with ``rest``, in its order.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.  An example repeats the one before as its
    context, so only what it adds is read, and replies are taken from the spans that are trained on.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = formatted.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            values = (turns, all_turns.hexdigest(), loss, replies.hexdigest(), read)
            return pa.RecordBatch.from_arrays([conversation, *(pa.array([v]) for v in values)], names=names)

        conversation, last, turns, loss, read = None, -1, 0, 0, 0
        for batch in batches:
            for i, (position, text, start, end) in enumerate(zip(*(batch.column(c) for c in ("position", "text", "reply_start", "reply_end")), strict=True)):
                position, text, start, end = position.as_py(), text.as_py(), start.as_py(), end.as_py()
                conv_id = batch.column("conv_id").slice(i, 1)
                if conversation is None or position <= last or not conv_id.equals(conversation):
                    if conversation is not None:
                        yield closed()
                    conversation, turns, loss, read, all_turns, replies = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for turn in _TURN.finditer(text, read):
                    turns += 1
                    all_turns.update("".join(f"{unescape(x)}\n" for x in turn.groups()).encode())
                if start is not None:
                    reply = unescape(text[start:end])
                    loss += len(reply)
                    replies.update(reply.encode())
                last, read = position, len(text)
        if conversation is not None:
            yield closed()

    return formatted.mapInArrow(run, f"conv_id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
