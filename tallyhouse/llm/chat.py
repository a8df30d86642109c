"""Rebuilding conversations from their event logs, and rendering them for training.

A log holds events in order: ``message`` starts a message, ``delta`` adds to the
latest one, ``edit`` replaces the text of the latest message (of the event's role,
if it names one), and ``regenerate`` drops the latest assistant message with all
that followed it and starts another.  Any other kind, null too, counts as
``message``.  Null roles and texts count as empty.

Events are first sorted out by message, then each message is put together and rendered
on its own.  So a conversation may be far larger than what one task can hold.

The rendered form marks each turn.  Whatever looks like a mark inside a text gets
one more backslash behind its ``<``, so the turns can be read back exactly.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import column, pieces

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*)\n((?s:.*?))" + re.escape(END) + r"\n")
#: Rows that leave a task at a time.
ROWS = 1000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role must stay on its line as well."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Messages:
    """The messages of a conversation as its events come by, without their texts: a few numbers for each.

    Events are numbered.  A message is named by the event that started it, and its text
    begins with the event ``begins``.
    """

    def __init__(self) -> None:
        self.names, self.begins, self.roles = array("q"), array("q"), array("q")
        self.codes: dict[str, int] = {}
        self.places: list[array] = []  # for each role, where its messages are

    def fold(self, kind: str | None, role: str | None, number: int) -> int:
        """Apply one event; returns the message that its text belongs to."""
        if kind == "delta" and self.names:
            return self.names[-1]
        if kind == "edit" and self.names:
            own = [len(self.names) - 1] if role is None else self.places[self.codes[role]] if role in self.codes else []
            if own:
                self.begins[own[-1]] = number
                return self.names[own[-1]]
        if kind == "regenerate":
            if "assistant" in self.codes and (own := self.places[self.codes["assistant"]]):
                last = own[-1]
                while len(self.names) > last:
                    self.names.pop()
                    self.begins.pop()
                    self.places[self.roles.pop()].pop()
            role = role or "assistant"
        code = self.codes.setdefault(role or "", len(self.codes))
        if code == len(self.places):
            self.places.append(array("q"))
        self.places[code].append(len(self.names))
        self.names.append(number)
        self.begins.append(number)
        self.roles.append(code)
        return number

    def turns(self) -> Iterator[tuple[int, int, int, str]]:
        """message, turn (0, 1, ...), begins and role of each message that is left."""
        roles = list(self.codes)
        for turn, (name, begins, code) in enumerate(zip(self.names, self.begins, self.roles)):
            yield name, turn, begins, roles[code]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered turns, and where the texts of the assistant stand, in characters."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_logs(events: DataFrame, conversation: str, order: list[str], kind: str = "kind",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each turn: the conversation's id, ``turn`` (0, 1, ...), ``formatted`` and its place.

    A conversation's rendered form is that of its turns in order.  ``start`` is where the turn
    begins in it, and ``loss_start`` and ``loss_end`` are where a text of the assistant stands, in
    characters; null for other roles.

    Events are sorted by ``order``, nulls last; events that tie keep no defined
    order, so name columns that tell them apart.  Rows without a conversation id form
    one conversation.  One task sees a conversation's events stream by and holds a few
    numbers for each message; only single messages are held whole.
    """
    id_type = events.schema[conversation].dataType.simpleString()
    rows = (events.select(F.col(conversation).alias("_id"), F.col(kind).alias("kind"), F.col(role).alias("role"),
                          F.col(text).alias("text"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(order)])
            .repartition("_id")
            .sortWithinPartitions("_id", *[F.col(f"_{i}").asc_nulls_last() for i in range(len(order))])
            .select("_id", "kind", "role", "text"))

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each event's text with its message, and a row without text for each message that is left."""
        current, messages, number, id_kind, out = None, None, 0, None, []

        def flush() -> pa.RecordBatch:
            kinds = [id_kind, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                               names=["_id", "message", "number", "piece", "turn", "begins", "role"])
            out.clear()
            return batch

        def close() -> Iterator[pa.RecordBatch]:
            for name, turn, begins, own in messages.turns():
                out.append((current, name, None, None, turn, begins, own))
                if len(out) >= ROWS:
                    yield flush()

        for batch in pieces(batches, ROWS):
            id_kind = column(batch, "_id").type
            for this, what, own, piece in zip(*(column(batch, c).to_pylist() for c in ("_id", "kind", "role", "text"))):
                if messages is None or this != current:
                    if messages is not None:
                        yield from close()
                    current, messages, number = this, Messages(), 0
                out.append((this, messages.fold(what, own, number), number, piece or "", None, None, None))
                number += 1
            yield flush()
        if messages is not None:
            yield from close()
            if out:
                yield flush()

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, ROWS):
            texts, spans = zip(*(render([t]) for t in zip(column(batch, "role").to_pylist(), column(batch, "text").to_pylist())))
            ends = [pa.array([s[0][end] if s else None for s in spans], pa.int64()) for end in (0, 1)]
            yield pa.RecordBatch.from_arrays([column(batch, "_id"), column(batch, "turn"), pa.array(texts, pa.string()), *ends],
                                             names=["_id", "turn", "formatted", "loss_start", "loss_end"])

    sorted_out = rows.mapInArrow(sort_out, f"_id {id_type}, message bigint, number bigint, piece string, turn bigint, begins bigint, role string")
    parts = F.array_sort(F.filter("parts", lambda p: p["number"] >= F.col("begins")))
    messages = (sorted_out.groupBy("_id", "message")
                .agg(F.max("turn").alias("turn"), F.max("begins").alias("begins"), F.max("role").alias("role"),
                     F.collect_list(F.when(F.col("number").isNotNull(), F.struct("number", "piece"))).alias("parts"))
                .where(F.col("turn").isNotNull())
                .select("_id", "turn", "role", F.array_join(F.transform(parts, lambda p: p["piece"]), "").alias("text")))
    turns = messages.mapInArrow(rendered, f"_id {id_type}, turn bigint, formatted string, loss_start bigint, loss_end bigint")
    before = Window.partitionBy("_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.length("formatted").cast("bigint")).over(before) - F.length("formatted")
    return turns.withColumn("start", start).select(
        F.col("_id").alias(conversation), "turn", "formatted", "start",
        (F.col("start") + F.col("loss_start")).alias("loss_start"), (F.col("start") + F.col("loss_end")).alias("loss_end"))
