"""Chat formatting: turns become text segments with a loss flag each, and can be read back exactly.

A template names, for each role, the strings around its text, whether the text is trained on, and which
roles may follow. A finite-state machine over the roles checks the order of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


class Role(NamedTuple):
    opening: str
    closing: str
    loss: bool
    followers: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """roles: by name. first: who may begin. named: around the name of any role that has no entry."""
    roles: dict[str, Role]
    first: tuple[str, ...]
    named: tuple[str, str]
    end: str

    def control(self) -> re.Pattern:
        marks = [x.strip() for r in self.roles.values() for x in r[:2]] + [*self.named, self.end]
        return re.compile("|".join(re.escape(x) for x in sorted({*marks, "\\"} - {""}, key=len, reverse=True)))

    def around(self, role: str) -> tuple[str, str, bool]:
        if role in self.roles:
            return self.roles[role][:3]
        return self.named[0] + self.escape(role) + self.named[1], self.end, False

    def escape(self, text: str) -> str:
        """Put a backslash behind the first character of every control string and backslash in a text."""
        return self.control().sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\\\|\\", lambda m: m[0][1:], text)

    def read_turn(self, text: str) -> tuple[str, str, int] | None:
        """Role, text and length of the turn that a formatted text begins with; None if it isn't whole."""
        for name, role in sorted(self.roles.items(), key=lambda x: -len(x[1].opening)):
            if not role.opening and text.startswith(self.named[0]):
                name_end = text.find(self.named[1])
                start, end, closing = name_end + len(self.named[1]), text.find(self.end, name_end), self.end
                name = self.unescape(text[len(self.named[0]):name_end])
            elif text.startswith(role.opening):
                start, end, closing = len(role.opening), text.find(role.closing, len(role.opening)), role.closing
            else:
                continue
            return None if end < 0 else (name, self.unescape(text[start:end]), end + len(closing))
        return None


INSTRUCTIONS = Template(
    roles={
        "system": Role("<<SYS>>\n", "\n<</SYS>>\n", False, ("user",)),
        "user": Role("[INST] ", " [/INST]", False, ("assistant",)),
        "assistant": Role("", "</s>", True, ("user",)),
    },
    first=("system", "user"), named=("<<ROLE>>", "<</ROLE>>"), end="</s>")

SEGMENTS = "conv_id long, segment long, text string, loss boolean, in_order boolean"
SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _mapped(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    types = [kinds[x.split()[1]] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(rows(row for b in batches for part in range(0, b.num_rows, 500) for row in b.slice(part, 500).to_pylist()),
                        names, types)
    return df.mapInArrow(run, schema)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Segments of every conversation's formatted text: conv_id, segment, text, loss, in_order.

    turns needs conv_id, turn, role and text; other columns are ignored. Turns are taken by turn number,
    nulls first; equal numbers by role and text; repeated rows are all kept. A null role or text is empty,
    a null conv_id is a conversation of its own. Turns that break the template's order are formatted like
    any other and marked in_order = false. Rows stream through in order, so a conversation of any length
    needs little memory.
    """
    def rows(turns: Iterator[dict]) -> Iterator[tuple]:
        conv, number, state = object(), 0, None
        for t in turns:
            if t["conv_id"] != conv:
                conv, number, state = t["conv_id"], 0, None
            role = t["role"]
            allowed = template.first if state is None else template.roles[state].followers if state in template.roles else ()
            opening, closing, loss = template.around(role)
            for text, flag in ((opening, False), (template.escape(t["text"]), loss), (closing, False)):
                if text:
                    yield conv, number, text, flag, role in allowed
                    number += 1
            state = role

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"),
               *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return _mapped(ordered, rows, SEGMENTS)


def read_conversations(segments: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Parse formatted segments back into turns and sum up each conversation, with digests of its texts."""
    def rows(segments: Iterator[dict]) -> Iterator[tuple]:
        conv, held = object(), None
        for s in segments:
            if s["conv_id"] != conv:
                if held:
                    yield held.row(conv)
                conv, held = s["conv_id"], Reading(template)
            held.add(s["text"], s["loss"], s["in_order"])
        if held:
            yield held.row(conv)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return _mapped(ordered, rows, SUMMARY)


class Reading:
    """What has been read of one conversation."""

    def __init__(self, template: Template):
        self.template, self.text = template, ""
        self.turns, self.trained = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.in_order = True

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.text += text
        self.chars += len(text)
        self.in_order &= in_order
        if loss:
            plain = self.template.unescape(text)
            self.trained.update(plain.encode())
            self.loss_chars += len(plain)
        elif turn := self.template.read_turn(self.text):
            role, plain, length = turn
            self.turns.update(f"{role}\n{plain}\n".encode())
            self.n_turns += 1
            self.text = self.text[length:]

    def row(self, conv: int | None) -> tuple:
        if self.text:
            raise ValueError(f"conversation {conv} ends within a turn")
        return (conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.trained.hexdigest(), self.chars, self.in_order)
