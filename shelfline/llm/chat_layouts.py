"""Bring chat records of any known layout into turns and format them for training.

Records name things differently: a prompt and its completion, an instruction
with an output, a list of messages. The nested field paths of a record, hashed,
tell its layout. A layout is declared by those paths and says where each turn's
role and text are found.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Layout:
    """Either single fields, each a turn of a fixed role, or a list with a role and a text per item."""

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    optional: frozenset[str] = frozenset()
    items: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> Iterator[frozenset[str]]:
        """The field paths of every record of this layout."""
        if self.items:
            yield frozenset({f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"})
            return
        needed = frozenset(f for _, f in self.turns) - self.optional
        for n in range(len(self.optional) + 1):
            for more in itertools.combinations(sorted(self.optional), n):
                yield needed | frozenset(more)

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.items:
            found = [(item.get(self.role) or "", item.get(self.text) or "") for item in record[self.items]]
            return [(self.roles.get(role, role), text) for role, text in found]
        merged: list[tuple[str, str]] = []
        for role, name in self.turns:
            text = record.get(name)
            if text is None:
                continue
            if merged and merged[-1][0] == role:  # an instruction and its input are one turn
                merged[-1] = (role, f"{merged[-1][1]}\n\n{text}")
            else:
                merged.append((role, text))
        return merged


LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout("conversations", items="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=frozenset({"system"})),
    Layout("question", turns=(("system", "system"), ("user", "question"), ("assistant", "answer")), optional=frozenset({"system"})),
    Layout("instruction", turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=frozenset({"system", "input"})),
)


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all leaves; items of a list share theirs."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def schema_fingerprint(paths) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


BY_FINGERPRINT = {schema_fingerprint(paths): layout for layout in LAYOUTS for paths in layout.paths()}

#: A control string of the template, or one that was escaped by backslashes after its first character.
_CONTROL = r"([<\[])(\\*)(?=/?s>|/?INST\]|/?ROLE[ \]])"
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE ([^\]]*)\] (.*?) \[/ROLE\]| (.*?) </s>", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into each control string of a text."""
    return re.sub(_CONTROL, r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(_CONTROL, lambda m: m[1] + m[2][1:], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text, and start and end of the assistant's texts in it, which the loss is taken on."""
    out, at, spans = ["<s>"], 3, []
    for role, text in turns:
        safe = escape(text)
        before, after = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}.get(
            role, (f"[ROLE {quote(role, safe='')}] ", " [/ROLE]"))
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(safe)))
        out += [before, safe, after]
        at += len(before) + len(safe) + len(after)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a training text was made from."""
    turns, at = [], 3
    while at < len(formatted):
        match = _TURN.match(formatted, at)
        user, role, other, assistant = match.groups()
        turns.append(("user", unescape(user)) if user is not None else (unquote(role), unescape(other)) if role is not None
                     else ("assistant", unescape(assistant)))
        at = match.end()
    return turns


def format_records(records: DataFrame, *, key: str = "conv_id", record: str = "record") -> DataFrame:
    """Format chat records, given as JSON objects.

    Returns ``key``, ``fingerprint``, ``layout``, ``formatted`` and ``loss`` (start
    and end of each masked-in span, in characters), a row per row of ``records``. A
    record of unknown layout, a null one and one that is no JSON object have null
    in the last three, so that new layouts can be counted and declared. Null roles
    and texts of listed messages count as empty. Other columns are left out.
    """
    def convert(text: str | None) -> tuple:
        try:
            value = json.loads(text or "")
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return None, None, None, None
        mark = schema_fingerprint(field_paths(value))
        layout = BY_FINGERPRINT.get(mark)
        if layout is None:
            return mark, None, None, None
        formatted, spans = format_turns(layout.read(value))
        return mark, layout.name, formatted, [{"start": a, "end": b} for a, b in spans]

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(convert, batch.column(1).to_pylist()))) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.string()) for c in columns[:3]], pa.array(columns[3], spans)],
                [key, "fingerprint", "layout", "formatted", "loss"])

    kind = records.schema[key].dataType.simpleString()
    return records.select(key, record).mapInArrow(
        convert_batches, f"`{key}` {kind}, fingerprint string, layout string, formatted string, loss array<struct<start:int,end:int>>")


def digest_formatted(formatted: DataFrame, *, key: str = "conv_id") -> DataFrame:
    """Read formatted chats back and digest their turns and the text under the loss mask."""
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def digest(text: str | None, loss: list | None) -> tuple:
        if text is None:
            return None, None, None, None, None
        turns = read_turns(text)
        learned = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
        return len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), sha(learned), len(text)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(digest, batch.column(2).to_pylist(), batch.column(3).to_pylist()))) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c, k) for c, k in zip(columns, kinds)]], [key, "layout", *names])

    kind = formatted.schema[key].dataType.simpleString()
    return formatted.select(key, "layout", "formatted", "loss").mapInArrow(
        digest_batches, f"`{key}` {kind}, layout string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                        "formatted_chars long")
