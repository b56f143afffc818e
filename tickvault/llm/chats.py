"""Chat records of any layout, written in one training template.

A record's fingerprint is a hash of its nested field paths.  It selects a declared
mapping, which says where turns, roles and texts lie.  The template marks each turn
and escapes its own control strings inside texts, so that formatted text reads back
to the same turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names an array whose elements hold ``role`` and ``text``, or
    ``fields`` lists pairs of role and top-level field, in the order of the turns.
    ``optional`` fields may be missing.  ``roles`` translates role names.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def fingerprints(self) -> list[str]:
        if self.turns:
            return [fingerprint({self.turns: turns}) for turns in ([], [{self.role: "", self.text: ""}])]
        kept = [{name: "" for _, name in self.fields}]
        for name in self.optional:
            kept += [{k: v for k, v in x.items() if k != name} for x in kept]
        return [fingerprint(x) for x in kept]


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("instruction", fields=(("system", "system"), ("user", "instruction"), ("assistant", "output")), optional=("system",)),
    Layout("prompt", fields=(("user", "prompt"), ("assistant", "response"))),
)


def fingerprint(record: object) -> str:
    """Hash of the record's field paths; array elements share the path of their array."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            for key, inner in value.items():
                paths.add(f"{path}/{key}")
                stack.append((f"{path}/{key}", inner))
        elif isinstance(value, list):
            stack += [(f"{path}[]", inner) for inner in value]
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted text, and the ranges of it that the loss covers: the assistant's texts."""
    parts, mask, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            mask.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns = [x.partition(TEXT) for x in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text.removesuffix(END))) for role, _, text in turns]


def canonical_turns(record: object, layout: Layout) -> list[tuple[str, str]]:
    if layout.turns:
        found = [(x.get(layout.role), x.get(layout.text)) for x in record[layout.turns] or [] if x]
        found = [(layout.roles.get(role, role), text) for role, text in found]
    else:
        found = [(role, record[name]) for role, name in layout.fields if name in record]
    return [tuple("" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False) for x in turn)
            for turn in found]


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format chat records of mixed layouts.

    ``records`` has ``conv_id`` (bigint) and ``record`` (JSON text).  Returns, for every
    row, ``conv_id``, ``layout`` (null where no layout has the record's fingerprint, also
    for null or malformed records), ``formatted`` (then null) and ``loss``: the character
    ranges that training learns from, end exclusive.  Null roles and texts are empty.
    """
    known = {x: layout for layout in layouts for x in layout.fingerprints()}
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts, masks = [], [], []
            for value in batch.column(1):
                try:
                    record = json.loads(value.as_py() or "null")
                except ValueError:
                    record = None
                layout = known.get(fingerprint(record)) if isinstance(record, dict) else None
                text, mask = write_turns(canonical_turns(record, layout)) if layout else (None, [])
                names.append(layout and layout.name)
                texts.append(text)
                masks.append([{"start": a, "end": b} for a, b in mask])
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(texts, pa.string()),
                                   pa.array(masks, span)], ["conv_id", "layout", "formatted", "loss"])

    return records.select(F.col("conv_id").cast("long"), "record").mapInArrow(
        run, "conv_id long, layout string, formatted string, loss array<struct<start: long, end: long>>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[list] = [[] for _ in range(5)]
        for text, mask in zip(batch.column("formatted"), batch.column("loss"), strict=True):
            text = text.as_py() or ""
            turns = read_turns(text)
            learnt = "".join(unescape(text[x["start"]:x["end"]]) for x in mask.as_py() or [])
            row = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                   len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text))
            for column, value in zip(out, row, strict=True):
                column.append(value)
        yield pa.record_batch([batch.column("conv_id"), *(pa.array(x) for x in out)],
                              ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def chat_digests(chats: DataFrame) -> DataFrame:
    """Turns and learnt text as read back from formatted chats, as counts and digests."""
    return chats.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
