"""Turning chat records of many layouts into one training format.

Records are JSON objects, such as prompts with responses, instructions with
outputs or lists of messages.  Which layout a record has is told by its
fingerprint, a hash of its nested field paths; the fingerprint selects a
declarative ``Layout``, which names the fields that hold roles and texts.
``canonical_turns`` gives every record's turns, and ``unknown_layouts`` reports
the field paths that no layout fits.

``format_turns`` writes a turn as ``<|im_start|>role``, a new line, the text and
``<|im_end|>`` with a new line.  Control strings inside texts are escaped: a
backslash goes between ``<`` and ``|``, behind those already there, so that the
text can be restored exactly.  A conversation is its turns one after the other.
The loss mask covers the assistant's texts.

Null roles and texts count as empty.  Records that are null or no JSON object
have no turns and no layout, and nor have those of an unknown layout.  Turns at
the same place of a conversation, such as repeated records, all stay, in the
order of their contents.  Other columns are ignored, and empty tables give no rows.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_batches import map_texts, python_values, text_slices

BEGIN, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are.

    ``turns`` pairs a role with the fields whose texts make up its turn, parted by a blank line; a turn none of
    whose fields is there is left out.  With ``each``, the record has a list of that name, and ``role`` and ``text``
    name the fields of its items; without it but with ``role``, the record itself is such an item.
    ``names`` gives roles their usual names.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    each: str | None = None
    role: str | None = None
    text: str | None = None
    names: dict[str, str] = field(default_factory=dict)

    def path_sets(self) -> Iterator[tuple[str, ...]]:
        """The sets of field paths that records of this layout have."""
        if self.role:
            prefix = f"{self.each}[]." if self.each else ""
            yield prefix + self.role, prefix + self.text
            if self.each:
                yield (f"{self.each}[]",)
            return
        fields = [name for _, names in self.turns for name in names]
        for size in range(1, len(fields) + 1):
            yield from combinations(fields, size)

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.role:
            items = record[self.each] if self.each else [record]
            return [(self.names.get(role := _text(item.get(self.role)), role), _text(item.get(self.text)))
                    for item in items]
        found = []
        for role, names in self.turns:
            parts = [_text(record[name]) for name in names if name in record]
            if parts:
                found.append((role, "\n\n".join(part for k, part in enumerate(parts) if part or not k)))
        return found


LAYOUTS = {
    "message": Layout(role="role", text="content"),
    "messages": Layout(each="messages", role="role", text="content"),
    "conversations": Layout(each="conversations", role="from", text="value",
                            names={"human": "user", "gpt": "assistant"}),
    "prompt": Layout((("user", ("prompt",)), ("assistant", ("completion",)))),
    "prompt_response": Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "instruction": Layout((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
}


def _text(value: object) -> str:
    if value is None:
        return ""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # JSON can hold halves of surrogate pairs, which no table can store.
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of a JSON value's innermost fields; list items share a path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {f"{path}[]" if isinstance(value, list) else path}


def fingerprint(paths: set[str] | tuple[str, ...]) -> int:
    """A hash of field paths, whatever their order, as a signed long."""
    return xxhash.xxh3_64_intdigest("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")) - (1 << 63)


def _parsed(record: str | None) -> dict | None:
    try:
        value = json.loads(record or "null")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _read_records(records: DataFrame, layouts: dict[str, Layout], with_turns: bool) -> DataFrame:
    known: dict[int, str] = {}
    for name, layout in layouts.items():
        for paths in layout.path_sets():
            known.setdefault(fingerprint(paths), name)
    kept = records.select("conv_id", "turn", "record")
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "record"):
                names, prints, paths, turns = [], [], [], []
                for text in python_values(part["record"]):
                    record = _parsed(text)
                    found = None if record is None else field_paths(record)
                    mark = None if found is None else fingerprint(found)
                    name = known.get(mark)
                    names.append(name)
                    prints.append(mark)
                    paths.append(None if name or found is None else _text(", ".join(sorted(found))))
                    turns.append([{"role": r, "text": t} for r, t in layouts[name].read(record)]
                                 if name and with_turns else [])
                yield pa.record_batch(
                    [part["conv_id"], part["turn"], pa.array(names, pa.string()), pa.array(prints, pa.int64()),
                     pa.array(paths, pa.string()), pa.array(turns, pa.list_(turn))],
                    ["conv_id", "turn", "layout", "fingerprint", "paths", "turns"])

    types = {name: kept.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return map_texts(kept, read, f"conv_id {types['conv_id']}, turn {types['turn']}, layout string, fingerprint long, "
                                 "paths string, turns array<struct<role:string,text:string>>")


def canonical_turns(records: DataFrame, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """``(conv_id, turn, part, role, text)``: every turn of ``records`` (``conv_id``, ``turn``, ``record``).

    ``turn`` orders a conversation's records and ``part`` the turns within a record.
    """
    found = _read_records(records, layouts or LAYOUTS, with_turns=True)
    return found.select("conv_id", "turn", F.posexplode("turns").alias("part", "one")).select(
        "conv_id", "turn", "part", "one.role", "one.text")


def unknown_layouts(records: DataFrame, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """``(fingerprint, paths, n)``: the field paths of records that no layout fits; null for what is no JSON object."""
    found = _read_records(records, layouts or LAYOUTS, with_turns=False).where("layout IS NULL")
    return found.groupBy("fingerprint").agg(F.min("paths").alias("paths"), F.count(F.lit(1)).alias("n"))


def _escaped(text: str) -> F.Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """The text before its control strings were escaped."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, part, formatted, loss_start, loss_chars)``: each turn as it stands in its conversation.

    ``loss_start`` and ``loss_chars`` tell which characters of ``formatted`` count for training; null for none.
    """
    head = F.concat(F.lit(BEGIN), F.replace(_escaped("role"), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))
    learned = F.col("role") == "assistant"
    return turns.withColumns({"head": head, "body": _escaped("text")}).select(
        "conv_id", "turn", "part", F.concat("head", "body", F.lit(f"{END}\n")).alias("formatted"),
        F.when(learned, F.length("head")).alias("loss_start"), F.when(learned, F.length("body")).alias("loss_chars"))


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if not (formatted.startswith(BEGIN) and formatted.endswith(f"{END}\n")):
        raise ValueError(f"not a formatted turn: {formatted[:80]!r}")
    role, text = formatted[len(BEGIN) : -len(END) - 1].split("\n", 1)
    return unescape(role.replace(NEW_LINE, "\n")), unescape(text)


class _Digest:
    """What one conversation's formatted turns say, added up turn by turn."""

    def __init__(self, conv_id: object):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int | None, loss_chars: int | None) -> None:
        role, text = parse_turn(formatted)
        self.turns += 1
        self.chars += len(formatted)
        self.said.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            learned = unescape(formatted[loss_start : loss_start + loss_chars])
            self.loss_chars += len(learned)
            self.learned.update(learned.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, numbers and digests of its turns and of the text under its loss mask, read back from the format.

    A conversation's turns pass one task in order but are never held together, so it may have any length.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "formatted")
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, done = None, []
        for batch in batches:
            for part in text_slices(batch, "formatted"):
                columns = [part[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_chars")]
                for conv_id, *turn in zip(*columns):
                    if one is None or one.conv_id != conv_id:
                        done += [one.row()] if one else []
                        one = _Digest(conv_id)
                    one.add(*turn)
                if done:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                    done = []
        if one:
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(one.row(), schema)], schema=schema)

    return map_texts(ordered.withColumn("conv_id", F.col("conv_id").cast("long")), digest,
                     "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                     "formatted_chars long")
