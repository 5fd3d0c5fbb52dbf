"""Turn prompt, instruction and message records of any layout into one chat format.

A record is JSON. Its layout is recognised by a fingerprint: the hash of its
sorted nested field paths. A declarative mapping per fingerprint says where the
turns are. Turns are then written with a template that marks where each begins
and ends, and escapes those marks inside texts so that they can be read back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# Control strings of common chat models: their first character, and the rest.
_CONTROL = r"(<|\[)(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"
_ESCAPED = r"(<|\[)\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"


@dataclass(frozen=True)
class Layout:
    """Field paths of a record and where its turns are.

    ``turns`` lists fixed turns as (role, path of the text). With ``each``, the
    path of a list, every element is a turn, with its ``role`` and ``text`` fields.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""


LAYOUTS = (
    Layout(("role", "text"), each="", role="role", text="text"),
    Layout(("prompt", "response"), turns=(("user", "prompt"), ("assistant", "response"))),
    Layout(("completion", "prompt"), turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("answer", "question"), turns=(("user", "question"), ("assistant", "answer"))),
    Layout(("instruction", "output"), turns=(("user", "instruction"), ("assistant", "output"))),
    Layout(("input", "instruction", "output"), turns=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(("messages", "messages[].content", "messages[].role"), each="messages", role="role", text="content"),
    Layout(("conversations", "conversations[].from", "conversations[].value"), each="conversations", role="from", text="value"),
)

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(value: object, at: str = "") -> set[str]:
    """Nested field paths of a record, without regard to order, values or list lengths."""
    if isinstance(value, dict):
        inner = ((f"{at}.{k}" if at else k, v) for k, v in value.items())
        return {p for path, v in inner for p in ({path} | field_paths(v, path))}
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) if value else set()
    return set()


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turns(record: dict, layout: Layout) -> list[tuple[str, str]] | None:
    """Role and text of each turn; missing and null fields are empty. None if one isn't what the layout expects.

    The fingerprint knows which fields occur in a list, not that every element has them.
    """
    if layout.turns:
        found = [(role, record[path]) for role, path in layout.turns]
        found = [(role, text) for role, text in found if text or len(layout.turns) == 2]
    else:
        rows = record[layout.each] if layout.each else [record]
        if not isinstance(rows, list) or not all(isinstance(row, dict) for row in rows):
            return None
        found = [(row.get(layout.role), row.get(layout.text)) for row in rows]
        if layout.each:
            found = [(ROLES.get(role, role) if isinstance(role, str) else role, text) for role, text in found]
    if any(isinstance(value, (dict, list)) for turn in found for value in turn):
        return None
    return [tuple("" if value is None else str(value) for value in turn) for turn in found]


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn of every record.

    ``records`` has a JSON column ``record``; its other columns are kept. Adds
    ``layout`` (the fingerprint), ``part`` (the turn's number in the record, from
    0), ``role`` and ``text``. Null and missing roles and texts read as empty. Other names of roles in lists of
    messages, such as ``human``, become the usual ones; a record that is a turn of its own keeps its role. A record whose
    layout is unknown, that has a list or an object where a text belongs, or that is no JSON object, gives one
    row with null ``part``, ``role`` and ``text``, so that nothing is lost unseen.
    """
    known = {fingerprint(layout.paths): layout for layout in layouts}

    @F.pandas_udf("struct<layout:string, turns:array<struct<role:string, text:string>>>")
    def read(values: pd.Series) -> pd.DataFrame:
        rows = []
        for value in values:
            try:
                record = json.loads(value) if value is not None else None
            except ValueError:
                record = None
            if not isinstance(record, dict):
                rows.append((None, None))
                continue
            name = fingerprint(field_paths(record))
            layout = known.get(name)
            found = layout and _turns(record, layout)
            turns = None if found is None else [{"role": role, "text": text} for role, text in found]
            rows.append((name, turns))
        return pd.DataFrame(rows, columns=["layout", "turns"])

    others = [c for c in records.columns if c not in ("record", "layout", "part", "role", "text")]
    return (
        records.select(*[F.col(f"`{c}`") for c in others], read("record").alias("_read"))
        .select(*[F.col(f"`{c}`") for c in others], "_read.layout", F.posexplode_outer("_read.turns").alias("part", "_turn"))
        .select(*[F.col(f"`{c}`") for c in others], "layout", "part", "_turn.role", "_turn.text")
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Write each turn in the chat template. A formatted conversation is its turns' ``formatted``, joined in order.

    Adds ``formatted``, and ``loss_start`` and ``loss_end``: the code points of it
    that training predicts. They span the escaped text of turns of
    ``trained_role`` and nothing in all other turns.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(OPEN), escape(role), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    trained = F.when(F.col("role") == trained_role, F.length(body)).otherwise(0)
    return turns.select(
        "*", F.concat(head, body, F.lit(CLOSE)).alias("formatted"), F.length(head).alias("loss_start"), (F.length(head) + trained).alias("loss_end")
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read ``role``, ``text`` and ``trained`` (the unescaped text under the loss mask) back from ``formatted``."""
    inner = F.substr("formatted", F.lit(len(OPEN) + 1), F.length("formatted") - (len(OPEN) + len(CLOSE)))
    line = F.substring_index(inner, "\n", 1)
    role = F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    trained = F.substr("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.withColumns(
        {"role": role, "text": unescape(F.substr(inner, F.length(line) + 2)), "trained": unescape(trained)}
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest conversations whose turns arrive one after another; only the running hashes are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def batch(done: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    kind, current = None, None
    for rows in batches:
        kind, done = rows.schema.field("conv_id").type, []
        for conversation, role, text, trained, length in zip(*(c.to_pylist() for c in rows.columns)):
            if current is None or conversation != current[0]:
                if current:
                    done.append(_finished(current))
                current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            current[3] += len(trained)
            current[4].update(trained.encode())
            current[5] += length
        if done:
            yield batch(done)
    if current:
        yield batch([_finished(current)])


def _finished(state: list) -> tuple:
    return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in state)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the formatted text, and digest what was read.

    ``conversations`` has one row per turn: ``conv_id, turn, role, text``; other
    columns are ignored. Turns follow ``turn``, and among equal ones ``role`` and
    ``text``; repeated rows are repeated turns. Null roles and texts read as
    empty. Returns one row per ``conv_id``: the number of turns, the SHA-256 of
    role, line end, text and line end of each, the code points and SHA-256 of
    the trained text, and the code points of the formatted conversation.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))
    read = read_turns(format_turns(turns)).select("conv_id", "turn", "role", "text", "trained", F.length("formatted").alias("chars"))
    in_order = read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return in_order.select("conv_id", "role", "text", "trained", "chars").mapInArrow(
        _digests,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
