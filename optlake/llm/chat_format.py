"""Format chat records of different layouts as marked-up training text.

A record is a variant value (``parse_json`` or ``to_variant_object``). Its nested
field paths, without the types of plain values, are hashed; the hash selects a
declarative mapping to canonical turns, each a role and a text. A turn then
becomes one segment of formatted text, so a conversation of any length is the
concatenation of its segments and never has to fit into one row.

    <|turn|>ROLE
    TEXT<|end|>

Every ``<``, ``[`` and backslash inside a role or text is followed by a backslash,
so no control string of this or a similar template can occur in them; taking those
backslashes away restores the text exactly. In a role, a line break is written
``[n``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Names that chat collections use for the three canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "question": "user", "gpt": "assistant", "bot": "assistant",
              "model": "assistant", "chatgpt": "assistant", "answer": "assistant"}
TURN_TYPE = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Messages:
    """An array of messages at ``path``, with the fields that hold role and text."""

    path: str
    role: str
    text: str

    def shape(self) -> str:
        fields = ", ".join(sorted((self.role, self.text)))
        return f"OBJECT<{self.path}: ARRAY<OBJECT<{fields}>>>"

    def turns(self, record: Column) -> Column:
        found = F.try_variant_get(record, f"$.{self.path}", f"array<struct<{self.role}:string,{self.text}:string>>")
        return F.transform(found, lambda m: turn(canonical_role(m[self.role]), m[self.text]))


@dataclass(frozen=True)
class Fields:
    """Single fields, each the text of one turn: pairs of role and field name.

    A role starting with ``$`` is read from the field of that name. With
    ``joined``, consecutive fields of one role form one turn, with a blank line
    between them; empty ones are left out.
    """

    parts: tuple[tuple[str, str], ...]
    joined: bool = False

    def shape(self) -> str:
        names = {name for _, name in self.parts} | {role[1:] for role, _ in self.parts if role[0] == "$"}
        return f"OBJECT<{', '.join(sorted(names))}>"

    def turns(self, record: Column) -> Column:
        get = lambda name: F.try_variant_get(record, f"$.{name}", "string")
        role = lambda name: canonical_role(get(name[1:])) if name[0] == "$" else F.lit(name)
        if not self.joined:
            return F.array(*(turn(role(who), get(name)) for who, name in self.parts))
        grouped: dict[str, list[Column]] = {}
        for who, name in self.parts:
            grouped.setdefault(who, []).append(F.when(get(name) != "", get(name)))
        return F.array(*(turn(role(who), F.concat_ws("\n\n", *texts)) for who, texts in grouped.items()))


# Layouts of common chat and instruction collections, and of one row per turn.
LAYOUTS = (
    Fields((("$role", "text"),)),
    Fields((("$role", "content"),)),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value"),
    Messages("conversation", "role", "content"),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("user", "question"), ("assistant", "answer"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("user", "instruction"), ("user", "input"), ("assistant", "output")), joined=True),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)


def turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_role(role: Column) -> Column:
    known = F.create_map(*(F.lit(value) for pair in ROLE_NAMES.items() for value in pair))
    return F.coalesce(F.element_at(known, role), role)


def fingerprint(record: Column) -> Column:
    """Hash of a record's nested field paths; types of plain values don't matter."""
    names_only = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9,]+\))?", "")
    return F.md5(names_only)


def canonical_turns(record: Column, layouts=LAYOUTS) -> Column:
    """Turns of a record, or null if it has no known layout."""
    cases, own = F.lit(None).cast(TURN_TYPE), fingerprint(record)
    for layout in reversed(layouts):
        known = hashlib.md5(layout.shape().encode()).hexdigest()
        cases = F.when(own == known, layout.turns(record)).otherwise(cases)
    return cases


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: str) -> str:
    return re.sub(r"([<\[\\])\\", r"\1", text)


def format_turns(records: DataFrame, record_col: str, layouts=LAYOUTS) -> DataFrame:
    """One formatted segment per turn, beside the other columns of its record.

    Adds turn_index (place within the record), formatted (the segment),
    loss_start and loss_chars (the code points of the segment under the loss
    mask: the escaped text of an assistant turn, else length 0). Null roles and
    texts are empty. A record without a known layout, or without turns, keeps
    one row with null formatted, so nothing is lost unseen. The added columns
    replace input columns of the same name.
    """
    added = ["turn_index", "formatted", "loss_start", "loss_chars"]
    kept = [F.col(f"`{name}`") for name in records.columns if name != record_col and name not in added]
    turns = records.select(*kept, F.posexplode_outer(canonical_turns(F.col(record_col), layouts)).alias("turn_index", "formatted"))
    head = F.concat(F.lit(TURN), F.replace(escape(F.col("formatted.role")), F.lit("\n"), F.lit("[n")), F.lit("\n"))
    body = escape(F.col("formatted.text"))
    return turns.withColumns({
        "formatted": F.concat(head, body, F.lit(END + "\n")),
        "loss_start": F.length(head),
        "loss_chars": F.when(F.col("formatted.role") == "assistant", F.length(body)).otherwise(0),
    })


def read_segment(formatted: str, loss_start: int, loss_chars: int) -> tuple[str, str, str]:
    """Role, text and the text under the loss mask of one formatted segment."""
    header, body = formatted.removeprefix(TURN).removesuffix(END + "\n").split("\n", 1)
    return unescape(header.replace("[n", "\n")), unescape(body), unescape(formatted[loss_start:loss_start + loss_chars])


def digest_conversations(segments: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Read formatted conversations back and digest what they say, one row each.

    Segments are sorted by conversation and ``order`` and read as a stream, so
    memory holds one batch however long a conversation is. turns_sha256 covers
    role, line break, text, line break of each turn; loss_sha256 covers all text
    under the loss mask.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, formatted, start, chars in zip(*(batch[name] for name in ("key", "formatted", "loss_start", "loss_chars"))):
                if state is None or key != current:
                    if state is not None:
                        done.append(finished(current, state))
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned = read_segment(formatted, start, chars)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted)
            if done:
                yield pd.DataFrame(done, columns=columns)
        if state is not None:
            yield pd.DataFrame([finished(current, state)], columns=columns)

    def finished(key, state):
        return key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    kind = segments.schema[conversation].dataType.simpleString()
    schema = f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    columns = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    sorted_segments = (segments.where(F.col("formatted").isNotNull()).repartition(conversation)
                       .sortWithinPartitions(conversation, *order, "formatted"))
    return sorted_segments.select(F.col(conversation).alias("key"), "formatted", "loss_start", "loss_chars").mapInPandas(digests, schema)
