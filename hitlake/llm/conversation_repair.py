"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system message and then user
and assistant in turn. Rows are kept, given another role or deleted, and empty
messages are inserted, each at its price. Of equally cheap repairs the one whose
edits come first in the alphabet is taken, so that the result is always the same.

Both rules are one comparison of integers. The value of a repair has its cost in
the high digits and below them one octal digit for each edit, from the first on,
with zeros after the last. The least value is found backwards from the last row, for
each place in the pattern of roles, and spells out the edits by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What counts as white space in messages.
SPACE = " \t\n\v\f\r"
#: Edits in the order of their digits, from 1: delete, insert, keep, give another role.
EDITS = "DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = range(1, 5)
#: Pairs of role initials that may follow each other.
LEGAL = ("su", "ua", "au")
#: Places in the pattern: before the first message, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where each role initial leads from a place.
_NEXT = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER, ("u", _ASSISTANT): _USER, ("a", _USER): _ASSISTANT}


class Prices(NamedTuple):
    """What each edit costs; `truncated` is added for a truncated message that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@lru_cache(10_000)
def cheapest_edits(rows: tuple[str, ...], prices: Prices = Prices()) -> tuple[int, str]:
    """Cost and edits of the cheapest repair.

    A row is the initial of its role, if it may stay, and `x` if it must be deleted, `t` if it is truncated or `.`.
    """
    # No repair needs more than one insertion for each row, and three at the end.
    width = 3 * (2 * len(rows) + 3)
    low = (1 << width) - 1

    def before(edit: int, price: int, rest: int | None) -> int | None:
        """The value of a repair that begins with an edit and goes on as `rest`."""
        return None if rest is None else ((rest >> width) + price << width) | edit << width - 3 | (rest & low) >> 3

    def least(*values: int | None) -> int | None:
        return min((v for v in values if v is not None), default=None)

    def inserted(values: list[int | None]) -> list[int | None]:
        """The values when messages may be inserted first."""
        for _ in range(3):
            values = [least(value, before(_INSERT, prices.insert, values[_ASSISTANT if place == _USER else _USER])) for place, value in enumerate(values)]
        return values

    values = inserted([0, None, None, 0])
    for row in reversed(rows):
        initial, fault = row[:-1], row[-1]
        stay = prices.truncated if fault == "t" else 0
        found = []
        for place in range(4):
            options = [before(_DELETE, prices.delete, values[place])]
            if fault != "x":
                options.append(before(_REROLE, prices.rerole + stay, values[_ASSISTANT if place == _USER else _USER]))
                if (initial, place) in _NEXT:
                    options.append(before(_KEEP, stay, values[_NEXT[initial, place]]))
            found.append(least(*options))
        values = inserted(found)
    best = values[_START]
    digits = f"{best & low:0{width // 3}o}".rstrip("0")
    return best >> width, "".join(EDITS[int(d) - 1] for d in digits)


def _apply(audit: str, messages: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The messages after the edits."""
    repaired: list[tuple[str, str]] = []
    left = iter(messages)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        repaired.append((role, text))
    return repaired


def _repair(turns: list[int | None], messages: list[tuple[str, str]], prices: Prices) -> dict:
    """Findings and repair of one conversation."""
    numbers = {t for t in turns if t is not None}
    found = {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": 0, "duplicate": 0, "truncated": 0}
    seen, rows = set(), []
    for role, text in messages:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        if fault:
            found[fault] += 1
        rows.append((role[:1] if role[:1] in "sua" else "") + ("t" if fault == "truncated" else "x" if fault else "."))
    initials = [role[:1] for role, _ in messages]
    found["illegal"] = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))
    found["cost"], found["audit"] = cheapest_edits(tuple(rows), prices)
    return found | {"messages": [{"role": role, "text": text} for role, text in _apply(found["audit"], messages)]}


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", prices: Prices = Prices()) -> DataFrame:
    """One row per conversation: id, findings, `cost` and `audit` of the repair, and the repaired `messages`.

    Findings are `gaps` (turns missing between the first and the last), the rows
    that are `blank`, a `duplicate` of an earlier one or `truncated` (with no
    `.`, `!` or `?` at the end), of which each row counts for the first that
    applies, and `illegal` neighbours by role. Blank and duplicate rows are
    always deleted. `audit` has one letter for each edit: D, I, K or R.

    Rows come in the order of turn (null first), role and text. A null role or
    text is taken as empty. `conversations` may name more conversations by the
    same id column; those without rows have an empty repair. Rows without an id
    are one conversation. Other columns are ignored. A conversation is one value
    of the result, so each must fit in memory.
    """
    row = F.struct(turns[turn_col].cast("bigint").alias("turn"), F.coalesce(turns[role_col], F.lit("")).alias("role"), F.coalesce(turns[text_col], F.lit("")).alias("text"))
    rows = turns.select(turns[id_col].alias("id"), row.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conversations[id_col].alias("id"), F.lit(None).cast(rows.schema["row"].dataType).alias("row")).distinct())
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conversation in batch.column(1):
                values = conversation.values
                turn, role, text = (values.field(name).to_pylist() for name in ("turn", "role", "text"))
                found.append(_repair(turn, list(zip(role, text, strict=True)), prices))
            numbers = [pa.array([f[name] for f in found], pa.int64()) for name in _COUNTS]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array([f["audit"] for f in found], pa.string()), pa.array([f["messages"] for f in found], _MESSAGES)], ["id", *_COUNTS, "audit", "messages"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{name} bigint' for name in _COUNTS)}, audit string, messages array<struct<role: string, text: string>>"
    return whole.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def with_digest(repaired: DataFrame) -> DataFrame:
    """Repaired conversations with `repaired_sha256`, a digest of their lines `role:text`, in place of the messages."""
    lines = F.expr("array_join(transform(messages, m -> concat(m.role, ':', m.text)), '\\n')")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("messages")
