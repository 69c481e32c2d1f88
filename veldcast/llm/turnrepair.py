"""Repair of conversations whose turns were lost, emptied, cut short, repeated or given the wrong role.

A sound conversation is an optional system turn followed by one or more pairs
of a user and an assistant turn, or nothing at all.  The repair is the
cheapest series of edits that makes one, found by weighted interval parsing.
The grammar is in Chomsky normal form: its symbols ``(p, q)`` stand for a
stretch of turns that leads from state ``p`` to state ``q``, with the rules
``(p, q) -> (p, r) (r, q)`` and one rule per edit of a single turn.  A cell
holds, for each symbol that can yield a span, the lowest cost and the least
edit letters at that cost.  As every symbol of a span splits at any turn
inside it, one split per span gives the whole cell, and spans are joined in
pairs from the shortest to the longest.  Spans that lie in different tasks
are joined the same way, so a very long conversation is parsed in parallel.

Edits: ``K`` keeps a turn (cost 0), ``R`` makes it a user or assistant turn
(2), ``D`` deletes it (3; blank turns and repetitions must go), ``I`` inserts
an empty user or assistant turn (2).  A kept turn that stops in the middle of
a sentence adds 1.

Null roles and texts count as empty.  Turns are taken by ``turn``, nulls
first, then by role and text.  An empty table gives no rows; extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from veldcast.llm import ordering

SPACE = r"\x20\x09-\x0D"
KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 2), ("D", 3), ("I", 2)
CUT_SHORT = 1
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
SOUND = [(START, START), (START, ASSISTANT)]

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, found in options:
        if symbol not in cell or found < cell[symbol]:
            cell[symbol] = found
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    return _least(
        ((p, q), (cost + more, edits + further))
        for (p, r), (cost, edits) in left.items()
        for (s, q), (more, further) in right.items()
        if r == s
    )


def _inserted() -> Cell:
    """What insertions alone can yield: the closure of single ones."""
    letter, cost = INSERT
    once = {step: (cost, letter) for role in "ua" for step in STEPS[role]}
    cell: Cell = {(state, state): (0, "") for state in range(4)}
    while (wider := _least([*cell.items(), *joined(cell, once).items()])) != cell:
        cell = wider
    return cell


INSERTIONS = _inserted()


@cache
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn, from its role's initial and its fault (``d`` must go, ``t`` cut short, ``-`` none)."""
    options = [((state, state), (DELETE[1], DELETE[0])) for state in range(4)]
    if fault != "d":
        extra = CUT_SHORT if fault == "t" else 0
        options += [(step, (KEEP[1] + extra, KEEP[0])) for step in STEPS.get(role, [])]
        options += [(step, (REROLE[1] + extra, REROLE[0])) for to in "ua" for step in STEPS[to]]
    return joined(joined(INSERTIONS, _least(iter(options))), INSERTIONS)


def span_cell(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its parts, joined in pairs, the shortest spans first."""
    while len(cells) > 1:
        cells = [joined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTIONS


REPAIR = T.StructType().add("cost", "long").add("edits", "string")
SYMBOL = T.StructType().add("p", "integer").add("q", "integer").add("cost", "long").add("edits", "string")


@F.arrow_udf(T.ArrayType(SYMBOL))
def _parsed(roles: pa.Array, faults: pa.Array) -> pa.Array:
    spans = (span_cell([turn_cell(*turn) for turn in zip(r, f)]) for r, f in zip(roles.to_pylist(), faults.to_pylist()))
    rows = [[{"p": p, "q": q, "cost": cost, "edits": edits} for (p, q), (cost, edits) in cell.items()] for cell in spans]
    return pa.array(rows, to_arrow_type(T.ArrayType(SYMBOL)))


@F.arrow_udf(REPAIR)
def _cheapest(spans: pa.Array) -> pa.Array:
    found = []
    for parts in spans.to_pylist():
        cell = span_cell([{(x["p"], x["q"]): (x["cost"], x["edits"]) for x in part["cell"]} for part in parts])
        cost, edits = min(cell[symbol] for symbol in SOUND if symbol in cell)
        found.append({"cost": cost, "edits": edits})
    return pa.array(found, to_arrow_type(REPAIR))


def _letters(name: str) -> Column:
    """One letter per turn of a span, in order."""
    return F.array_join(F.transform("turns", lambda turn: turn[name]), "")


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns in order (``place``) with ``initial`` of the role and the first ``fault`` that holds.

    ``b``: blank; ``d``: role and text were seen earlier in the conversation;
    ``t``: the last character is no full stop, question or exclamation mark;
    ``-``: none.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = ordering.in_order(plain, "conv_id", ["turn", "role"], ["text"])
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = placed.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b")
        .when(F.col("first").isNull(), "d")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*+\z"), "t")
        .otherwise("-")
    )
    return placed.join(first, "place", "left").select(
        "conv_id", "turn", "place", "role", "text", F.when(initial.isin(*STEPS), initial).otherwise("-").alias("initial"), fault.alias("fault")
    )


def audits(faulty: DataFrame) -> DataFrame:
    """Per conversation of ``with_faults`` the counts of its faults and its cheapest repair: ``cost`` and ``audit``."""
    counts = [F.count_if(F.col("fault") == letter).alias(name) for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    spans = faulty.groupBy("conv_id", F.shiftright("place", 33).alias("task")).agg(
        F.sort_array(F.collect_list(F.struct("place", "initial", F.regexp_replace("fault", "b", "d").alias("fault")))).alias("turns"), *counts
    )
    parts = spans.select("conv_id", "task", _letters("initial").alias("roles"), _letters("fault").alias("faults"), "blank", "duplicate", "truncated")
    whole = (
        parts.withColumn("cell", _parsed("roles", "faults"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("task", "roles", "cell"))).alias("spans"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    )
    roles = F.array_join(F.transform("spans", lambda span: span["roles"]), "")
    sound = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    found = whole.select("conv_id", "blank", "duplicate", "truncated", (F.length(roles) - 1 - sound).cast("bigint").alias("illegal"), _cheapest("spans").alias("best"))
    return found.select("conv_id", "blank", "duplicate", "truncated", "illegal", "best.cost", F.col("best.edits").alias("audit"))


def repaired(faulty: DataFrame, found: DataFrame) -> DataFrame:
    """The conversations after the edits of ``audits``: ``conv_id``, ``line`` (1, 2, 3...), ``role`` and ``text``.

    Each conversation passes through a task as a stream, its edits first.
    """

    def edited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, edits, at, line, last = None, "", 0, 0, ""
        for frame in frames:
            out = []

            def put(role: str | None, text: str) -> None:
                nonlocal line, last
                line, last = line + 1, role if role is not None else "assistant" if last.startswith("u") else "user"
                out.append((conv_id, line, last, text))

            def insertions() -> None:
                nonlocal at
                while edits[at : at + 1] == INSERT[0]:
                    put(None, "")
                    at += 1

            for key, role, text, audit in frame[["conv_id", "role", "text", "audit"]].itertuples(index=False, name=None):
                if audit is not None:
                    conv_id, edits, at, line, last = key, audit, 0, 0, ""
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE[0]:
                        put(role if edit == KEEP[0] else None, text)
                insertions()
            yield pd.DataFrame(out, columns=["conv_id", "line", "role", "text"])

    turns = faulty.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("audit"))
    heads = found.select("conv_id", F.lit(-1).cast("bigint").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    dealt = turns.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return dealt.mapInPandas(edited, f"conv_id {faulty.schema['conv_id'].dataType.simpleString()}, line bigint, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` of ``conversations`` the faults of its ``turns``, the cheapest repair and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and last one.
    A conversation without turns has zeros, an empty ``audit`` and the digest
    of an empty text.
    """
    faulty = with_faults(turns)
    found = audits(faulty).checkpoint()
    numbers = faulty.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).cast("bigint").alias("gaps"))
    lines = repaired(faulty, found).select("conv_id", "line", F.concat_ws(":", "role", "text").alias("said"))
    digests = ordering.joined_sha256(lines, ["conv_id"], "line", "said", "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conversations.select("conv_id")
        .distinct()
        .join(gaps, "conv_id", "left")
        .join(found, "conv_id", "left")
        .join(digests, "conv_id", "left")
        .select(
            "conv_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
