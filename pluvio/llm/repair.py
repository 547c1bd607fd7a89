"""Repair the turn structure of damaged conversations with the fewest, cheapest edits.

A whole conversation is an optional system turn and then user and assistant in turn, or
nothing at all. The cheapest edits come from a dynamic program over the turns. It keeps
the costs of what still lies ahead only at every square-root-th turn, works a block's
costs out again when the repair gets there, and writes the repaired turns in order. A
conversation therefore needs one byte for each turn in memory, and its texts stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What each edit costs, and what a truncated turn adds unless it is deleted.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FAULTS = ["blank", "duplicate", "truncated"]
EDIT_SCHEMA = "conv_id {id}, edit string, turn {turn}, role string, text string, fault string, old_role string, cost long"
SUMMARY_SCHEMA = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)

# States: what the repaired turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after the next inserted or re-roled turn, which always has one possible role.
_NEXT = (USER, USER, ASSISTANT, USER)
#: Which states a kept turn may follow, by the first letter of its role, and the state it leads to.
_KEEPS = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
_INITIALS = "sua"
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
#: Rows and characters sent back at a time.
_BATCH, _BATCH_CHARS = 1024, 1 << 22


def _moves(code: int) -> list[list[tuple[str, int, int]]]:
    """By state, the edits (letter, cost, next state) that take up a turn, in ASCII order."""
    initial, fault = divmod(code, 3)
    moves = []
    for state in range(4):
        ways = [(DELETE, DELETE_COST, state)]
        if fault < 2:
            extra = TRUNCATED_COST * fault
            if initial < 3 and state in _KEEPS[_INITIALS[initial]][0]:
                ways.append((KEEP, extra, _KEEPS[_INITIALS[initial]][1]))
            ways.append((REROLE, REROLE_COST + extra, _NEXT[state]))
        moves.append(ways)
    return moves


_MOVES = [_moves(code) for code in range(12)]


def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs from before a turn, given those from after it."""
    low = [min(cost + after[to] for _, cost, to in ways) for ways in _MOVES[code]]
    for state in (USER, ASSISTANT, USER, START, SYSTEM):  # insertions lead from state to state
        low[state] = min(low[state], INSERT_COST + low[_NEXT[state]])
    return tuple(low)


def plan_edits(codes: bytes) -> Iterator[tuple[str, int]]:
    """The ASCII-least of the cheapest edit sequences: (letter, state after it).

    A turn's code is three times its role (system, user, assistant, other) plus 2 if it
    must be deleted, 1 if it is truncated, else 0.
    """
    n, block = len(codes), isqrt(len(codes)) + 1
    costs, checkpoints = _END, {n: _END}
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    state = START
    for low in range(0, n, block):
        high = min(low + block, n)
        ahead = [checkpoints[high]]
        for i in range(high - 1, low - 1, -1):
            ahead.append(_before(codes[i], ahead[-1]))
        ahead.reverse()
        for i in range(low, high):
            here, after = ahead[i - low], ahead[i - low + 1]
            taken = False
            while not taken:
                ways = [(letter, to, cost + after[to], True) for letter, cost, to in _MOVES[codes[i]][state]]
                ways.append((INSERT, _NEXT[state], INSERT_COST + here[_NEXT[state]], False))
                letter, state, _, taken = min(way for way in ways if way[2] == here[state])
                yield letter, state
    while _END[state]:
        state = _NEXT[state]
        yield INSERT, state


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn twice: first all of a conversation's codes, then its texts, both in order."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", "role", "text",
        F.md5(F.to_json(F.struct("role", "text"))).alias("mark"),
        F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last"),
    )
    earlier = Window.partitionBy("conv_id", "mark").orderBy(F.col("turn").asc_nulls_first())
    marks = rows.drop("text").withColumn("repeat", F.row_number().over(earlier) > 1)
    fault = F.when(F.col("last") == "", 0).when(F.col("repeat"), 1).when(~F.col("last").isin(".", "!", "?"), 2)
    # Equal turns of equal rows are alike but for being first, which must hold in both halves.
    marks = marks.select("conv_id", F.lit(0).alias("part"), "turn", "mark", "repeat", "role", F.lit(None).cast("string").alias("text"), fault.alias("fault"))
    texts = rows.select("conv_id", F.lit(1).alias("part"), "turn", "mark", F.lit(None).cast("boolean").alias("repeat"), "role", "text", F.lit(None).cast("int").alias("fault"))
    return marks.unionByName(texts)


def _code(role: str | None, fault: int | None) -> int:
    initial = _INITIALS.find(role[0]) if role else -1
    return 3 * (initial if initial >= 0 else 3) + {None: 0, 2: 1}.get(fault, 2)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order: a kept, re-roled, deleted or inserted turn.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns come by
    number, null ones first, then by a digest of role and text. A turn is blank without a
    character other than space, duplicate if its role and text came before, truncated if
    its last such character is none of `.!?`; blank and duplicate turns are deleted. Roles
    count by their first letter (s, u, a); a turn with another one or none cannot stay as
    it is. Returned rows have the letter (`edit`), the new `role`, the `old_role`, the
    `fault` and the `cost`; inserted turns have an empty text and no number. Rows without
    a conv_id form one conversation. No rows give no rows.

    The rows of a conversation stand together and in order within a partition, which
    narrow steps such as `summarise_repairs` can rely on.
    """
    types = dict(turns.select("conv_id", "turn").dtypes)
    order = ["conv_id", "part", F.col("turn").asc_nulls_first(), "mark", "repeat"]
    rows = _marked(turns).repartition("conv_id").sortWithinPartitions(*order)
    schema = EDIT_SCHEMA.format(id=types["conv_id"], turn=types["turn"])
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codes, faults, plan, current, place = bytearray(), bytearray(), iter(()), None, 0
        last_part = 1

        def ended() -> Iterator[dict]:
            for _, state in plan:
                yield {"conv_id": current, "edit": INSERT, "role": _ROLES[state], "text": "", "cost": INSERT_COST}

        for batch in batches:
            for conv, part, turn, role, text, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "turn", "role", "text", "fault")), strict=True):
                if part == 0:
                    if last_part == 1:  # a new conversation starts
                        yield from ended()
                        codes, faults, current, place = bytearray(), bytearray(), conv, 0
                    codes.append(_code(role, fault))
                    faults.append(3 if fault is None else fault)
                else:
                    if last_part == 0:
                        plan = plan_edits(bytes(codes))
                    letter, state = next(plan)
                    while letter == INSERT:
                        yield {"conv_id": conv, "edit": INSERT, "role": _ROLES[state], "text": "", "cost": INSERT_COST}
                        letter, state = next(plan)
                    fault = faults[place]
                    cost = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST}[letter]
                    yield {
                        "conv_id": conv, "edit": letter, "turn": turn, "role": _ROLES[state] if letter == REROLE else role, "text": text,
                        "fault": FAULTS[fault] if fault < 3 else None, "old_role": role,
                        "cost": cost + TRUNCATED_COST * (fault == 2 and letter != DELETE),
                    }
                    place += 1
                last_part = part
        yield from ended()

    return rows.mapInArrow(lambda batches: _batched(repaired(batches), arrow), schema)


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text") or "")
        if len(held) == _BATCH or chars > _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_conversations`, without another shuffle.

    Missing turn numbers (`gaps`), turns by fault, neighbours whose roles may not follow
    each other (`illegal`), the cost, the edits' letters (`audit`) and the SHA-256 of the
    repaired `role:text` lines. Null roles and texts count as empty in the lines.
    """
    types = dict(edits.select("conv_id").dtypes)
    schema = SUMMARY_SCHEMA.format(id=types["conv_id"])
    arrow = edits.sparkSession.createDataFrame([], schema).toArrow().schema
    columns = ("conv_id", "edit", "turn", "role", "text", "fault", "old_role", "cost")

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        at, out = None, None
        for batch in batches:
            for conv, edit, turn, role, text, fault, old_role, cost in zip(*(batch[c].to_pylist() for c in columns), strict=True):
                if out is None or conv != at:
                    if out is not None:
                        yield finished(out)
                    at, out = conv, {"conv_id": conv, **dict.fromkeys((*FAULTS, "illegal", "cost", "turns"), 0), "audit": [], "sha": hashlib.sha256(), "first": None, "last": None, "before": None, "lines": 0}
                out["audit"].append(edit)
                out["cost"] += cost
                if edit != INSERT:
                    if fault:
                        out[fault] += 1
                    initial = (old_role or "")[:1]
                    out["illegal"] += out["before"] is not None and out["before"] + initial not in ("su", "ua", "au")
                    out["before"] = initial
                    if turn is not None and turn != out["last"]:
                        out["turns"] += 1
                        out["first"] = turn if out["first"] is None else out["first"]
                        out["last"] = turn
                if edit != DELETE:
                    out["sha"].update(f"{chr(10) * (out['lines'] > 0)}{role or ''}:{text or ''}".encode())
                    out["lines"] += 1
        if out is not None:
            yield finished(out)

    def finished(out: dict) -> dict:
        span = 0 if out["first"] is None else out["last"] - out["first"] + 1
        found = {name: out[name] for name in ("conv_id", *FAULTS, "illegal", "cost")}
        return {**found, "gaps": span - out["turns"], "audit": "".join(out["audit"]), "repaired_sha256": out["sha"].hexdigest()}

    return edits.mapInArrow(lambda batches: _batched(summaries(batches), arrow), schema)
