"""Conversation repair against an exhaustive search over all edits."""

from __future__ import annotations

import functools
import hashlib
import random

from pluvio.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, cost string"  # `cost` clashes with a result column


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Least cost, then ASCII-least letters, then the repaired lines, by trying every edit."""
    seen, faults = set(), []
    for row in rows:
        last = row[1].strip(" \t\n\v\f\r")[-1:]
        faults.append("gone" if not last or row in seen else "cut" if last not in ".!?" else "")
        seen.add(row)

    def follows(before: str, after: str) -> bool:
        return before + after in ("s", "u", "su", "ua", "au")

    @functools.cache
    def best(i: int, before: str) -> tuple[int, str, tuple[str, ...]]:
        ways = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        new = "assistant" if before == "u" else "user"
        if before not in ("", "a") or i < len(rows):
            # An insertion leads to a state in which at most two more are useful.
            steps.append(1)
            if len(steps) < 4:
                cost, letters, lines = best.__wrapped__(i, new[0])
                ways.append((cost + 3, "I" + letters, (f"{new}:", *lines)))
            steps.pop()
        if i < len(rows):
            held, steps[:] = steps[:], []
            cost, letters, lines = best(i + 1, before)
            ways.append((cost + 4, "D" + letters, lines))
            if faults[i] != "gone":
                role, text = rows[i]
                extra = 3 * (faults[i] == "cut")
                if role and follows(before, role[0]):
                    cost, letters, lines = best(i + 1, role[0])
                    ways.append((cost + extra, "K" + letters, (f"{role}:{text}", *lines)))
                cost, letters, lines = best(i + 1, new[0])
                ways.append((cost + 3 + extra, "R" + letters, (f"{new}:{text}", *lines)))
            steps[:] = held
        return min(ways) if ways else (10**9, "", ())

    steps: list[int] = []
    return best(0, "")


def test_repairs_match_exhaustive_search(spark):
    # Made-up turns of every kind, valid ones and damaged ones.
    rng = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Hi.", "So?", "cut off", "", " \n", "Well!", "Yes. "]
    made = {c: [(rng.choice(roles[: 3 + 2 * (c % 2)]), rng.choice(texts)) for _ in range(rng.randrange(1, 9))] for c in range(150)}
    made[900] = [("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000)]
    rows = [(c, 2 * i, role, text, "?") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: r for r in repair.summarise_repairs(edits).collect()}
    assert found.keys() == made.keys()
    assert found.pop(900).audit == "K" * 5000
    for c, r in found.items():
        cost, letters, lines = cheapest(made[c])
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()), made[c]
        assert r.gaps == len(made[c]) - 1


def test_nulls_ties_and_no_rows(spark):
    rows = [(1, None, "user", "First?", None), (1, 0, "assistant", "Yes.", None), (1, 0, "assistant", "Yes.", None),
            (None, 3, None, None, None), (2, 5, "user", None, None)]
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: (r.audit, r.blank, r.duplicate, r.gaps, r.cost) for r in repair.summarise_repairs(edits).collect()}
    assert found == {1: ("KKD", 0, 1, 0, 4), None: ("D", 1, 0, 0, 4), 2: ("D", 1, 0, 0, 4)}
    assert repair.summarise_repairs(repair.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
