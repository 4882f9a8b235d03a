"""Cheapest repairs against a search through all edits. The chat turns are made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest

from tallyhouse.llm.conversation_repair import repair_plans, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string"


def cheapest(turns):
    """The least (cost, audit) over every string of edits, and its turns."""
    seen, rows = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")
        rows.append((role, text, not end or (role, text) in seen, bool(end) and end[-1] not in ".!?"))
        seen.add((role, text))
    best = (3 * len(rows), "D" * len(rows), [])
    for inserts in range(len(rows) + 3):
        for edits in itertools.product("DIKR", repeat=len(rows) + inserts):
            if edits.count("I") != inserts:
                continue
            left, out, cost = iter(rows), [], 0
            for edit in edits:
                due = "assistant" if out and out[-1][0][:1] == "u" else "user"
                role, text, must_go, cut = (due, "", False, False) if edit == "I" else next(left)
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (cut and edit != "D")
                if edit != "D":
                    cost += 1000 * must_go
                    out.append((role if edit == "K" else due, text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                best = min(best, (cost, "".join(edits), out))
    return best


@pytest.mark.parametrize("segment", [1, 2, 64])
def test_equals_search_through_all_edits(spark, segment):
    rng = random.Random(segment)
    talks = {
        c: [(rng.choice(["system", "user", "assistant", "user", "tool"]), rng.choice(["a.", "b!", "cut", " ", "c? \n", "d."]))
            for _ in range(rng.randint(1, 4))]
        for c in range(40)
    }
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    plans = repair_plans(table, segment)
    built = {}
    for row in repaired_turns(table, plans).orderBy("conv_id", "turn").collect():
        built.setdefault(row.conv_id, []).append((row.role, row.text))
    for row in plans.collect():
        cost, audit, out = cheapest(talks[row.conv_id])
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()
        assert built.get(row.conv_id, []) == out


def test_odd_rows(spark):
    rows = [
        (1, None, None, None, ""),
        (1, 5, "user", "Hello.", ""),
        (1, 5, "user", "Hello.", ""),
        (1, 8, "assistant", "x" * 300_000, ""),
        (None, 1, "user", "Hi.", ""),
    ]
    plans = {r.conv_id: r for r in repair_plans(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = plans[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 1, 1, 1, 2)
    assert (first.cost, first.audit) == (7, "DKDK")
    assert (plans[None].cost, plans[None].audit) == (2, "KI")
    assert repair_plans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_very_long_conversation(spark):
    talk = spark.range(20_000).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('turn ', id, '.') as text"
    )
    plan = repair_plans(talk.where("turn != 9001")).first()
    assert (plan.gaps, plan.illegal, plan.cost, len(plan.audit), plan.audit.count("I")) == (1, 1, 2, 20_000, 1)
