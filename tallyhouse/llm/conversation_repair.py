"""Repair of conversations, so that a user and an assistant take turns.

A good conversation is empty, or it starts with a system turn at most and then goes user,
assistant, user, assistant. The cheapest edits that make it so are found as Knuth's lightest
derivation. An item says that the first rows of a conversation are repaired up to a state; one
deduction joins it with an edit of the next row, or with an inserted turn, to a further item. An
item weighs its cost and then its audit, the initials of its edits. Deductions never make that
smaller and keep its order, so an agenda that pops the lightest item first pops each in its final form, and
the work ends when the goal does.

Conversations are read in order, a segment at a time. Of a long one, only the items at the end of
a segment go on to the next, with the digest of what they have kept so far.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import rows_at_once, stored

BLANKS = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# States of a repaired beginning, by its last turn, and the state that each next turn leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
ROLES = {"u": "user", "a": "assistant"}
GOALS = (NOTHING, ASSISTANT)
SEGMENT_ROWS = 64
ROWS_AT_ONCE = 1000

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLAN = [(name, pa.int64()) for name in COUNTS] + [("audit", pa.string()), ("repaired_sha256", pa.string())]


def turn_order() -> list[Column]:
    """The order of a conversation's rows: by turn, rows without one first, then by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]


def turns_with_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault)``: null roles and texts as one blank, and each row's first fault or null."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    stripped = F.rtrim(F.col("text"), F.lit(BLANKS))
    before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (
        F.when(stripped == "", "blank")
        .when(F.col("earlier") > 1, "duplicate")
        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("earlier", before).withColumn("fault", fault).drop("earlier")


def repair_plans(turns: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """The cheapest repair of each conversation of ``turns(conv_id, turn, role, text)``, one row per ``conv_id``.

    ``audit`` holds the initials of the edits in order: Keep (free), Rerole to user or assistant
    (2), Delete (3) and Insert an empty user or assistant turn (2); of equally cheap ones the least in
    ASCII order is taken. Blank and duplicate rows must be deleted; a truncated row that stays costs 1
    more. ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault, ``illegal`` neighbours
    whose roles don't follow each other, and ``gaps`` the turn numbers missing between the smallest and
    the largest. ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    Null roles and texts count as one blank; rows without a turn come first; a repeated row is a
    duplicate; a null ``conv_id`` is a conversation of its own. An empty table gives no rows. Other
    columns are not read. Each conversation is read by one task, in order, ``segment_rows`` at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = ", ".join(f"{name} bigint" for name in COUNTS) + ", audit string, repaired_sha256 string"
    ordered = turns_with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", *turn_order())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, schema = None, [], None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *PLAN])
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.finish())
                    current = Repair(conv_id, segment_rows)
                current.add(*row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.finish()], schema)

    with rows_at_once(turns.sparkSession, ROWS_AT_ONCE):
        return stored(ordered.mapInArrow(repair, f"conv_id {kind}, {columns}"), "conversation-repairs")


class Repair:
    """The repair of one conversation whose rows arrive in order."""

    def __init__(self, conv_id, segment_rows: int):
        self.conv_id, self.segment_rows = conv_id, segment_rows
        self.counts = dict.fromkeys(FAULTS, 0)
        self.illegal = self.distinct_turns = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.rows: list[tuple[str, str, str | None]] = []
        # Lightest items at the end of the last segment: cost, audit and digest by state. What
        # all their audits begin with is kept apart.
        self.items = {NOTHING: (0, "", hashlib.sha256())}
        self.audit: list[str] = []

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if len(self.rows) == self.segment_rows:
            self._advance(range(4))
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.distinct_turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = role[:1]
        self.rows.append((role, text, fault))

    def _advance(self, states) -> None:
        start = {state: (cost, audit) for state, (cost, audit, _) in self.items.items()}
        items = {}
        for state, (cost, audit, origin) in lightest(self.rows, start, states).items():
            digest = self.items[origin][2].copy()
            began = origin != NOTHING
            for line in repaired(self.rows, audit[len(start[origin][1]) :], origin):
                digest.update(("\n" * began + ":".join(line)).encode())
                began = True
            items[state] = (cost, audit, digest)
        common = os.path.commonprefix([audit for _, audit, _ in items.values()])
        self.audit.append(common)
        self.items = {state: (cost, audit[len(common) :], digest) for state, (cost, audit, digest) in items.items()}
        self.rows = []

    def finish(self) -> dict:
        self._advance(GOALS)
        cost, audit, digest = min(self.items.values(), key=lambda item: item[:2])
        span = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1
        return {
            "conv_id": self.conv_id,
            "gaps": span - self.distinct_turns,
            **self.counts,
            "illegal": self.illegal,
            "cost": cost,
            "audit": "".join(self.audit) + audit,
            "repaired_sha256": digest.hexdigest(),
        }


def lightest(rows: list[tuple], start: dict[int, tuple[int, str]], goals) -> dict[int, tuple[int, str, int]]:
    """The lightest derivations of the ``goals`` after all ``rows``: cost, audit and the state in ``start`` they come from.

    When only the states that may end a conversation are asked for, the first one to be popped is
    the answer.
    """
    agenda = [(cost, audit, 0, state, state) for state, (cost, audit) in start.items()]
    heapq.heapify(agenda)
    final, found = set(), {}
    while agenda:
        cost, audit, at, state, origin = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(rows) and state in goals:
            found[state] = (cost, audit, origin)
            if goals is GOALS or len(found) == len(goals):
                break
        due = "a" if state == USER else "u"
        edits = [(INSERT, "I", 0, FOLLOWS[state, due])]
        if at < len(rows):
            role, _, fault = rows[at]
            edits.append((DELETE, "D", 1, state))
            if fault in (None, "truncated"):
                more = TRUNCATED if fault else 0
                edits.append((REROLE + more, "R", 1, FOLLOWS[state, due]))
                if (state, role[:1]) in FOLLOWS:
                    edits.append((more, "K", 1, FOLLOWS[state, role[:1]]))
        for weight, initial, taken, to in edits:
            if (at + taken, to) not in final:
                heapq.heappush(agenda, (cost + weight, audit + initial, at + taken, to, origin))
    return found


def repaired(rows: list[tuple], audit: str, state: int = NOTHING) -> Iterator[tuple[str, str]]:
    """Role and text of what the edits in ``audit`` make of ``rows``, from a beginning in ``state``."""
    left = iter(rows)
    for edit in audit:
        due = "a" if state == USER else "u"
        role, text = (ROLES[due], "") if edit == "I" else next(left)[:2]
        if edit == "D":
            continue
        if edit == "R":
            role = ROLES[due]
        state = FOLLOWS[state, role[:1]]
        yield role, text


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` of the repaired conversations, turns numbered from 0.

    ``plans`` is what :func:`repair_plans` returned for the same ``turns``. A conversation whose rows all go has none.
    """
    conversation = Window.partitionBy("conv_id")
    numbered = turns_with_faults(turns).select(
        "conv_id", "role", "text", F.row_number().over(conversation.orderBy(*turn_order())).alias("row_no")
    )
    so_far = conversation.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edits = (
        plans.where("audit != ''")
        .select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit"))
        .withColumn("row_no", F.count_if(F.col("edit") != "I").over(so_far))
        .withColumn("turn", F.count_if(F.col("edit") != "D").over(so_far) - 1)
        .where("edit != 'D'")
    )
    own = F.col("edit") != "I"
    joined = edits.withColumn("row_no", F.when(own, F.col("row_no"))).join(numbered, ["conv_id", "row_no"], "left")
    system = F.max((F.col("turn") == 0) & (F.col("edit") == "K") & F.col("role").startswith("s")).over(conversation)
    due = F.when((F.col("turn") - F.coalesce(system, F.lit(False)).cast("int")) % 2 == 0, "user").otherwise("assistant")
    return joined.select(
        "conv_id",
        "turn",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
