"""Repairs the order of roles in conversations at the least cost.

A repaired conversation has an optional system turn and then pairs of a user's and
an assistant's turn, or it is empty. Turns can be kept, given another role or
deleted, and empty turns can be inserted. The cheapest edits are searched depth
first with an explicit stack. They depend only on each turn's role and fault, so
the search sees one letter of each for a turn, and texts stay where they are.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.plans.workspace import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
CACHED_CONVERSATIONS = 50_000

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The user or assistant turn that can follow each state, and the state after it.
FOLLOWING = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
COMPLETE = (START, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

# One letter for each turn's fault.
SOUND, TRUNCATED, BLANK, DUPLICATE = ".tbd"


def _edits(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn in a state, in ASCII order: edit, cost and the state after it."""
    found = [(DELETE, COST[DELETE], state)]
    if fault in (BLANK, DUPLICATE):
        return found
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if role == FOLLOWING[state] or (role == "s" and state == START):
        found.append((KEEP, COST[KEEP] + extra, AFTER[role]))
    return [*found, (REROLE, COST[REROLE] + extra, AFTER[FOLLOWING[state]])]


def _lower_bounds(roles: str, faults: str) -> list[list[int]]:
    """For the turns from each place on and each state: the least cost to come to a complete conversation."""
    bounds = [[0 if state in COMPLETE else len(roles) * 9 + 9 for state in FOLLOWING]]
    for place in range(len(roles), -1, -1):
        if place < len(roles):
            bounds.append([min(cost + bounds[-1][after] for _, cost, after in _edits(roles[place], faults[place], state)) for state in FOLLOWING])
        for _ in range(2):
            bounds[-1] = [min(least, COST[INSERT] + bounds[-1][AFTER[FOLLOWING[state]]]) for state, least in enumerate(bounds[-1])]
    return bounds[::-1]


@lru_cache(CACHED_CONVERSATIONS)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, the first in ASCII order among equally cheap ones.

    Branch and bound: the most promising edit is followed first. A beginning is
    given up if its cost and the bound of the rest don't beat the best solution, or if
    another one has come to the same place and state as cheaply. Edits of equal
    promise are followed in ASCII order, so the earlier one always wins a tie.
    """
    bounds = _lower_bounds(roles, faults)
    best_cost, best = bounds[0][START] + 1, b""
    cheapest: dict[tuple[int, int], int] = {}
    audit = bytearray()
    stack = [(0, START, 0, 0, b"")]
    while stack:
        place, state, cost, length, edit = stack.pop()
        if cost + bounds[place][state] >= best_cost or cheapest.get((place, state), best_cost) <= cost:
            continue
        cheapest[place, state] = cost
        audit[length:] = edit
        if place == len(roles) and state in COMPLETE:
            best_cost, best = cost, bytes(audit)
            continue
        ways = [(INSERT, place, COST[INSERT], AFTER[FOLLOWING[state]])]
        if place < len(roles):
            ways += [(name, place + 1, more, after) for name, more, after in _edits(roles[place], faults[place], state)]
        ways.sort(key=lambda way: (way[2] + bounds[way[1]][way[3]], way[0]), reverse=True)
        stack += [(then, after, cost + more, len(audit), name.encode()) for name, then, more, after in ways]
    return best_cost, best.decode()


def repaired_turns(roles: str, rows: list[int], audit: str) -> list[tuple[int | None, str | None]]:
    """Row (None: inserted) and new role (None: as it was) of each turn that the edits leave."""
    state, place, turns = START, 0, []
    for edit in audit:
        row, role = None, None
        if edit != INSERT:
            row, role, place = rows[place], roles[place], place + 1
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = FOLLOWING[state]
        turns.append((row, None if edit == KEEP else ROLES[role]))
        state = AFTER[role]
    return turns


def _with_faults(rows: DataFrame) -> DataFrame:
    """Each row's role as one letter, and its first fault."""
    # Two 64-bit hashes stand for conversation, role and text.
    said = [F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.col("role"), F.col("text")]
    rows = rows.withColumns({"one": F.xxhash64(*said), "two": F.xxhash64(F.lit(1), *said)})
    repeated = rows.groupBy("one", "two").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = (
        F.when(last == "", BLANK)
        .when(F.col("row") > F.col("first"), DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.substring("role", 1, 1)
    return rows.join(repeated, ["one", "two"], "left").select(
        "conv_id", "row", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"), fault.alias("fault")
    )


def _letters(turns: str, field: str) -> Column:
    return F.array_join(F.transform(turns, lambda turn: turn[field]), "")


def repair(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of the repaired ones.

    ``turns`` has the columns conv_id, turn, role and text; rows are taken by turn
    (nulls first), equal turns by role and text. A null role or text counts as one
    space, and rows without conv_id are one conversation.

    The report has, per conv_id: gaps (turns missing between the first and last),
    blank, duplicate, truncated (rows by their first fault), illegal (neighbours whose
    roles don't follow each other), cost and audit (initials of the edits: keep, rerole,
    delete, insert). The repaired turns have conv_id, position, role and text.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    # Equal rows are told apart by where they were read, so that they need not stay together.
    order = ["conv_id", "turn", "role", "text", "read"]
    rows = rows.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(spark, rows.drop("read").withColumn("row", F.monotonically_increasing_id()), "conversation_repair", "rows")

    @F.pandas_udf("illegal long, cost long, audit string, turns array<struct<row: long, role: string>>")
    def edits(roles: pd.Series, faults: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        found = []
        for of_roles, of_faults, of_rows in zip(roles, faults, numbers, strict=True):
            illegal = sum(of_roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(of_roles) - 1))
            cost, audit = cheapest_edits(of_roles, of_faults)
            kept = [{"row": row, "role": role} for row, role in repaired_turns(of_roles, list(map(int, of_rows)), audit)]
            found.append((illegal, cost, audit, kept))
        return pd.DataFrame(found, columns=["illegal", "cost", "audit", "turns"])

    marked = F.sort_array(F.collect_list(F.struct("row", "role", "fault"))).alias("marked")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    faults = [F.count_if(F.col("fault") == letter).alias(name) for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))]
    of_conversation = _with_faults(rows).groupBy("conv_id").agg(marked, gaps, *faults)
    numbers = F.transform("marked", lambda turn: turn["row"])
    report = of_conversation.withColumn("found", edits(_letters("marked", "role"), _letters("marked", "fault"), numbers))
    report = materialize(spark, report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "found.*"), "conversation_repair", "report")

    left = report.select("conv_id", F.posexplode("turns").alias("position", "turn")).select("conv_id", "position", "turn.*")
    texts = rows.select("row", F.col("role").alias("old_role"), "text")
    kept = left.where("row is not null").join(texts, "row")
    kept = kept.select("conv_id", "position", F.coalesce("role", "old_role").alias("role"), "text")
    inserted = left.where("row is null").select("conv_id", "position", "role", F.lit("").alias("text"))
    return report.drop("turns"), kept.union(inserted)
