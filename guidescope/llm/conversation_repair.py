"""Cheapest repair of conversations whose turns are faulty or out of turn.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Every turn is kept
(free), given the other role (2) or deleted (3), and empty turns may be inserted
anywhere (2).  Blank and repeated turns must go; a truncated turn that stays adds 1.

The cheapest edits are found by a depth-first branch-and-bound.  A prefix of edits
is left when its cost and the least that the remaining turns must cost exceed the
best repair found so far, or when another prefix has reached the same place and
role at a lower cost, or at the same cost with an audit (the edits' initials) that
sorts before.  What is left at the end is therefore proved to be the cheapest repair
with the least audit.  Long conversations are searched a stretch at a time: only the
best prefix for each role that can stand at the stretch's end goes on.

Turns are taken by turn number (null first), then role, then text.  A null role or text
counts as empty.  The texts of a conversation are never gathered: the search sees a
few bytes of every turn, and the repaired turns are written in one pass over sorted rows.
"""

from __future__ import annotations

from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guidescope.llm.digests import joined_digests
from guidescope.session import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
SPACES = " \t\n\x0b\f\r"
# Role initials in the order of their codes; any other role has the code after the last.
ROLES = "sua"
# The role that must follow each role; "" is the start, where a system turn may stand as well.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
# Turns searched at once.
STRETCH = 32
# Two inserts and a deletion lead from any end of a stretch to where any other one stands.
SPREAD = 2 * INSERT + DELETE
# Different courses of a conversation remembered by a task.
REMEMBERED = 100_000

Prefix = tuple[int, str]


def least_rest(rows: list[tuple[str, int]]) -> list[int]:
    """A lower bound of what the rows from each place on cost.

    Every row costs its cheapest edit.  Of two neighbours with the same role, once the
    rows that must go are gone, one has to change or something has to come between.
    """
    own, pairs = [0], [0]
    after: list[int] = []
    for place in range(len(rows) - 1, -1, -1):
        role, fault = rows[place]
        best = pairs[-1]
        if fault == 2:
            own.append(own[-1] + DELETE)
        else:
            own.append(own[-1] + min(DELETE, fault * TRUNCATED + (REROLE if role not in FOLLOWS else 0)))
            if after and role in NAMES and rows[after[-1]][0] == role:
                best = max(best, 1 + (pairs[len(rows) - after[-2]] if len(after) > 1 else 0))
            after.append(place)
        pairs.append(best)
    return [a + INSERT * b for a, b in zip(reversed(own), reversed(pairs))]


def search(rows: list[tuple[str, int]], entries: dict[str, Prefix], closing: bool) -> dict[str, Prefix]:
    """The best (cost, audit) for every role that can stand after the rows, from those that stand before them.

    ``rows`` are (role initial, fault): 0 for none, 1 for truncated, 2 for one that must go.
    With ``closing``, only what ends a sound conversation is returned.
    """
    rest, end = least_rest(rows), len(rows)
    reached: dict[tuple[int, str], Prefix] = {}
    best: Prefix = (1 << 60, "")
    stack = sorted(((cost, audit, 0, state) for state, (cost, audit) in entries.items()), reverse=True)
    while stack:
        cost, audit, place, state = stack.pop()
        if (cost + rest[place], audit) > best or reached.get((place, state), best) <= (cost, audit) and (place, state) in reached:
            continue
        reached[place, state] = cost, audit
        if place == end:
            if not closing:
                best = min(best, (cost + SPREAD + 1, ""))
            elif state in ("", "a"):
                best = min(best, (cost, audit))
        follows = FOLLOWS[state]
        steps = [(cost + INSERT, audit + "I", place, follows)]
        if place < end:
            role, fault = rows[place]
            steps.append((cost + DELETE, audit + "D", place + 1, state))
            if fault < 2:
                stays = cost + fault * TRUNCATED
                if role == follows or role == "s" and not state:
                    steps.append((stays + KEEP, audit + "K", place + 1, role))
                if role != follows:
                    steps.append((stays + REROLE, audit + "R", place + 1, follows))
        stack.extend(sorted(steps, key=lambda s: (s[0] + rest[s[2]], s[1]), reverse=True))
    ends = {state: reached[end, state] for state in FOLLOWS if (end, state) in reached}
    return {state: found for state, found in ends.items() if not closing or found == best}


def cheapest_repair(rows: list[tuple[str, int]], stretch: int = STRETCH) -> Prefix:
    """(cost, audit) of a conversation's cheapest repair; of several, that with the least audit."""
    entries, settled = {"": (0, "")}, []
    for start in range(0, max(len(rows), 1), stretch):
        entries = search(rows[start : start + stretch], entries, start + stretch >= len(rows))
        # What all prefixes have in common is settled and need not be compared again.
        common = commonprefix([audit for _, audit in entries.values()])
        settled.append(common)
        entries = {state: (cost, audit[len(common) :]) for state, (cost, audit) in entries.items()}
    (cost, _), = entries.values()
    return cost, "".join(settled)


def plain_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, turn, role, text) without nulls in role and text."""
    empty = F.lit("")
    return turns.select(
        F.col(key).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def repair_plans(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation with turns.

    Columns: conv, gaps (missing turn numbers), blank, duplicate, truncated (turns by
    their first fault), illegal (neighbours whose roles cannot follow each other), cost, audit.
    """
    initial, before = F.substring("role", 1, 1), Window.partitionBy("conv").orderBy("turn", "role", "text")
    end = F.rtrim("text", F.lit(SPACES))
    placed = plain_turns(turns, key, turn, role, text).select(
        "conv", "turn",
        F.row_number().over(before).cast("long").alias("place"),
        initial.alias("initial"),
        F.concat(F.lag(initial).over(before), initial).alias("pair"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))).alias("new_turn"),
        (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        # The role's length keeps role and text apart.
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias("content"),
    )
    seen = F.row_number().over(Window.partitionBy("conv", "content").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(seen, "duplicate").when(F.col("truncated"), "truncated").otherwise("none")
    code = F.when(F.col("fault") == "none", 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    role_code = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.col("initial")), F.lit(0))

    def number(of: Column) -> Column:
        return F.count(F.when(of, 1))

    @F.pandas_udf("cost long, audit string")
    def repair(courses: pd.Series) -> pd.DataFrame:
        known, found = {}, []
        for course in courses:
            course = bytes((course % 16).astype("uint8"))
            if course not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[course] = cheapest_repair([(f"?{ROLES}"[c % 4], c // 4) for c in course])
            found.append(known[course])
        return pd.DataFrame(found, columns=["cost", "audit"])

    return (
        placed.withColumn("fault", fault)
        .groupBy("conv").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - number(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
            *[number(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
            number(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
            F.array_sort(F.collect_list(F.col("place") * 16 + code * 4 + role_code)).alias("course"),
        )
        .withColumn("repair", repair("course"))
        .select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.*")
    )


def repaired_turns(
    turns: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conv, place, role, text): the conversations after the edits of ``plans`` (conv, audit).

    The turns of a conversation are neighbours in one partition, in order.
    """
    rows = plain_turns(turns, key, turn, role, text)
    # Every conversation's audit comes just before its turns.
    lined = (
        plans.select("conv", "audit").unionByName(rows, allowMissingColumns=True)
        .repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "text")
        .select("conv", "audit", "role", "text")
    )

    def mend(batches):
        conv, edits, at, place, state, kind = None, "", 0, 0, "", None
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal place, state
            out.append((conv, place, role, text))
            place, state = place + 1, role[0]

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                put(NAMES[FOLLOWS[state]], "")
                at += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*out)) or [(), (), (), ()]
            out.clear()
            types = [kind, pa.int64(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv", "place", "role", "text"])

        for batch in batches:
            kind = batch.schema.field("conv").type
            for own, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is not None:
                    insert()
                    conv, edits, at, place, state = own, audit, 0, 0, ""
                    continue
                insert()
                edit = edits[at]
                at += 1
                if edit != "D":
                    put(role if edit == "K" else NAMES[FOLLOWS[state]], text)
            yield written()
        if kind is not None:
            insert()
            yield written()

    return lined.mapInArrow(mend, f"conv {lined.schema['conv'].dataType.simpleString()}, place long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for every key of ``conversations``.

    ``repaired_sha256`` covers the lines ``role:text``.  A conversation without turns has
    no faults, an empty audit and the digest of the empty text.
    """
    plans = materialize(repair_plans(turns, key))
    lines = repaired_turns(turns, plans, key).select("conv", F.concat_ws(":", "role", "text").alias("line"))
    known = plans.join(joined_digests(lines, "conv", "line", "\n"), "conv", "left")
    own = conversations.select(F.col(key).alias("own")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return own.join(known, F.col("own").eqNullSafe(F.col("conv")), "left").select(
        F.col("own").alias(key),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
