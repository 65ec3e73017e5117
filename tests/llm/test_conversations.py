"""Conversation repair and the prefix tree against brute-force versions, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from guidescope.llm.conversation_repair import FOLLOWS, cheapest_repair, repair_report
from guidescope.llm.conversation_trie import prefix_tree
from guidescope.session import local_session

TURNS = "conv_id long, turn long, role string, text string, audit string, node string"
EMPTY = hashlib.sha256(b"").hexdigest()


@pytest.fixture(scope="module")
def spark():
    return local_session(cores=4, shuffle_partitions=4)


def plain_repair(rows):
    """Edits in the order of (cost, audit); the first complete one is the cheapest."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(rows) and state in ("", "a"):
            return cost, audit
        need = FOLLOWS[state]
        heapq.heappush(heap, (cost + 2, audit + "I", at, need))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
            if fault < 2 and (role == need or role == "s" and not state):
                heapq.heappush(heap, (cost + fault, audit + "K", at + 1, role))
            if fault < 2 and role != need:
                heapq.heappush(heap, (cost + 2 + fault, audit + "R", at + 1, need))


def test_repairs_are_the_cheapest_with_the_least_audit():
    r = random.Random(4)
    for _ in range(3000):
        rows = [(r.choice("suauau?"), r.choice([0, 0, 0, 1, 2])) for _ in range(r.randint(0, 12))]
        best = plain_repair(rows)
        assert cheapest_repair(rows) == best
        assert cheapest_repair(rows, stretch=r.randint(1, 4)) == best


def test_long_conversations_are_repaired_whole():
    r = random.Random(5)
    rows = [(r.choice("sua"), r.choice([0, 0, 1, 2])) for _ in range(3000)]
    assert cheapest_repair(rows) == plain_repair(rows)


def test_repair_report(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 1, "system", "Be brief."), (2, 2, "user", "Why?"), (2, 2, "user", "Why?"), (2, 6, "assistant", "No rea"),
        (3, None, None, None), (3, 4, "user", " \n"),
        (4, 1, "user", "One.\n"), (4, 2, "user", "Two."), (4, 3, "user", "Three."), (4, 4, "assistant", "Four. "),
    ]
    turns = spark.createDataFrame([(*row, "own", "own") for row in rows], TURNS)
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 9, 9)], "conv_id long")
    got = {row["conv_id"]: tuple(row)[1:] for row in repair_report(turns, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Hello!")),
        2: (3, 0, 1, 1, 1, 4, "KKDK", sha("system:Be brief.", "user:Why?", "assistant:No rea")),
        3: (0, 2, 0, 0, 1, 6, "DD", EMPTY),
        4: (0, 0, 0, 1, 2, 3, "KRKK", sha("user:One.\n", "assistant:Two.", "user:Three.", "assistant:Four. ")),
        9: (0, 0, 0, 0, 0, 0, "", EMPTY),
    }
    assert repair_report(turns.limit(0), ids.limit(0)).count() == 0


def plain_tree(conversations):
    """Every node from its members, without any sharing of work."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = {}
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(more) == len(other) + 1 and more[:-1] == other for more in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("block", [10_000, 3])
def test_prefix_tree_equals_plain_one(spark, block):
    r = random.Random(6)
    conversations = {conv: [(r.choice(["user", ""]), r.choice(["a", "bb"])) for _ in range(r.choice([0, 1, 2, 3, 4, 9]))] for conv in range(80)}
    conversations |= {conv: [("user", "same"), ("", "")] for conv in range(100, 130)}
    rows = [
        (conv, None if not place else place, role or None, text or None, "own", "own")
        for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)
    ]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "", "")], TURNS)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        found = prefix_tree(turns, ids).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert len(found) == len({(row["conv_id"], row["depth"]) for row in found})
    assert {(row["conv_id"], row["depth"]): tuple(row)[2:] for row in found} == plain_tree(conversations)


def test_no_conversations_have_no_tree(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_tree(none, none.select("conv_id")).count() == 0


def test_repaired_conversations_are_sound(spark):
    r = random.Random(7)
    rows = [(conv, turn, r.choice(["system", "user", "assistant", "tool", None]), r.choice(["Yes.", "No", "", None]), "", "") for conv in range(60) for turn in range(r.randint(1, 9))]
    turns = spark.createDataFrame(rows, TURNS)
    for row in repair_report(turns, turns.select("conv_id")).collect():
        assert re.fullmatch("[DIKR]+", row["audit"]) and len(row["audit"].replace("I", "")) == sum(conv == row["conv_id"] for conv, *_ in rows)
