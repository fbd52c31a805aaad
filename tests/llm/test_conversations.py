"""Conversation repairs equal an exhaustive search, and whole conversations come out well formed.

All messages here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

from creditlab.llm import conversations
from creditlab.llm.conversations import BLOCK, COSTS, cheapest_edits

GOOD = re.compile("(s?(ua)+)?")


def character(initial: str, fault: int) -> str:
    return chr(conversations.FIRST + "suax".index(initial) * 4 + fault)


def every_repair(turns: list[tuple[str, int]], inserts: int = 2) -> list[tuple[int, str]]:
    """Cost and edits of all ways to a well-formed conversation, with few inserts between turns."""
    paths = [(0, "", "")]
    for initial, fault in turns:
        widened = [(cost + 2 * len(more), edits + "I" * len(more), roles + more)
                   for cost, edits, roles in paths for more in ("", "u", "a", "ua", "au")]
        paths = [(cost + 3, edits + "D", roles) for cost, edits, roles in widened]
        if fault not in (1, 2):
            late = fault == 3
            paths += [(cost + late, edits + "K", roles + initial) for cost, edits, roles in widened]
            paths += [(cost + 2 + late, edits + "R", roles + role) for cost, edits, roles in widened for role in "ua"]
    ends = [(cost + 2 * len(more), edits + "I" * len(more), roles + more)
            for cost, edits, roles in paths for more in ("", "u", "a", "ua", "au")]
    return [(cost, edits) for cost, edits, roles in ends if GOOD.fullmatch(roles)]


def test_edits_equal_the_best_of_all():
    draw = random.Random(1)
    for _ in range(60):
        turns = [(draw.choice("suuaax"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(0, 4))]
        assert cheapest_edits("".join(character(*turn) for turn in turns)) == min(every_repair(turns)), turns


def test_long_conversations_equal_one_weight_without_blocks(monkeypatch):
    draw = random.Random(2)
    symbols = ["".join(character(draw.choice("suuaax"), draw.choice([0, 0, 1, 3])) for _ in range(n)) for n in (BLOCK, 90, 400)]
    by_blocks = [cheapest_edits(each) for each in symbols]
    monkeypatch.setattr(conversations, "BLOCK", 1_000)
    assert by_blocks == [cheapest_edits(each) for each in symbols]
    assert all(cost >= sum(COSTS[edit] for edit in edits) for cost, edits in by_blocks)


TURNS = [
    (1, 0, "user", "How are you?"), (1, 1, "assistant", "Well."),  # nothing to do
    (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 4, "assistant", "Hello"),  # repeated, then cut short
    (3, None, None, None), (3, 2, "tool", "A result."),
    (None, 5, "assistant", "Who asked?"),
]


def test_faults_edits_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "'x' as symbol", "'x' as cost")
    judged = conversations.judge_conversations(turns)
    found = {row.conv_id: tuple(row)[1:] for row in judged.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 0, 1, 1, 1, 4, "KDK"), 3: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    lines: dict = {key: [] for key in found}
    for row in conversations.repaired_turns(turns, judged).orderBy("conv_id", "place").collect():
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    assert lines == {
        1: ["user:How are you?", "assistant:Well."], 2: ["user:Hello.", "assistant:Hello"], 3: [], None: ["user:", "assistant:Who asked?"],
    }
    digests = {row.conv_id: row.repaired_sha256 for row in conversations.repaired_digests(turns, judged).collect()}
    assert digests == {key: sha256("\n".join(each).encode()).hexdigest() for key, each in lines.items()}


def test_one_conversation_over_many_ranges(spark):
    turns = spark.range(3_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    repeated = turns.unionByName(turns.where("turn = 5").crossJoin(spark.range(200_000)).drop("id"))
    (row,) = conversations.judge_conversations(repeated).collect()
    assert (row.gaps, row.duplicate, row.cost) == (0, 200_000, 600_000)
    assert row.audit == "K" * 6 + "D" * 200_000 + "K" * 2_994


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.judge_conversations(turns).count() == 0
