"""The trie of conversations against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from segscope.llm import prefix_trie as tries


def expected(rows: list[tuple], others: list[int]) -> set[tuple]:
    talks: dict[int, list] = {k: [] for k in others}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(turn[2:] for turn in sorted(turns)) for conv, turns in talks.items()}
    members = defaultdict(set)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv)
    out = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) > len(x) and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(conv) for conv in sorted(convs) if talks[conv] == node)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                 len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns() -> list[tuple]:
    rng = random.Random(2)
    rows = [(None, 1, "user", "lost"), (900, None, None, None), (901, None, None, None), (901, None, "user", "é"), (902, 3, "user", "é"), (902, 3, "user", "é")]
    for conv in range(-5, 60):
        rows += [(conv, turn * 2, rng.choice(["user", None]), rng.choice(["yes", "no", "", None])) for turn in range(rng.randrange(6))]
    return rows + [(950, turn, "user", "on and on") for turn in range(40)]


@pytest.mark.parametrize("group", [50_000, 25])
def test_trie_matches_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(tries, "GROUP", group)
    monkeypatch.setattr(tries.list_ranks, "__defaults__", (8 * group,))
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, "clash", 0) for row in rows], "conv_id long, turn int, role string, text string, node string, place long")
    found = tries.prefix_trie(turns.repartition(3), spark.createDataFrame([(0,), (1000,)], "conv_id long")).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == expected(rows, [0, 1000])


def test_no_turns_have_no_beginnings(spark):
    assert tries.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_list_ranks(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "item long, next long")
    ranks = tries.list_ranks(links, one_task=100).orderBy("place").select(F.collect_list("item")).first()[0]
    assert ranks == order
