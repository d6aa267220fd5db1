"""The tree of shared openings and list ranking, against walks in plain Python."""

import hashlib
import random

from carrel.llm.list_ranking import list_positions
from carrel.llm.prefix_trie import number_turns, prefix_trie


def _expected(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by brute force, keyed by their sequence."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        parents = {p[:-1] for p in nodes if p}
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        rows.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                  sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
                  sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def test_nodes_equal_those_of_a_walk(spark):
    # Made-up turns; few texts, so that many conversations share openings or are equal.
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(["a", "bb", "é", ""])) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
                     for c in range(5, 240)}
    conversations |= {c: [("user", "same"), ("bot", "same")] for c in range(1000, 1100)}
    rows = [(c, i * 3, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = number_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string"))
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie(turns, named).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(conversations)


def test_turns_are_ordered_with_missing_numbers_first(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "y"), (1, 2, "a", "x"), (1, 2, "a", "x"), (None, 1, "a", "x")]
    got = number_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "", ""), (1, 2, "a", "x"), (1, 3, "a", "x"), (1, 4, "a", "y"), (1, 5, "b", "x")]


def test_no_conversations_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie(number_turns(none)).collect() == []


def test_list_positions_after_many_rounds(spark):
    order = list(range(500))
    random.Random(6).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "item bigint, next bigint")
    for small in (20, 1000):
        got = {r.item: r.position for r in list_positions(links, small).collect()}
        assert got == {item: i + 1 for i, item in enumerate(order)}
