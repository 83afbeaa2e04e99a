import hashlib
import random
import re
from collections import defaultdict

from loyalist.llm import prefix_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def brute(rows):
    """Every distinct start with its figures, by trying all starts of all conversations."""
    paths = [(i, tuple((r or "", t or "") for r, t in turns or ())) for i, turns in rows if i is not None]
    members = defaultdict(list)
    for i, path in paths:
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    inside = lambda node: [other for other in members if other[:len(node)] == node]
    children = {node: [c for c in inside(node) if len(c) == len(node) + 1] for node in members}
    cost = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    found = []
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(i for i, path in paths if path == node)))
        found.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[n] for n in inside(node)), sum((len(members[n]) - 1) * cost(n) for n in inside(node)),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def rows_of(seed, n):
    # made-up chat turns; few different ones, so that many conversations start alike
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "b  c\td", "", None, "x y"]))
    starts = [[turn() for _ in range(rng.randrange(1, 5))] for _ in range(4)]
    rows = [(k, (rng.choice(starts) if rng.random() < 0.7 else []) + [turn() for _ in range(rng.randrange(4))]) for k in range(n)]
    return rows + [(n + k, starts[0]) for k in range(n // 3)] + [(-5, []), (n, starts[1]), (None, starts[2]), (7000, None)]


def test_nodes_match_brute_force(spark):
    for n in (0, 3, 120):
        rows = rows_of(n, n)
        found = prefix_trie.prefix_trie(spark, spark.createDataFrame(rows, TURNS)).collect()
        assert sorted(map(tuple, found), key=str) == brute(rows)


def test_nodes_that_reach_over_several_runs(spark):
    # small runs without merging them: many nodes, also ends, lie in more than one
    rows = rows_of(5, 150)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        found = prefix_trie.prefix_trie(spark, spark.createDataFrame(rows, TURNS)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, found), key=str) == brute(rows)


def test_no_conversations_and_other_columns(spark):
    assert prefix_trie.prefix_trie(spark, spark.createDataFrame([], TURNS)).count() == 0
    row = [(1, [("user", "hi there")], "x", 5)]  # a made-up turn
    table = spark.createDataFrame(row, TURNS + ", path string, run int")
    assert sorted(r["depth"] for r in prefix_trie.prefix_trie(spark, table).collect()) == [0, 1]
