"""A trie of conversations that start alike, to see what a shared prompt cache would save.

Conversations are sorted by their turns, so those that start alike are
neighbours.  Each pair of neighbours is an edge whose depth is the number of
first turns they share.  A union-find takes the edges from deep to shallow:
every merge of components is a node where conversations part, and the nodes
between two merges form a chain with the same members.

Each partition of the sorted conversations builds its own forest.  A node that
reaches over a partition's border is contracted to one row of partial figures,
and the rows of one node are merged afterwards; a first turn that a third of
all conversations share costs one row for each partition.

Every figure of a node is a sum (or minimum) over its members: a conversation
counts the nodes, and saves the tokens, by which it differs from or agrees with
its predecessor, also with the one in the partition before.

Defined results: a null role or text is empty; a null list of turns is an empty
conversation, which belongs to the root alone; rows without an id are left out;
rows that repeat an id are separate members; without conversations there is no
node.  Turns are compared by MD5 digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.sources.tables import workspace, write_version

WORD = r"[^\x20\x09-\x0D]+"
TURN_BYTES = 16
NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("node_key", pa.binary()), ("parent_key", pa.binary()), ("run", pa.int32()), ("ends", pa.string()),
])
NODE_COLUMNS = """conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    saved_tokens bigint, ends_sha256 string, node_key binary, parent_key binary, run int, ends string"""
RESULTS = NODES.names[:8]
BATCH_ROWS = 20_000


def turn_digest(turn: Column) -> Column:
    """Hex digest of a turn's role and text; the role's length keeps the two apart."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, words)``: the turns' digests in a row, and the number of words of each turn."""
    turns = F.coalesce("turns", F.array())
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, turn_digest), "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(WORD))).alias("words"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns on which two paths agree."""
    most = min(len(a), len(b)) // TURN_BYTES
    if a[:most * TURN_BYTES] == b[:most * TURN_BYTES]:
        return most
    depth = 0
    while a[depth * TURN_BYTES:(depth + 1) * TURN_BYTES] == b[depth * TURN_BYTES:(depth + 1) * TURN_BYTES]:
        depth += 1
    return depth


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each prefix of a path, from no turn up to ``depth`` turns."""
    state, keys = hashlib.md5(), []
    for d in range(depth + 1):
        keys.append(state.copy().digest())
        state.update(path[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return keys


class Forest:
    """Nodes of one run of sorted conversations.

    ``before`` and ``after`` are the turns that the run's first and last
    conversation share with their neighbours outside it, -1 if there are none.
    A component of the union-find is an interval of conversations, known by
    its first one; its figures are those of the node it has reached.
    """

    def __init__(self, run: int, ids: list[int], paths: list[bytes], words: list[list[int]], before: int, after: int):
        n = len(ids)
        self.run, self.ids, self.words, self.after = run, ids, words, after
        self.size = [len(path) // TURN_BYTES for path in paths]
        self.agrees = [before, *(shared_turns(a, b) for a, b in zip(paths, paths[1:]))]
        self.left_keys, self.right_keys = prefix_keys(paths[0], max(before, 0)), prefix_keys(paths[-1], max(after, 0))
        follows = [*self.agrees[1:], after]
        self.up = list(range(n))
        self.last = list(range(n))
        self.depth = list(self.size)
        self.members = [1] * n
        self.least = list(ids)
        self.leaves = [int(shared < size) for shared, size in zip(follows, self.size)]
        self.saved = [w[-1] if w and shared >= size else 0 for w, shared, size in zip(words, self.agrees, self.size)]
        self.children = [0] * n
        self.ends = [1] * n
        self.below: list[list[int]] = [[] for _ in range(n)]  # finished nodes that wait for their parent
        self.rows: list[list] = []

    def find(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    def border_key(self, c: int, depth: int) -> bytes | None:
        """The key of a component's node if it reaches over the run's border."""
        if c == 0 and self.agrees[0] >= depth:
            return self.left_keys[depth]
        if self.last[c] == len(self.ids) - 1 and self.after >= depth:
            return self.right_keys[depth]
        return None

    def finish(self, c: int) -> None:
        """Record the node that a component has reached, and name it as the parent of those below."""
        depth, key = self.depth[c], self.border_key(c, self.depth[c])
        ends = ",".join(map(str, self.ids[c:c + self.ends[c]]))
        for row in self.below[c]:
            self.rows[row][2 if key is None else 9] = self.least[c] if key is None else key
        self.below[c] = [len(self.rows)]
        self.rows.append([
            self.least[c], depth, None, self.members[c], self.children[c], self.leaves[c], self.saved[c],
            hashlib.sha256(ends.encode()).hexdigest() if key is None else None, key, None, self.run, None if key is None else ends])

    def lift(self, c: int, depth: int) -> None:
        """Move a component up to ``depth``, finishing every node on its way."""
        while self.depth[c] > depth:
            self.finish(c)
            d = self.depth[c] = self.depth[c] - 1
            self.ends[c] = 0
            self.children[c] = int(self.agrees[c] <= d)  # otherwise the run before counts this child
            if d:
                self.saved[c] += self.words[c][d - 1] * (self.members[c] - 1 + (self.agrees[c] >= d))

    def build(self) -> list[list]:
        edges = sorted(range(1, len(self.ids)), key=lambda i: -self.agrees[i])
        for i in edges:
            depth, c = self.agrees[i], self.find(i - 1)
            self.lift(c, depth)
            self.lift(i, depth)
            self.up[i], self.last[c] = c, self.last[i]
            self.least[c] = min(self.least[c], self.least[i])
            for figures in (self.members, self.leaves, self.saved, self.children, self.ends):
                figures[c] += figures[i]
            self.below[c] += self.below[i]
        self.lift(0, 0)
        self.finish(0)
        return self.rows


def _batches(rows: list[list]) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), BATCH_ROWS):
        columns = zip(*rows[start:start + BATCH_ROWS])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODES.types)], schema=NODES)


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns shared over each border of the sorted runs: two numbers a run, from its first and last path."""

    @F.arrow_udf("int")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int32())

    ends = ordered.groupBy("run").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    beside = ends.selectExpr(  # one row for each run
        "run", "first", "last", "lag(last) over (order by run) as left_path", "lead(first) over (order by run) as right_path")
    found = beside.select("run", agree("left_path", "first").alias("before"), agree("last", "right_path").alias("after"))
    return {r["run"]: (r["before"], r["after"]) for r in found.collect()}


def merge_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partial rows of each node; rows arrive by node and run, and ids are digested as they pass."""
    node, digest, done = None, None, []

    def finished() -> list:
        node[7], node[11] = digest.hexdigest(), None
        return node

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if node is None or node[8] != row[8]:
                if node is not None:
                    done.append(finished())
                node, digest, any_ends = list(row), hashlib.sha256(row[11].encode()), bool(row[11])
                continue
            node[0] = min(node[0], row[0])
            for k in range(3, 7):
                node[k] += row[k]
            if row[11]:
                digest.update(("," if any_ends else "").encode() + row[11].encode())
                any_ends = True
        if len(done) >= BATCH_ROWS:
            yield from _batches(done)
            done = []
    if node is not None:
        done.append(finished())
    yield from _batches(done)


def prefix_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """One row for each distinct start of ``conversations(conv_id, turns array<struct<role, text>>)``.

    ``conv_id`` is the smallest member and ``parent_conv_id`` the parent's;
    ``n_convs`` counts members, ``n_children`` children and ``n_leaves`` the
    childless nodes of the subtree; ``saved_tokens`` are the words that needn't
    be read again if each node of the subtree is read once; ``ends_sha256`` is
    the digest of the ids of conversations that end at the node.
    """
    base = workspace(spark)
    keep = lambda df, name: spark.read.parquet(write_version(df, base, name))
    paths = keep(conversation_paths(conversations), "conversation_paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered = ordered.withColumn("run", F.spark_partition_id()).checkpoint()  # keeps runs and their order
    borders = _borders(ordered)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, ids, sequences, words = None, [], [], []
        for batch in batches:
            if batch.num_rows:
                run = batch.column("run")[0].as_py()
                ids += batch.column("conv_id").to_pylist()
                sequences += batch.column("path").to_pylist()
                words += batch.column("words").to_pylist()
        if ids:
            yield from _batches(Forest(run, ids, sequences, words, *borders[run]).build())

    nodes = keep(ordered.mapInArrow(build, NODE_COLUMNS), "trie_nodes")
    shared = nodes.where("node_key is not null").repartition("node_key").sortWithinPartitions("node_key", "run")
    merged = keep(shared.mapInArrow(merge_borders, NODE_COLUMNS), "shared_trie_nodes")
    # at most the nodes on two paths for each run, written first so that the join knows its size
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    whole = nodes.where("node_key is null").unionByName(merged).join(parents, "parent_key", "left")
    return whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")).select(*RESULTS)
