"""Find what conversations have in common from their start on, as a trie of turns.

A conversation becomes a byte string: one identifier of fixed width for each turn. Sorted by these strings,
conversations that share their first turns lie together. Each task takes a stretch of the order, puts
it into an adaptive radix tree and reads the trie's nodes off it: a node stands at every length that
is a whole number of turns. Only nodes on the way to a stretch's first or last conversation can go on in
another task; their parts are added up afterwards. So a first turn that a third of all conversations
share is spread over as many tasks as any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.common import materialize
from velocast.llm.radix_tree import RadixTree

#: Bytes of a turn's identifier.
WIDTH = 16
#: Different conversations in one task, about.
TASK_CONVERSATIONS = 100_000
#: Equal conversations are gathered in blocks: those whose numbers differ in so many last bits only.
BLOCK_BITS = 12

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string, node binary, parent binary, size long, own_children long, own_leaves long, own_saved long")


def identify_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, turn_id and size (the text's UTF-8 bytes) of ``turns`` (conv_id, turn, role, text).

    Turns of the same role and text have the same turn_id, 32 hexadecimal digits; null ones count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)).alias("turn_id"),
                        F.octet_length(text).cast("long").alias("size"))


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A key and its turns' sizes for each conversation."""
    row = F.struct("turn", "turn_id", "size")
    keys = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.unhex(F.array_join("rows.turn_id", "")).alias("key"), F.col("rows.size").alias("sizes"))
    if conversations is None:
        return keys
    every = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return every.join(keys, "conv_id", "left").select(
        "conv_id", F.coalesce("key", F.lit(b"")).alias("key"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes"))


class _Stretch:
    """The different conversations of one task, in order."""

    def __init__(self) -> None:
        self.tree, self.keys = RadixTree(), []
        self.n: list[int] = []
        self.least: list[int] = []
        self.sizes: list[list[int]] = []
        self.ends: list = []

    def add(self, key: bytes, members: list[int], sizes: list[int]) -> None:
        """Add conversations that are equal; all of one key come after each other, by number."""
        text = ",".join(map(str, members)).encode()
        if self.keys and self.keys[-1] == key:
            self.n[-1] += len(members)
            self.ends[-1].update(b"," + text)
            return
        self.tree.insert(key, len(self.keys))
        self.keys.append(key)
        self.n.append(len(members))
        self.least.append(members[0])
        self.sizes.append(sizes)
        self.ends.append(sha256(text))

    def _names(self, at: int) -> list[bytes]:
        """A name for each beginning of a key, the empty one first."""
        digest, names = md5(), []
        for k in range(0, len(self.keys[at]) + 1, WIDTH):
            names.append(digest.digest())
            digest.update(self.keys[at][k:k + WIDTH])
        return names

    def nodes(self) -> Iterator[tuple]:
        """Rows of _NODES: whole nodes, and this task's part of those that others may share, which have a name.

        From the leaves up, each tree node hands on what hangs from it: trie nodes whose parent hasn't been
        reached yet, and their leaves and savings, in all and for the whole nodes among them.
        """
        if not self.keys:
            return
        last, none = len(self.keys) - 1, sha256().hexdigest()
        first_names, last_names = self._names(0), self._names(last)
        stack: list[_Hanging] = []
        for tree_node, start, end, after in self.tree.walk():
            if not after:
                stack.append(_Hanging(last))
                continue
            below, here = stack.pop(), tree_node.value
            if here is not None:
                below.join(self.n[here], self.least[here], here, here)
            names = first_names if below.low == 0 else last_names if below.high == last else None
            for depth in range(end // WIDTH, start // WIDTH if end else -1, -1):
                name = names[depth] if names else None
                for row in below.rows:
                    yield (*row[:2], below.least, *row[2:8], name, *row[8:])
                leaves, saved = below.leaves or 1, below.saved
                saved += (below.n - 1) * self.sizes[below.low][depth - 1] if depth else 0
                ends = self.ends[here].hexdigest() if here is not None and depth * WIDTH == end else none
                size = self.sizes[below.low][depth - 1] if depth else 0
                below.rows = [(below.least, depth, below.n, len(below.rows), leaves, saved, ends, name, size, *below.own)]
                below.leaves, below.saved = leaves, saved
                below.own = (0, 0, 0) if names else (1, leaves, saved)
            if stack:
                stack[-1].add(below)
            else:
                for row in below.rows:  # the root
                    yield (*row[:2], None, *row[2:8], None, *row[8:])


class _Hanging:
    """Members of a tree node and the trie nodes below it without a parent so far."""

    def __init__(self, last: int) -> None:
        self.n, self.least, self.low, self.high = 0, None, last, 0
        self.rows: list[tuple] = []
        self.leaves, self.saved, self.own = 0, 0, (0, 0, 0)

    def join(self, n: int, least: int, low: int, high: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)
        self.low, self.high = min(self.low, low), max(self.high, high)

    def add(self, other: _Hanging) -> None:
        self.join(other.n, other.least, other.low, other.high)
        self.rows += other.rows
        self.leaves, self.saved = self.leaves + other.leaves, self.saved + other.saved
        self.own = tuple(a + b for a, b in zip(self.own, other.own))


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted conversations of one task."""
    stretch = _Stretch()
    for batch in batches:
        for key, members, sizes in zip(*(batch.column(c).to_pylist() for c in ("key", "members", "sizes"))):
            stretch.add(key, members, sizes)
    rows: list[tuple] = []
    for row in stretch.nodes():
        rows.append(row)
        if len(rows) == 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


_TYPES = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()] + [pa.int64()] * 4
_NAMES = [column.split()[0] for column in _NODES.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that several tasks share, from the deepest up."""
    below: dict[bytes, np.ndarray] = {}
    for batch in batches:
        rows = []
        for node, parent, saved, *own in zip(*(batch.column(c).to_pylist() for c in ("node", "parent", "saved", "own_children", "own_leaves", "own_saved"))):
            children, leaves, under = np.array(own) + below.pop(node, 0)
            rows.append((node, children, leaves, under + saved))
            if parent is not None:
                below[parent] = below.get(parent, 0) + np.array([1, leaves, under + saved])
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.binary()] + [pa.int64()] * 3)],
                                         ["node", "n_children", "n_leaves", "saved_tokens"])


def _merged(parts: DataFrame) -> DataFrame:
    """Whole nodes from the parts that tasks have of them; ``parent`` is still a name."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "own_children", "own_leaves", "own_saved")]
    none = sha256().hexdigest()
    one = [F.max(c).alias(c) for c in ("depth", "parent", "size", "n_children", "n_leaves", "saved_tokens")]
    nodes = materialize(parts.groupBy("node").agg(
        F.count("*").alias("tasks"), F.min("conv_id").alias("conv_id"), *sums, *one,
        F.coalesce(F.max(F.when(F.col("ends_sha256") != none, F.col("ends_sha256"))), F.lit(none)).alias("ends_sha256")), "trie-paths")
    keep = ["conv_id", "depth", "n_convs", *COUNTS[1:], "ends_sha256", "node", "parent"]
    alone, shared = nodes.filter("tasks = 1"), nodes.filter("tasks > 1")
    # A node in one task only is whole; what it adds to a shared parent isn't counted there yet.
    extra = alone.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
    known = shared.join(extra, "node", "left").select(
        "node", "parent", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        *((F.col(o) + F.coalesce(e, F.lit(0))).alias(o) for o, e in (("own_children", "c"), ("own_leaves", "l"), ("own_saved", "s"))))
    # These are the common beginnings of neighbouring tasks, so they grow with the number of tasks, not of rows.
    totals = known.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(
        _add_up, "node binary, n_children long, n_leaves long, saved_tokens long")
    return alone.select(keep).unionByName(shared.drop(*COUNTS[1:]).join(totals, "node").select(keep))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings of the conversations in ``turns`` (as from ``identify_turns``).

    Returns a row for each different sequence of first turns, the empty one included: conv_id (its least member),
    depth (its number of turns), parent_conv_id (null for the root), n_convs (its members), n_children, n_leaves,
    saved_tokens (bytes of text that storing each node once saves, added up over the subtree) and ends_sha256
    (of the members that end here: their numbers in ascending order, joined by commas). conv_id and depth
    together name a node. Turns count in the order of ``turn``, nulls first and equal ones by turn_id.
    ``conversations`` (conv_id) may name more of them, without any turn. Rows without conv_id are left
    out; no conversations give no rows.
    """
    keys = materialize(_keys(turns, conversations), "conversation-keys")
    blocks = keys.groupBy("key", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("members"), F.first("sizes").alias("sizes"))
    blocks = materialize(blocks, "equal-conversations")
    tasks = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // TASK_CONVERSATIONS)
    order = blocks.repartitionByRange(tasks, "key").sortWithinPartitions("key", "block")
    nodes = materialize(order.select("key", "members", "sizes").mapInArrow(_grow, _NODES), "trie-nodes")
    paths = materialize(_merged(nodes.filter("node is not null")), "trie-shared")
    least = paths.select(F.col("node").alias("name"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    whole = nodes.filter("node is null")
    rest = whole.filter("parent is not null").unionByName(paths, allowMissingColumns=True).join(
        least, F.col("parent") == F.col("name"), "left").withColumn("parent_conv_id", F.col("above"))
    return whole.filter("parent is null").select(columns).unionByName(rest.select(columns))
