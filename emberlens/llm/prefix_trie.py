"""The trie of a corpus of conversations: which openings they share, and what computing those once would save.

Conversations are sorted as sequences of turns and dealt out by ranges.  In the sorted order, neighbours
that share their first turns are joined by an edge as deep as what they share.  Each range takes its edges
from the deepest up: an edge merges the two components on its sides, and what they have in common becomes
a branching node above them.  Only nodes that a range shares with the one before or after it are still
open then.  They are few, and are merged across the borders by adding up their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.session import settled

#: The ids of equal conversations are gathered in runs of this many before they meet.
ID_RUN = 4096
NODES = (
    "part int, depth long, owner int, parent_owner int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)


def sequences(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: `conv_id` and `turns`, its turns in order as (key, size).

    `key` stands for role and text (null is empty), `size` is the number of code points of the text.  A null
    `turn` comes first; turns of the same number stand in the order of their keys.  Turns without a
    conversation's id are left out, as nothing tells which of them belong together.
    """
    part = lambda c: F.coalesce(turns[c].cast("string"), F.lit(""))
    turn = F.struct(turns[turn_col].alias("turn"), F.xxhash64(part(role_col), part(text_col)).alias("key"), F.char_length(part(text_col)).cast("long").alias("size"))
    rows = turns.where(turns[conv_col].isNotNull()).select(turns[conv_col].cast("long").alias("conv_id"), turn.alias("turn"))
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return lists.withColumn("turns", F.transform("turns", lambda t: F.struct(t["key"], t["size"])))


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns two different sequences have in common at their start."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1


def neighbours_share(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each sequence shares with the next one."""
    least = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(least)), least)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(least) - least, least)
    differ = keys[starts[pair] + at] != keys[starts[pair + 1] + at]
    out = least.copy()
    np.minimum.at(out, pair[differ], at[differ])
    return out


class Forest:
    """The nodes that merge sorted sequences: a node for each sequence, and one wherever they part."""

    def __init__(self, lengths: np.ndarray, shared: np.ndarray) -> None:
        count = len(lengths)
        depth, parent, left, right = lengths.tolist(), [-1] * count, list(range(count)), list(range(count))
        up, top = list(range(count)), list(range(count))  # of the components: a way to its first sequence, and its highest node

        def find(i: int) -> int:
            while up[i] != i:
                up[i] = up[up[i]]
                i = up[i]
            return i

        depths = shared.tolist()
        # Of edges equally deep, the left ones come first, so only the left side can have a node of that depth.
        for i in np.argsort(-shared, kind="stable").tolist():
            a, b = find(i), find(i + 1)
            node, other = top[a], top[b]
            if depth[node] > depths[i]:
                parent[node] = len(depth)
                depth.append(depths[i])
                parent.append(-1)
                left.append(left[node])
                right.append(right[node])
                node = parent[node]
            parent[other], right[node] = node, right[other]
            up[b], top[a] = a, node
        self.depth, self.parent, self.left, self.right = (np.array(x, np.int64) for x in (depth, parent, left, right))

    def gathered(self, values: np.ndarray, merge: Callable[[int, int], int]) -> np.ndarray:
        """The values of all nodes below each node, and its own, merged."""
        out, parent = values.tolist(), self.parent.tolist()
        for node in np.argsort(-self.depth, kind="stable").tolist():
            if parent[node] >= 0:
                out[parent[node]] = merge(out[parent[node]], out[node])
        return np.array(out, np.int64)


def nodes_of(part: int, borders: dict[int, tuple[int, int]], turns: pa.ListArray, first: np.ndarray, count: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """All nodes over one range of distinct sorted sequences; those open to a neighbouring range carry an `owner`.

    `borders` has, for each range, how many turns its first sequence shares with the last one before it (-1: none
    before), and how many all its sequences share with that one.  A node shared by several ranges is owned by the
    first of them, and each has its part of the figures.
    """
    offsets = turns.offsets.to_numpy().astype(np.int64)
    keys, sizes = (turns.values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    starts, lengths = offsets[:-1], np.diff(offsets)
    shared = neighbours_share(keys, starts, lengths)
    order = sorted(borders)
    place = order.index(part)
    before, after = borders[part][0], borders[order[place + 1]][0] if place + 1 < len(order) else -1
    forest = Forest(lengths, shared)
    members = np.append(0, np.cumsum(count))
    leaves = np.append(0, np.cumsum(np.append(shared, after) < lengths))
    size_before = np.append(0, np.cumsum(sizes))

    def text_to(node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The code points of a node's turns down to a depth."""
        start = starts[forest.left[node]]
        return size_before[start + np.maximum(depth, 0)] - size_before[start]

    every = np.arange(len(forest.depth))
    above = np.where(forest.parent >= 0, forest.depth[forest.parent], -1)
    n = members[forest.right + 1] - members[forest.left]
    # One of a node's members pays for its text.  If the node began in an earlier range, it was paid for there.
    begun = np.where(forest.left == 0, before, -1)

    def saved_from(node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Saved by a node's turns from a depth to its own."""
        last = forest.depth[node]
        paid = text_to(node, last) - text_to(node, np.minimum(np.maximum(depth - 1, begun[node]), last))
        return n[node] * (text_to(node, last) - text_to(node, depth - 1)) - paid

    whole = saved_from(every, above + 1)
    below = forest.gathered(whole, int.__add__) - whole
    low = np.append(first, np.full(len(every) - len(first), np.iinfo(np.int64).max))
    low = forest.gathered(low, min)
    child = forest.parent >= 0
    children = np.bincount(forest.parent[child & (above + 1 > begun)], minlength=len(every))
    ending = np.full(len(every), None, object)
    whole_sequence = forest.depth == lengths[forest.left]
    ending[whole_sequence] = ends[forest.left[whole_sequence]]

    # Between a node and the one above it lie nodes with a single child.
    node = np.repeat(every, forest.depth - above)
    depth = np.arange(len(node)) - np.repeat(np.cumsum(forest.depth - above) - (forest.depth - above), forest.depth - above) + above[node] + 1
    bottom = depth == forest.depth[node]
    owners = [part] * (max(before, after, 0) + 2)  # by depth, of nodes on the left edge
    for d in range(before + 1):
        owners[d] = next(order[i] for i in range(place - 1, -1, -1) if borders[order[i]][1] < d)

    def owner(depth: np.ndarray) -> pa.Array:
        from_left = (forest.left[node] == 0) & (depth <= before)
        is_open = (depth >= 0) & (from_left | (forest.right[node] == len(lengths) - 1) & (depth <= after))
        found = np.where(from_left, np.array(owners)[np.clip(depth, 0, len(owners) - 1)], part)
        return pa.array(found.astype(np.int32), mask=~is_open)

    top = depth == above[node] + 1
    up = np.where(top & (forest.parent[node] >= 0), forest.parent[node], node)

    def parent_owner() -> pa.Array:
        from_left = (forest.left[up] == 0) & (depth - 1 <= before)
        is_open = (depth >= 1) & (from_left | (forest.right[up] == len(lengths) - 1) & (depth - 1 <= after))
        found = np.where(from_left, np.array(owners)[np.clip(depth - 1, 0, len(owners) - 1)], part)
        return pa.array(found.astype(np.int32), mask=~is_open)

    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(node), part, np.int32)), pa.array(depth), owner(depth), parent_owner(), pa.array(low[node]), pa.array(low[up], mask=depth == 0), pa.array(n[node]),
        pa.array(np.where(bottom, children[node], depth + 1 > begun[node]).astype(np.int64)), pa.array((leaves[forest.right + 1] - leaves[forest.left])[node]),
        pa.array(below[node] + saved_from(node, depth)), pa.array(np.where(bottom, ending[node], None), pa.string()),
    ], [x.split()[0] for x in NODES.split(", ")])


def forests(borders: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn sorted runs of members (part, mark, turns, conv_id, n, ids) into nodes, one range in each task."""

    def of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, turns = None, None, []
        first: list[int] = []
        count: list[int] = []
        ends: list = []
        for batch in batches:
            fresh = []
            for i, (mark, conv, n, ids) in enumerate(zip(*(batch[c].to_pylist() for c in ("mark", "conv_id", "n", "ids")))):
                if mark == last:
                    first[-1], count[-1] = min(first[-1], conv), count[-1] + n
                    ends[-1].update(b"," + ids.encode())
                else:
                    fresh.append(i)
                    first.append(conv)
                    count.append(n)
                    ends.append(hashlib.sha256(ids.encode()))
                last = mark
            if len(batch):
                part = batch["part"][0].as_py()
                turns.append(batch["turns"].take(pa.array(fresh, pa.int64())))
        if turns:
            found = nodes_of(part, borders, pa.concat_arrays(turns), np.array(first), np.array(count), np.array([x.hexdigest() for x in ends], object))
            yield from (found.slice(i, 50_000) for i in range(0, len(found), 50_000))

    return of_range


def trie(lists: DataFrame) -> DataFrame:
    """One row for each different opening of the conversations in `lists` (conv_id, turns; see `sequences`).

    An opening of no turns is the root, which all conversations have.  Returns the smallest `conv_id` with the
    opening, its `depth` in turns, `parent_conv_id` (that of the opening one turn shorter), `n_convs`,
    `n_children` (openings one turn longer), `n_leaves` (longest openings among those that go on from it),
    `saved_tokens` and `ends_sha256`, a digest of the ascending ids of conversations that end there.
    `saved_tokens` is what can be saved from here on if each turn is computed once: its code points, for each
    conversation but one.  No conversations have no openings.

    A task holds 16 bytes for each turn of its range; equal conversations are one entry there, however many.
    """
    run = F.expr(f"conv_id div {ID_RUN}").alias("run")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    members = settled(lists.groupBy("turns", run).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), ids.alias("ids")))
    ranges = members.repartitionByRange("turns").sortWithinPartitions("turns", "run").select(
        F.spark_partition_id().alias("part"), F.xxhash64("turns").alias("mark"), "turns", "conv_id", "n", "ids",
    )
    ranges = settled(ranges)
    # One row for each range, so this window and what reaches the driver are as small as the number of partitions.
    edges = ranges.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    shared = F.coalesce(shared_turns(F.lag("last").over(Window.orderBy("part")), F.col("first")), F.lit(-1))
    inside = F.when(F.col("first") == F.col("last"), F.size("first")).otherwise(shared_turns(F.col("first"), F.col("last")))
    borders = {r.part: (r.shared, min(r.shared, r.inside)) for r in edges.select("part", shared.alias("shared"), inside.alias("inside")).collect()}
    nodes = settled(ranges.mapInArrow(forests(borders), NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = settled(nodes.where("owner is not null").groupBy("owner", "depth").agg(
        F.max("parent_owner").alias("parent_owner"), F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
    ))
    key = ["part", "parent_owner", "depth"]
    rows = nodes.where("owner is null").drop("owner").unionByName(crossing.drop("owner").withColumn("part", F.lit(-1)))
    # Each range asks once for an open parent, so that the many children of one are not joined in one task.
    asked = rows.where("parent_owner is not null").select(key).distinct()
    parents = crossing.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    return rows.join(asked.join(parents, ["parent_owner", "depth"]), key, "left").select(
        "conv_id", "depth", F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
