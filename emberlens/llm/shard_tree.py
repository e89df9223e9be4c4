"""Sharding by a weighted hash tree of regions, racks and shards.

A row walks down the tree.  At each level every child draws a number from a hash of the row's id and
the child's own name, scaled by the child's weight, and the row follows the highest draw.  A child's
draws depend on nothing but the row and that child.  So when one subtree changes its weight, rows move
only into it (if it grew) or out of it (if it shrank), and nothing moves between the other subtrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.session import settled

#: A subtree maps the name of each child to its subtree; a shard is the pair (number, weight).
Tree = dict

ROWS_PER_RUN = 100_000


def uniform_tree(shards: int, racks: int = 2, regions: int = 2) -> Tree:
    """A tree of equally weighted shards, dealt out evenly to `racks` racks in each of `regions` regions."""
    tree: Tree = {f"region-{a}": {f"rack-{b}": {} for b in range(racks)} for a in range(regions)}
    for k in range(shards):
        spot = k * racks * regions // shards
        tree[f"region-{spot // racks}"][f"rack-{spot % racks}"][f"shard-{k}"] = (k, 1.0)
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    Rows that leave an old region then have no old shard to land in: only the new shard gains rows.
    """
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {f"shard-{shard}": (shard, weight)}}}


def weight_of(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(weight_of(x) for x in node.values())


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The number of the shard that the tree gives a row with this key; rows of one key stay together."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    children = [(f"{path}/{name}", node) for name, node in tree.items() if weight_of(node) > 0]
    if len(children) == 1:
        return shard_of(key, children[0][1], children[0][0])
    # 53 bits of the hash as a number between 0 and 1; log(u) / w is highest for a child with chance w / sum of w.
    unit = lambda name: (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / 2.0**53
    draws = F.array(*(F.struct((F.log(unit(name)) / weight_of(node)).alias("draw"), F.lit(i).alias("child")) for i, (name, node) in enumerate(children)))
    best = F.array_max(draws)["child"]
    return F.element_at(F.array(*(shard_of(key, node, name) for name, node in children)), best + 1)


def with_slots(rows: DataFrame, shard_col: str, order: list[str], rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column `slot`.

    A shard is numbered in runs of about `rows_per_run` rows, side by side; each run starts where the
    rows of the runs before it end.  So no task holds a whole shard.  Rows equal in `order` are
    interchangeable.
    """
    runs = max(1, math.ceil(rows.count() / rows_per_run))
    rows = rows.withColumn("run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    before = Window.partitionBy(shard_col).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard_col, "run").count().select(shard_col, "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(shard_col, "run").orderBy(*order)) - 1
    return rows.withColumn("place", place).join(starts, [shard_col, "run"]).withColumn("slot", F.col("start") + F.col("place")).drop("run", "place", "start")


def sharded(docs: DataFrame, tree: Tree, next_tree: Tree | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row of `docs` by its id: id, size, text_crc32, shard, slot and the shard under `next_tree`.

    `size` is the number of UTF-8 bytes of the text plus one, `text_crc32` the checksum of those bytes; a
    null text counts as empty.  Rows with the same id, null included, share a shard.
    """
    body = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = settled(docs.select(
        docs[id_col].alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(docs[id_col], tree).alias("shard"), (shard_of(docs[id_col], next_tree) if next_tree else F.lit(None).cast("int")).alias("grown_shard"),
    ))
    return with_slots(rows, "shard", ["id", "text_crc32", "size"]).withColumnRenamed("id", id_col)
