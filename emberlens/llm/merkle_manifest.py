"""A Merkle manifest: one digest for a whole dataset, and a short proof for each of its rows.

Rows are leaves, in order of their ids, of one tree for each group; the groups' roots are the leaves of
a last tree.  Where a leaf stands is looked up, not sorted out: each group has a compressed bitmap of its
ids, with directories of how many ids come before each part of it.  A row's rank is the directories'
entries for its id plus the bits before its own.  Leaves then go into slots of arrays by rank, and every
array is folded to a single node, which takes its slot in the next level of arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.session import settled

#: An array holds 2^8 nodes of a tree, and so replaces eight levels of it.
BITS = 8
#: A directory has one entry for each 2^16 entries of the next finer one; the finest is over words of 64 ids.
STEP, STEPS = 16, 3


def field(value: Column) -> Column:
    """A value as it enters a leaf: its length in bytes, a colon and the value, or `-` if it is null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_of(*values: Column) -> Column:
    """The digest of a row: SHA-256 of its fields, as lower-case hex."""
    return F.sha2(F.concat(*map(field, values)), 256)


def with_starts(tally: DataFrame, steps: int = STEPS) -> DataFrame:
    """Add to (g, word, n) the number of rows before each word in its group, and that of all its rows.

    No window is longer than 2^16 entries, however the ids are spread.
    """
    within = Window.partitionBy("g", "above")
    before = F.sum("n").over(within.orderBy("word").rowsBetween(Window.unboundedPreceding, -1))
    rows = tally.withColumn("above", F.shiftright("word", STEP) if steps else F.lit(0)).withColumn("start", F.coalesce(before, F.lit(0)))
    if not steps:
        return rows.withColumn("total", F.sum("n").over(within)).drop("above")
    upper = with_starts(tally.groupBy("g", F.shiftright("word", STEP).alias("word")).agg(F.sum("n").alias("n")), steps - 1)
    upper = upper.select("g", F.col("word").alias("above"), F.col("start").alias("earlier"), "total")
    return rows.join(upper, ["g", "above"]).withColumn("start", F.col("start") + F.col("earlier")).drop("above", "earlier")


def ranked(rows: DataFrame) -> DataFrame:
    """Add to (g, id, hash) each row's place in its group, from 0 and in order of ids, and the group's size.

    Only where ids repeat, rows are sorted: by id, then hash.
    """
    missing = F.lit(-(2**60))  # before the words of all ids
    rows = rows.withColumn("word", F.coalesce(F.shiftright("id", 6), missing)).withColumn("bit", F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int"))
    bitmap = settled(rows.groupBy("g", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count("*").alias("n")))
    found = rows.join(settled(bitmap.join(with_starts(bitmap.drop("bits")), ["g", "word", "n"])), ["g", "word"])
    single = found.where("n = bit_count(bits)").withColumn("place", F.expr("start + bit_count(bits & ~shiftleft(-1L, bit))"))
    if bitmap.where("n > bit_count(bits)").isEmpty():
        return single.drop("word", "bit", "bits", "n", "start")
    run = ["g", "word", "bit", "head"]
    repeated = found.where("n > bit_count(bits)").withColumn("head", F.substring("hash", 1, 3))
    before = F.sum("count").over(Window.partitionBy("g", "word").orderBy("bit", "head").rowsBetween(Window.unboundedPreceding, -1))
    runs = repeated.groupBy(*run).count().select(*run, F.coalesce(before, F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy(*run).orderBy("hash")) - 1
    repeated = repeated.withColumn("place", place).join(runs, run).withColumn("place", F.expr("start + earlier + place")).drop("head", "earlier")
    return single.unionByName(repeated).drop("word", "bit", "bits", "n", "start")


def folded(nodes: Column, total: Column) -> Column:
    """All levels of the tree over an array of nodes, which is one of those that hold a group's `total` nodes."""
    depth = F.when(total > 2**BITS, BITS).when(total > 1, F.length(F.bin(total - 1))).otherwise(0)
    pair = lambda level, i: F.sha2(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256)
    halved = lambda level: F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")), lambda i: pair(level, i))
    return F.aggregate(F.array_repeat(F.lit(0), depth), F.array(nodes), lambda levels, _: F.concat(levels, F.array(halved(F.element_at(levels, -1)))))


def climbed(nodes: DataFrame) -> list[DataFrame]:
    """Fold (g, place, total, hash, ...) up to one node for each group; one table of arrays for each step."""
    steps = []
    most = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        item = F.struct("place", "hash", *(c for c in nodes.columns if c not in ("g", "place", "hash", "total")))
        arrays = nodes.groupBy("g", F.shiftright("place", BITS).alias("run")).agg(F.max("total").alias("total"), F.sort_array(F.collect_list(item)).alias("items"))
        steps.append(settled(arrays.withColumn("levels", folded(F.col("items.hash"), F.col("total")))))
        if most <= 2**BITS:
            return steps
        most = -(-most // 2**BITS)
        nodes = steps[-1].select("g", F.col("run").alias("place"), F.expr(f"(total + {2**BITS - 1}) div {2**BITS}").alias("total"), F.element_at("levels", -1)[0].alias("hash"))


def tops(steps: list[DataFrame]) -> DataFrame:
    return steps[-1].select("g", F.element_at("levels", -1)[0].alias("top"))


def descended(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes that `climbed` started from, each with its proof; `above` (g, proof, ...) continues that of a group's top."""
    known = above.withColumn("run", F.lit(0).cast("long"))
    for arrays in reversed(steps):
        slot = F.col("item.place").bitwiseAND(2**BITS - 1).cast("int")

        def sibling(level: Column, depth: Column) -> Column:
            at = F.call_function("shiftright", slot, depth)
            return F.struct(F.when(at % 2 == 1, F.get(level, at - 1)).alias("left"), F.when(at % 2 == 0, F.get(level, at + 1)).alias("right"))

        own = F.transform(F.slice("levels", 1, F.size("levels") - 1), sibling)
        rest = [c for c in known.columns if c not in ("g", "run", "proof")]
        nodes = arrays.join(known, ["g", "run"]).select("g", "levels", "proof", *rest, F.explode("items").alias("item"))
        nodes = nodes.select("g", "item", F.concat(own, "proof").alias("proof"), *rest)
        known = nodes.select("g", F.col("item.place").alias("run"), "proof", *rest)
    return nodes


PROOF = "array<struct<left:string,right:string>>"


def with_proofs(rows: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """For each row: `doc` (a struct of all its columns), `subroot`, `root` and `proof`.

    `leaf_col` holds the row's digest (see `leaf_of`), `id_col` an integer.  Leaves ascend by id in each
    group; two neighbours become the digest of both, a last one without a neighbour its own digest, until one
    is left: the group's `subroot`.  The subroots, in order of their groups, make the `root` in the same way.
    `proof` lists a leaf's neighbour on each level, on its `left` or its `right`, or neither.

    A null group is a group and comes first; null ids come first in theirs; rows that repeat an id stand in
    order of their digests.  Groups are expected to be few, as languages are: their roots are ranked in one task.
    """
    nodes = rows.select(F.struct(rows[group_col].alias("v")).alias("g"), rows[id_col].cast("long").alias("id"), rows[leaf_col].alias("hash"), F.struct(*(rows[c] for c in rows.columns)).alias("doc"))
    steps = climbed(settled(ranked(settled(nodes)).drop("id")))
    groups = settled(tops(steps))
    place = F.row_number().over(Window.orderBy("g")) - 1
    upper = climbed(groups.select(F.lit(0).alias("g"), place.cast("long").alias("place"), F.lit(groups.count()).cast("long").alias("total"), F.col("top").alias("hash"), F.col("g").alias("of")))
    roots = tops(upper).select("g", F.array().cast(PROOF).alias("proof"), F.col("top").alias("root"))
    above = settled(descended(upper, roots).select(F.col("item.of").alias("g"), "proof", "root", F.col("item.hash").alias("subroot")))
    return descended(steps, above).select("item.doc", "subroot", "root", "proof")


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to; it differs from the manifest's if the row has changed."""
    none = F.lit("")
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(F.coalesce(level["left"], none), node, F.coalesce(level["right"], none)), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof end to end, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda level: F.coalesce(level["left"], level["right"], F.lit(""))), "")
