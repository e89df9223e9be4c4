"""Exact duplicates by naming blocks of text with integers.

Each text is cut into blocks of fixed size.  The distinct blocks of the corpus are sorted and
numbered, so a block's number stands for its content.  Then neighbouring numbers are paired and the
distinct pairs numbered in turn, until each document is left with one number.  Documents of equally
many blocks have the same number exactly when their texts are the same: no step relies on a hash
being free of collisions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.columns import lower_ascii, text_or_empty
from emberlens.session import settled

BLOCK_BYTES = 4096


def number(keys: DataFrame) -> DataFrame:
    """Give each distinct row of `keys` an integer name, in sorted order within each partition."""
    return keys.distinct().sortWithinPartitions(*keys.columns).withColumn("name", F.monotonically_increasing_id())


def named_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each row's `block` by the integer that stands for its content.

    The contents are shuffled once, to number them.  The rows then find their number by a
    fingerprint, which is first shown to differ between all distinct blocks; if two blocks shared
    one, another seed would be taken.
    """
    for seed in count():
        mark = F.struct(F.xxhash64(F.lit(seed), "block").alias("h"), F.crc32("block").alias("c"), F.length("block").alias("n"))
        names = settled(number(blocks.select("block")).select(mark.alias("mark"), "name"))
        if names.groupBy("mark").count().where("count > 1").isEmpty():
            return blocks.withColumn("mark", mark).drop("block").join(names, "mark").drop("mark")


def text_identities(docs: DataFrame, text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of `docs`: its columns without the text, as struct `doc`, and its identity.

    `n_blocks` and `name` together are equal for two rows exactly when their texts are equal after
    lower-casing A-Z.  `text_sha256` is the digest of that text.  A null text counts as empty.
    """
    body = lower_ascii(text_or_empty(docs, text_col))
    rest = [docs[c] for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*rest, F.lit(0).alias("_")).alias("doc"), F.monotonically_increasing_id().alias("row"),
        F.sha2(body, 256).alias("text_sha256"), body.cast("binary").alias("body"),
    ).withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.length("body") / block_bytes)).cast("int"))
    cut = F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)),
    )
    first = F.col("at") == 0
    blocks = rows.select("row", "n_blocks", "doc", "text_sha256", F.posexplode(cut).alias("at", "block"))
    level = settled(named_blocks(blocks.select(
        "row", "n_blocks", "at", "block", F.when(first, F.col("doc")).alias("doc"), F.when(first, F.col("text_sha256")).alias("text_sha256"),
    )))
    done = level.where("n_blocks = 1")
    level = level.where("n_blocks > 1")
    width = level.agg(F.max("n_blocks")).first()[0] or 1
    while width > 1:
        width = (width + 1) // 2
        odd = F.col("at") % 2 == 1
        pairs = settled(level.groupBy("row", "n_blocks", F.floor(F.col("at") / 2).alias("half")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right"),
            F.max("doc").alias("doc"), F.max("text_sha256").alias("text_sha256"),
        ).withColumnRenamed("half", "at"))
        names = settled(number(pairs.select("left", "right")))
        level = settled(pairs.join(names, ["left", "right"]).drop("left", "right"))
    # A text that is down to one name early is paired with nothing from then on, which keeps its name its own.
    return done.unionByName(level).drop("at")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark, among documents of equal text, the one that stays: the one with the largest id.

    Texts are equal when identical after lower-casing A-Z only; a null text counts as empty.  Returns
    one row per row of `docs`: `doc` (a struct of its other columns), the id, `keep_id`, `group_size`,
    `kept` and `text_sha256`.  A null id is smaller than any other.  Among rows that repeat the largest
    id, exactly one is kept.
    """
    rows = text_identities(docs, text_col).withColumn("id", F.col("doc")[id_col])
    groups = settled(rows.groupBy("n_blocks", "name").agg(F.max(F.struct("id", "row")).alias("stays"), F.count("*").alias("group_size")))
    return rows.join(groups, ["n_blocks", "name"]).select(
        "doc", F.col("id").alias(id_col), F.col("stays.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps; of rows that repeat both id and text, one."""
    text = text_or_empty(docs, text_col)
    key = F.struct(docs[id_col].alias("id"), F.xxhash64(text).alias("mark"))
    kept = exact_duplicates(docs.select(docs[id_col].alias(id_col), text.alias(text_col), key.alias("key")), id_col, text_col)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), key.alias("key")).dropDuplicates(["key"])
    return rows.join(kept.where("kept").select("doc.key"), "key", "left_semi").select("doc.*")
