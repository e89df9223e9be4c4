"""Removal of lines that many documents share, decided on hashes alone.

Only hashes of the lines are shuffled: they are dealt out by ranges of (hash, document, position) and
sorted, so each key's occurrences stream by in reading order and a very common line spreads over many
ranges.  What comes back to a document is a sparse bitmap of the lines to drop, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.llm.columns import BLANKS, lower_ascii, text_or_empty
from emberlens.session import settled


def line_hashes(text: Column) -> Column:
    """The hash of each line's key, in order; null for a line without one.

    The key is the line without blanks at both ends and with A-Z lower-cased.  At 10^12 different lines,
    fewer than a hundred rare ones would share the 64-bit hash of a common line.
    """
    key = lambda line: F.btrim(line, F.lit(BLANKS))
    return F.transform(F.split(lower_ascii(text), "\n", -1), lambda line: F.when(key(line) != "", F.xxhash64(key(line))))


def drop_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Which lines of which document to drop: `id`, `mark` (a checksum of the text) and `drops`.

    A line goes when its key stands in at least `min_docs` documents; with `keep_first`, its first
    occurrence in the order of ids and positions stays.  `drops` maps n to the bits of lines 64n to
    64n + 63, without the words that are all zero.  Documents that lose no line have no row.  Rows that
    repeat both id and text have one row here.
    """
    text = text_or_empty(docs, text_col)
    hashed = settled(docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("mark"), line_hashes(text).alias("hashes")))
    seen = hashed.select("id", "mark", F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null")
    by_range = ["hash", "id", "mark"]
    tallies = seen.repartitionByRange(*by_range).sortWithinPartitions(*by_range).groupBy("hash").agg(
        F.count("*").alias("in_docs"), F.min(F.struct("id", "mark")).alias("first"),
    )
    common = settled(tallies.where(F.col("in_docs") >= min_docs))
    lines = hashed.select("id", "mark", F.posexplode("hashes").alias("at", "hash")).where("hash is not null").distinct()
    if keep_first:
        first_at = F.array_position("hashes", F.col("hash")) - 1
        lines = hashed.select("id", "mark", "hashes", F.posexplode("hashes").alias("at", "hash")).where("hash is not null").withColumn("first_at", first_at).drop("hashes").distinct()
        gone = lines.join(common, "hash").where(~(F.struct("id", "mark").eqNullSafe(F.col("first")) & (F.col("at") == F.col("first_at"))))
    else:
        gone = lines.join(common, "hash")
    words = gone.groupBy("id", "mark", F.expr("at div 64").cast("int").alias("word")).agg(F.expr("bit_or(shiftleft(1L, at % 64))").alias("bits"))
    return words.groupBy("id", "mark").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("drops"))


def without_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """One row per row of `docs`: its id, `n_lines` before dropping, `n_dropped` and the `kept` text.

    Texts are split at line feeds; a null or empty text is one empty line, and lines without a key
    always stay.
    """
    text = text_or_empty(docs, text_col)
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("mark"), text.alias("body"))
    drops = drop_bitmaps(docs, id_col, text_col, min_docs, keep_first).select(F.col("id").alias("d_id"), F.col("mark").alias("d_mark"), "drops")
    lines = F.split("body", "\n", -1)
    stays = lambda _, i: F.getbit(F.coalesce(F.element_at(F.col("drops"), F.floor(i / 64).cast("int")), F.lit(0).cast("long")), i % 64) == 0
    kept = F.when(F.col("drops").isNull(), F.col("body")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    bits = F.aggregate(F.map_values("drops"), F.lit(0), lambda n, word: n + F.bit_count(word))
    return rows.join(drops, F.col("id").eqNullSafe(F.col("d_id")) & (F.col("mark") == F.col("d_mark")), "left").select(
        F.col("id").alias(id_col), F.size(lines).cast("long").alias("n_lines"), F.coalesce(bits, F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"),
    )
