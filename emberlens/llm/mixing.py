"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a given number of words.  Of all document rates that achieve this, those
closest to taking every document once are wanted.  The measure of closeness charges a document its words
plus those of an average document, so the solution has the form exp(lambda * size / (size + mean)), cut
off at the most copies allowed.  The multipliers solve the convex dual: Newton steps, each one
aggregation over the counts of documents by source and size, with a bracket that catches a step too far.
The rates are then rounded to whole copies such that each source's words stay on target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.llm.columns import WORD, text_or_empty
from emberlens.session import settled

MAX_COPIES = 3
TOLERANCE = 1e-7
#: Documents of one source and size are ranked in slices of about so many.
SLICE_ROWS = 1_000_000


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """One row per source: its number in code point order (null last), its words and its target.

    Sources take `weights` in turn.  All words are shared out by weight; a target stops at `max_copies`
    times its source's words, and what is over goes to the other sources by weight.
    """
    table = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.sum(F.when(F.col("size") > 0, F.col("n"))).alias("docs"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = table.withColumn("turn", turn).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn") % len(weights) + 1))
    # If the sources that fill up first have reached their cap, the rest share at this rate per weight.  It is highest for the right set.
    fill = Window.orderBy(F.col("words") / F.col("weight"), "turn")
    full = F.coalesce(F.sum(max_copies * F.col("words")).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rate = (F.sum("words").over(Window.partitionBy()) - full) / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("rate", rate).withColumn("rate", F.max("rate").over(Window.partitionBy()))
    return table.withColumn("target", F.least(max_copies * F.col("words").cast("double"), F.col("rate") * F.col("weight"))).drop("rate", "weight")


def tilt(size: Column, mean: Column) -> Column:
    return size / (size + mean)


def rate(multiplier: Column, size: Column, mean: Column, max_copies: int) -> Column:
    return F.exp(F.least(multiplier * tilt(size, mean), F.lit(math.log(max_copies))))


def multipliers(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """The multiplier of each source's word constraint, as `multiplier`, found by Newton steps on the dual."""
    mean, least = F.col("words") / F.col("docs"), F.col("least")
    ratio = F.col("target") / F.col("words")
    # With the smallest tilt in place of every document's, the sum would err to this side.
    bound = lambda goal: F.log(goal) / tilt(least, mean)
    all_copies = bound(F.lit(float(max_copies)))
    at_cap = ratio >= max_copies * (1 - TOLERANCE)
    state = settled(targets.where("words > 0").select(
        "turn", "target", mean.alias("mean"), F.when(at_cap, all_copies).otherwise(0.0).alias("multiplier"),
        F.when(at_cap, all_copies).when(ratio < 1, bound(ratio)).otherwise(0.0).alias("low"), F.when(ratio > 1, all_copies).otherwise(0.0).alias("high"),
    ))
    cells = settled(sizes.where("size > 0").join(targets.select(F.col("source").alias("s"), "turn"), F.col("source").eqNullSafe(F.col("s"))).select("turn", "size", "n"))
    m, low, high = F.col("multiplier"), F.col("low"), F.col("high")
    while True:
        x = tilt(F.col("size"), F.col("mean"))
        words = F.col("n") * F.col("size") * rate(m, F.col("size"), F.col("mean"), max_copies)
        free = m * x < math.log(max_copies)
        state = settled(
            cells.join(state, "turn").groupBy("turn", "target", "mean", "multiplier", "low", "high")
            .agg(F.sum(words).alias("taken"), F.sum(F.when(free, words * x).otherwise(0.0)).alias("slope"))
            .withColumn("low", F.when(F.col("taken") < F.col("target"), m).otherwise(low))
            .withColumn("high", F.when(F.col("taken") > F.col("target"), m).otherwise(high))
            .withColumn("off", F.when(high - low <= TOLERANCE * F.abs(high), 0.0).otherwise(F.abs(F.col("taken") / F.col("target") - 1)))
            # The logarithm of the sum is nearly straight, so a Newton step on it lands close.
            .withColumn("step", m - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.nullif(F.col("slope"), F.lit(0.0)))
            .withColumn("multiplier", F.when(F.col("off") <= TOLERANCE, m).when(F.col("step").between(low, high), F.col("step")).otherwise((low + high) / 2))
        )
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            return state.select("turn", "mean", "multiplier")
        state = state.drop("taken", "slope", "off", "step")


def whole_copies(cells: pd.DataFrame, max_copies: int = MAX_COPIES) -> pd.DataFrame:
    """Round the expected copies of one source's cells, largest documents first, handing on what is left over."""
    cells = cells.sort_values(["size", "slice"], ascending=[False, True])
    copies, owed = [], 0.0
    for size, n, expected in zip(cells["size"], cells["n"], cells["expected"]):
        owed += expected * size
        copies.append(int(min(max(round(owed / size), 0), max_copies * n)))
        owed -= copies[-1] * size
    return cells.assign(copies=copies)[["turn", "size", "slice", "n", "copies"]]


def with_copies(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per row of `docs`: struct `doc` with its columns, `size`, `source_size`, `target` and `copies`.

    `size` is the number of words; a null text has none.  A null source is a source of its own.  Documents
    without words are taken once, which costs nothing.  Which of several documents of one size are taken
    more often follows from a hash of id and text, so reruns agree; rows equal in both are treated alike.
    """
    text = text_or_empty(docs, text_col)
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[source_col].alias("source"), word_count(text).alias("size"), F.xxhash64(docs[id_col], text).alias("key"),
    )
    units = settled(rows.select("source", "size", "key"))
    sizes = settled(units.groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = settled(source_targets(sizes, weights, max_copies))
    found = multipliers(sizes, targets, max_copies)
    named = targets.select(F.col("source").alias("s"), "turn", F.col("words").alias("source_size"), "target")
    cells = settled(
        sizes.where("size > 0").join(named, F.col("source").eqNullSafe(F.col("s"))).join(found, "turn")
        .select("source", "turn", "size", F.ceil(F.col("n") / SLICE_ROWS).cast("int").alias("slices"), rate(F.col("multiplier"), F.col("size"), F.col("mean"), max_copies).alias("rate"))
    )
    cell = cells.select(F.col("source").alias("s"), "turn", F.col("size").alias("z"), "slices", "rate")
    in_cell = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    slice_ = F.pmod("key", F.col("slices")).cast("int").alias("slice")
    ranked = units.join(cell, in_cell).select("turn", "size", slice_, "key", "rate")
    # A source has no more cells than different sizes and slices, however many documents it has.
    rounded = ranked.groupBy("turn", "size", "slice").agg(F.count("*").alias("n"), F.sum("rate").alias("expected")).groupBy("turn").applyInPandas(
        lambda cells: whole_copies(cells, max_copies), "turn int, size long, slice int, n long, copies long",
    )
    rounded = settled(rounded.withColumn("each", F.floor(F.col("copies") / F.col("n"))).withColumn("more", F.col("copies") % F.col("n")))
    place = F.row_number().over(Window.partitionBy("turn", "size", "slice").orderBy("key"))
    last = ranked.withColumn("place", place).join(rounded.where("more > 0").select("turn", "size", "slice", "more"), ["turn", "size", "slice"]).where("place = more").select("turn", "size", "slice", F.col("key").alias("last"))
    cuts = settled(
        rounded.join(last, ["turn", "size", "slice"], "left").join(cells.select("source", "turn", "size", "slices"), ["turn", "size"])
        .select(F.col("source").alias("s"), F.col("size").alias("z"), "slices", "slice", "each", "last")
    )
    taken = (
        rows.join(F.broadcast(named.drop("turn")) if targets.count() <= 10_000 else named.drop("turn"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .join(cuts, in_cell & (F.pmod("key", F.col("slices")) == F.col("slice")), "left")
    )
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("each") + F.when(F.col("key") <= F.col("last"), 1).otherwise(0)).cast("int")
    return taken.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float], **settings) -> DataFrame:
    """The mix itself: the rows of `docs`, each as many times as it is taken."""
    taken = with_copies(docs, weights, **settings).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
