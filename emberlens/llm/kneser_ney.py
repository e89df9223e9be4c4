"""Quality rules: repetition and length, and a perplexity band for each language.

The characters of documents are counted as n-grams, by language and in two halves.  From the counts
follow modified Kneser-Ney models, kept in sorted hash arrays.  Each document is scored by its language's
model of the other half, which has seen neither it nor its copies: junk can't make itself look usual.  A
document whose perplexity lies far above that of its language's documents is junk or foreign; one far below
is boilerplate.

This is done twice.  Long n-grams would soon make a frequent kind of junk as likely as prose.  So a model of
short ones first learns from all documents, and the long ones are then counted in those that it finds usual.
All documents are judged by the long model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.llm import arrays
from emberlens.llm.columns import only, text_or_empty
from emberlens.session import settled

#: Length of the n-grams in bytes: of the model that judges, and of the one that finds what it learns from.
ORDER, FIRST_ORDER = 5, 3
#: A document stays within so many times its language's usual deviation of the median log-perplexity.
#: Labelled junk full of symbols lies 24 or more above; code among prose and nearly all clean text under 16.
BELOW, ABOVE = 12.0, 18.0
#: The long model learns from documents within this band of the short one, on both sides.
FIRST_BAND = 12.0
#: The usual deviation counts as this at least, in log10 per word.
LEAST_SPREAD = 0.02
WINDOW = 8
#: Texts are counted and scored in parts of about so many bytes; a task's arrays take about 60 bytes for each.
PART_BYTES = 500_000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = T.StructType([T.StructField(x, T.LongType()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [T.StructField("log_p", T.DoubleType())])
#: The model's number, a hash of the language's name and the half, stands above the n-gram in a key.
LANGUAGES = 2**21


def gram_counts(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        tags = batch["seen_by"].to_numpy(zero_copy_only=False)
        for start, texts in arrays.parts(batch["text"], PART_BYTES):
            data, edges = arrays.stream(texts, order - 1, lower=False)
            tag = np.repeat(tags[start : start + len(texts)], np.diff(np.append(edges[:, 0], len(data))))
            inside = np.ones(len(data), bool)
            inside[edges[:, :-1]] = False
            keys = (arrays.grams(data, order) | tag[order - 1 :] << 8 * order)[inside[order - 1 :]]
            found.append(np.unique(keys, return_counts=True))
            if sum(len(keys) for keys, _ in found[1:]) > len(found[0][0]):
                found = [arrays.counted(found)]
    keys, counts = arrays.counted(found)
    for i in range(0, len(keys), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + 100_000]), pa.array(counts[i : i + 100_000])], ["gram", "n"])


def kneser_ney(counts: DataFrame, order: int) -> arrays.Backoff:
    """The model of `counts` (gram, n), with the discounts of each length taken from its counts of counts.

    It keeps every n-gram.  These are short pieces of words, so they grow far more slowly than the corpus.
    """
    above = "gram div (1L << {})".format(8 * order)
    model, tables = arrays.Backoff(), {order: counts}
    for size in range(order - 1, 0, -1):
        # A shorter n-gram counts the different characters that stand before it.
        shorter = F.expr(f"(gram & {(1 << 8 * size) - 1}L) | (({above}) << {8 * order})")
        tables[size] = settled(tables[size + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")))
    for size in range(1, order + 1):
        table = tables[size]
        seen = {r.n: r["count"] for r in table.where("n <= 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (max(1, seen.get(k, 0)) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discount = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 0.95, 1.9, 2.9])
        contexts = table.groupBy(F.expr("gram >> 8").alias("context")).agg(F.sum("n").alias("total"))
        found = table.withColumn("context", F.expr("gram >> 8")).join(contexts, "context").select("gram", "n", "total").toArrow()
        in_order = np.argsort(found["gram"].to_numpy())
        keys, n, total = (found[c].to_numpy()[in_order] for c in ("gram", "n", "total"))
        del found, in_order
        # Contexts of a language are told apart by the tag, which the shift has moved along.
        own = (n - discount[np.minimum(n, 3)]) / np.maximum(total, 1)
        context, place = np.unique(keys >> 8, return_inverse=True)
        weight = np.maximum(1 - np.bincount(place, own, len(context)), 1e-9)
        tags = keys >> 8 * order << 8 * order
        lower = 10 ** model.score(keys & ((1 << 8 * order) - 1), tags)
        model.add(keys, np.log10(own + weight[place] * lower).astype(np.float32), context, np.log10(weight).astype(np.float32))
    return model


def repeated_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each text, its words in runs of `WINDOW` words that stand in it twice or more."""
    runs = arrays.windows(arrays.word_hashes(data, starts, ends), WINDOW)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    whole = np.flatnonzero(text[: len(runs)] == text[WINDOW - 1 :]) if len(runs) else np.empty(0, np.int64)
    keys = arrays.mixed(runs[whole] + text[whole].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = whole[order[np.append(same, False) | np.append(False, same)]] if len(whole) else whole
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    covered = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
    return covered[before[1:]] - covered[before[:-1]]


def repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def log_chances(texts: pa.Array, tags: np.ndarray, model: arrays.Backoff, words: np.ndarray) -> np.ndarray:
    """The log10 probability of each text for each of its `words`."""
    order = len(model.levels)
    stream, edges = arrays.stream(texts, order - 1, lower=False)
    tag = np.repeat(tags, np.diff(np.append(edges[:, 0], len(stream))))
    scores = np.append(np.zeros(order), np.cumsum(model.score(arrays.grams(stream, order), tag[order - 1 :] << 8 * order)))
    first, last = edges[:, -2] + 1, edges[:, -1] + 1
    return (scores[last] - scores[first]) / np.maximum(words, 1)


def measures(texts: pa.Array, tags: np.ndarray, model: arrays.Backoff) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words, and the log10 probability for each word."""
    data, offsets = arrays.raw(texts)
    starts, ends, before = arrays.word_spans(data, offsets)
    sums = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    return [
        np.diff(before), sums(~arrays.BLANK[data] & (data & 0xC0 != 0x80)), sums(SYMBOLS[data]), np.array([repeated_lines(t.as_py()) for t in texts]),
        repeated_words(data, offsets, starts, ends, before), log_chances(texts, tags, model, np.diff(before)),
    ]


def usual(batches: Iterator[pa.RecordBatch], model: Broadcast, band: float) -> Iterator[pa.RecordBatch]:
    """The rows (text, judged_by, middle, spread) with words whose log-probability lies within `band` times `spread` of `middle`."""
    for batch in batches:
        tags, middle, spread = (batch[c].to_numpy(zero_copy_only=False) for c in ("judged_by", "middle", "spread"))
        for start, texts in arrays.parts(batch["text"], PART_BYTES):
            here = slice(start, start + len(texts))
            words = np.diff(arrays.word_spans(*arrays.raw(texts))[2])
            off = (log_chances(texts, tags[here], model.value, words) - middle[here]) / spread[here]
            yield batch.slice(start, len(texts)).filter(pa.array((words > 0) & (np.abs(off) <= band)))


def learned(rows: DataFrame, order: int, chosen: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> Broadcast:
    """The model of the texts in `rows` (text, seen_by), or of those that `chosen` leaves of them.

    The choice is made where the n-grams are counted, so a task needs one Python worker, not two.  Workers
    hold the model once; as a part of a function it would be in their memory twice.
    """
    counts = rows.mapInArrow(lambda batches: gram_counts(chosen(batches), order), "gram long, n long")
    return rows.sparkSession.sparkContext.broadcast(kneser_ney(settled(counts.groupBy("gram").agg(F.sum("n").alias("n"))), order))


def with_band(rows: DataFrame, known: DataFrame) -> DataFrame:
    """`rows` with the `middle` and `spread` of `log_p` over their language's `known` rows; null for a language without any."""
    low, middle, high = (F.col("q")[i] for i in range(3))
    bands = known.groupBy("language").agg(F.percentile_approx("log_p", [0.25, 0.5, 0.75], 10_000).alias("q")).select(
        F.col("language").alias("l"), middle.alias("middle"), F.greatest((high - low) / 1.35, F.lit(LEAST_SPREAD)).alias("spread"),
    )
    return rows.join(F.broadcast(settled(bands)), F.col("language") == F.col("l"), "left").drop("l")


def learned_from_usual(rows: DataFrame) -> Broadcast:
    """The long model of those `rows` (text, language, seen_by, judged_by) that a short one of all rows finds usual for their language."""
    short = learned(rows.select("text", "seen_by"), FIRST_ORDER)

    @F.arrow_udf(T.DoubleType())
    def chance(texts: pa.Array, models: pa.Array) -> pa.Array:
        tags, found = models.to_numpy(zero_copy_only=False), []
        for start, part in arrays.parts(texts, PART_BYTES):
            words = np.diff(arrays.word_spans(*arrays.raw(part))[2])
            found.append(pa.array(log_chances(part, tags[start : start + len(part)], short.value, words), mask=words == 0))
        return pa.concat_arrays(found)

    # Otherwise Spark would score each text again to test the result for nulls first.
    known = rows.select("language", chance.asNondeterministic()("text", "judged_by").alias("log_p"))
    banded = with_band(rows, known).select("text", "seen_by", "judged_by", "middle", "spread")
    long = learned(banded, ORDER, lambda batches: usual(batches, short, FIRST_BAND))
    short.destroy()
    return long


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", below: float = BELOW, above: float = ABOVE) -> DataFrame:
    """One row per row of `docs`: its id, a checksum `mark` of its text, its measures, `base_failed` and `kept`.

    A document fails the base rules with fewer than 20 words, or with over 30 % of its words in runs that
    it repeats; of the others those are kept whose log-probability for each word lies in their language's band.
    A null text has no words; a null language is one of its own.
    """
    text = text_or_empty(docs, text_col)
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"), F.pmod(F.xxhash64(docs[lang_col]), F.lit(LANGUAGES)).alias("language"))
    half = F.pmod("mark", F.lit(2))
    rows = rows.withColumns({"seen_by": 2 * F.col("language") + half, "judged_by": 2 * F.col("language") + 1 - half})
    model = learned_from_usual(rows)

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array, models: pa.Array) -> pa.Array:
        tags = models.to_numpy(zero_copy_only=False).astype(np.int64)
        found = [measures(part, tags[start : start + len(part)], model.value) for start, part in arrays.parts(texts, PART_BYTES)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], MEASURES.names)

    rows = settled(rows.select("id", "mark", "language", measured("text", "judged_by").alias("m")).select("id", "mark", "language", "m.*"))
    model.destroy()  # the stored rows don't need it
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    # A high log-probability is a low perplexity.
    off = (F.col("log_p") - F.col("middle")) / F.col("spread")
    return with_band(rows, rows.where("NOT base_failed")).withColumn("kept", ~F.col("base_failed") & off.between(-above, below))


def good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of `docs` that `judged` keeps; a null text has no words and goes, rows that repeat an id and text stay together."""
    return only(docs, judged(docs, id_col, text_col, **settings).where("kept").select("id", "mark"), id_col, text_col)
