"""Scores of text under a probabilistic suffix tree, next to those of single words.

The tree predicts each character from the longest context it holds.  A context is held if it is frequent
and if what follows it differs significantly from what follows the next shorter context.  Distributions
are smoothed by those of the shorter contexts, so every text has a probability.  A word's probability
is mixed from that of its characters in the tree and its own share of all words.  Words that training hasn't
seen have only the former, so the probabilities of all texts add up to 1 at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.llm import arrays
from emberlens.llm.columns import text_or_empty
from emberlens.session import settled

#: The longest context, in bytes.
DEPTH = 5
#: A context stands before at least this share of all characters, so no length has more than 2^18 contexts.
#: Every task holds the whole tree, which therefore needs a bound; the counts of words stay on the executors and have none.
LEAST_SHARE = 2.0**-18
#: How far the likelihood ratio must exceed its mean, in standard deviations.
DIVERGENCE = 3.0
#: How much of a word's probability comes from its characters in the tree; the rest is its own share of all words.
SPELLED = 0.8
LOG2_10 = math.log2(10)
#: Texts are scored in groups of about so many bytes.
GROUP_BYTES = 8_000_000


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for _, texts in arrays.parts(batch["text"]):
            data, edges = arrays.stream(texts, DEPTH, lower=True)
            inside = np.ones(len(data), bool)
            inside[edges[:, :-1]] = False
            found = [arrays.counted([*found, np.unique(arrays.grams(data, DEPTH + 1)[inside[DEPTH:]], return_counts=True)])]
    for keys, counts in found:
        for i in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + 100_000]), pa.array(counts[i : i + 100_000])], ["gram", "n"])


def suffix_tree(texts: DataFrame) -> tuple[arrays.Backoff, int]:
    """Learn the tree from the `text` column; also the number of words and ends in it."""
    counts = settled(texts.select("text").mapInArrow(gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    tree = arrays.Backoff()
    for size in range(1, DEPTH + 2):
        shorter = counts.groupBy(F.expr(f"gram & {(1 << 8 * size) - 1}L").alias("gram")).agg(F.sum("n").alias("n"))
        in_context = F.sum("n").over(Window.partitionBy(F.expr("gram >> 8")))
        rows = shorter.withColumn("total", in_context).where(F.col("total") >= LEAST_SHARE * total).toPandas().sort_values("gram")
        grams, n, seen = (rows[c].to_numpy(np.int64) for c in ("gram", "n", "total"))
        if size == 1:
            tokens = int(n[(grams == 32) | (grams == arrays.EDGE)].sum())
        parent = tree.score(grams)
        contexts, place, kinds = np.unique(grams >> 8, return_inverse=True, return_counts=True)
        ratio = 2 * np.bincount(place, n * (np.log(n / np.maximum(seen, 1)) - parent * math.log(10)), len(contexts))
        held = ratio > kinds + DIVERGENCE * np.sqrt(2 * kinds)
        # The shorter context's distribution weighs as many observations as different characters have followed.
        weight = np.log10(kinds / (np.bincount(place, n, len(contexts)) + kinds))
        logs = np.log10((n + kinds[place] * 10**parent) / (seen + kinds[place]))
        tree.add(grams[held[place]], logs[held[place]], contexts[held], weight[held])
    return tree, tokens


def group_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a group's texts in order, an end after each text as hash 0, and how many each text has."""
    hashes, counts = [], []
    for _, texts in arrays.parts(table["text"].combine_chunks()):
        data, offsets = arrays.raw(texts)
        data = arrays.LOWER[data]
        starts, ends, before = arrays.word_spans(data, offsets)
        hashes.append(np.insert(arrays.word_hashes(data, starts, ends).view(np.int64), before[1:], 0))
        counts.append(np.diff(before) + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def scored(docs: DataFrame, held_out_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of `docs` by models learned from those where `held_out_col` is false.

    Returns id, held_out, `n_tokens` (the words and one end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (log10 probability under single words, with half a count added) and
    `score` (log10 probability under the suffix tree).  A-Z count as lower case; a null text is empty.
    """
    text = text_or_empty(docs, text_col)
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[held_out_col], F.lit(False)).alias("held_out"), text.alias("text"))
    tree, tokens = suffix_tree(rows.where("NOT held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil((size + 1) / GROUP_BYTES)
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(groups)).cast("int"))

    def distinct_words(table: pa.Table) -> pa.Table:
        words, counts = group_words(table)
        trained = np.repeat(~table["held_out"].to_numpy(), counts)
        word, place = np.unique(words, return_inverse=True)
        n = np.bincount(place, trained, len(word)).astype(np.int64)
        return pa.table({"group": np.full(len(word), table["group"][0].as_py(), np.int32), "word": word, "n": n})

    def scores(table: pa.Table, known: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({f.name: [] for f in result}, schema=result)
        words, counts = group_words(table)
        order = np.argsort(known["word"].to_numpy())
        n = known["c"].to_numpy()[order][np.searchsorted(known["word"].to_numpy()[order], words)]
        last = np.cumsum(counts)
        per_text = lambda x: np.add.reduceat(x, last - counts)
        own = []
        for _, texts in arrays.parts(table["text"].combine_chunks()):
            data, edges = arrays.stream(texts, DEPTH, lower=True)
            sums = np.append(np.zeros(DEPTH + 1), np.cumsum(tree.score(arrays.grams(data, DEPTH + 1))))
            closes = data == 32
            closes[edges[:, -1]] = True
            ends = np.flatnonzero(closes) + 1
            starts = np.append(0, ends[:-1])
            starts[np.searchsorted(ends, edges[:, -2] + 1, "right")] = edges[:, -2] + 1
            own.append(sums[ends] - sums[starts])
        # In logarithms, as the characters of a very long word have a probability below any float.
        spelled = np.concatenate(own) + math.log10(SPELLED if tokens else 1)
        whole = np.log10((1 - SPELLED) * n / max(tokens, 1), out=np.full(len(n), -np.inf), where=n > 0)
        score = np.logaddexp2(spelled * LOG2_10, whole * LOG2_10) / LOG2_10
        first = np.arange(len(table)) == 0  # what the whole group adds to the totals stands on one row
        return pa.Table.from_arrays([
            table["id"], table["held_out"], pa.array(counts), pa.array(per_text((n > 0).astype(np.int64))), pa.array(per_text(np.log10(n + 0.5))),
            pa.array(per_text(score)), pa.array(np.where(first, known["new"].to_numpy().sum(), 0)), pa.array(np.where(first, known["n"].to_numpy().sum(), 0)),
        ], schema=result)

    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[dict(rows.dtypes)["id"]]
    result = pa.schema([("id", id_type), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("log_counts", pa.float64()), ("score", pa.float64()), ("new", pa.int64()), ("trained", pa.int64())])
    same = Window.partitionBy("word")
    words = dealt.groupBy("group").applyInArrow(distinct_words, "group int, word long, n long")
    # Each word has one row for each group at most.  It is new to the vocabulary in the first group that trains on it.
    known = words.withColumn("c", F.sum("n").over(same)).withColumn("new", ((F.col("n") > 0) & (F.col("group") == F.min(F.when(F.col("n") > 0, F.col("group"))).over(same))).cast("long"))
    found = settled(dealt.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(
        scores, f"id {dict(rows.dtypes)['id']}, held_out boolean, n_tokens long, n_known long, log_counts double, score double, new long, trained long",
    ))
    kinds, trained = found.agg(F.sum("new"), F.sum("trained")).first()
    share = math.log10((trained or 0) + 0.5 * ((kinds or 0) + 1))
    return found.select("id", "held_out", "n_tokens", "n_known", F.lit(trained or 0).cast("long").alias("train_tokens"), (F.col("log_counts") - F.col("n_tokens") * share).alias("base_score"), "score")
