"""Removal of long passages that occur more than once, found with suffix arrays.

All places of a repeated string have to meet in one array, whatever documents they stand in.  So each
string of `length` bytes has an anchor: of its runs of about a sixth of that length, the one with the smallest
hash.  Equal strings have equal anchors, and unrelated texts seldom share a run so long.  Neighbouring strings with the same anchor make up a passage, passages are dealt
into shards by their anchors.  Equal passages count as one, however many there are, and all their strings
occur elsewhere.  So an array is needed only where a passage that occurs once shares its anchor with others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm import arrays
from emberlens.llm.columns import text_or_empty
from emberlens.llm.induced_arrays import SuffixArray, joined
from emberlens.session import fresh_dir

#: Bytes in one suffix array, on average.
SHARD_BYTES = 1_000_000
#: An anchor with more bytes of different passages than this isn't put into one array; its strings are compared by hash.
LARGE_BYTES = 3_000_000
PIECE_BYTES = 1_000_000
#: Enough for a place in two such pieces and the string after them.
PLACE_BITS = 21
#: A passage that makes up more than this share of all is hot, so there are fewer than a thousand.
HOT_SHARE = 0.001
_ODD = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(data: np.ndarray, length: int) -> tuple[int, np.ndarray]:
    """The length of an anchor, a fifth to a tenth of `length` but 8 at least, and a hash of every run of so many bytes."""
    hashes = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        hashes |= data[k : k + len(hashes)].astype(np.uint64) << np.uint64(8 * k)
    hashes, size = arrays.mixed(hashes * _ODD), 8
    while 10 * size <= length:
        hashes = arrays.mixed(hashes[:-size] * _ODD + hashes[size:])
        size *= 2
    return size, hashes


def anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The passages of some texts: hash of their anchor, start, and end of their last string."""
    gram, hashes = run_hashes(data, length)
    # The lowest bits tell equal hashes apart: the leftmost wins.
    bits = np.uint64(PLACE_BITS)
    ranks = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width = length - gram + 1
    blocks = np.append(ranks, np.full(-len(ranks) % width, np.uint64(2**64 - 1))).reshape(-1, width)
    ahead, behind = np.minimum.accumulate(blocks, axis=1).ravel(), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - length + 1
    anchor = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Strings that reach into the next text are none.
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(text[:count] == text[length - 1 :])
    anchor = anchor[whole]
    fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (text[whole[1:]] != text[whole[:-1]]))[: len(whole)]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(whole))[: len(first)] - 1
    return hashes[anchor[first]], whole[first], whole[last] + length


def passages(length: int):
    """Turn (row, body) into (anchor, content, row, start, size), `content` being a hash of the passage."""

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy(zero_copy_only=False)
            for begin, part in arrays.parts(batch["body"], PIECE_BYTES):
                data, offsets = arrays.raw(part)
                # A very long text is taken in pieces that overlap by all but one byte of a string.
                for at in range(0, max(1, len(data) - length + 1), 2 * PIECE_BYTES):
                    piece = data[at : at + 2 * PIECE_BYTES + length - 1]
                    if len(piece) < length:
                        continue
                    edges = np.clip(offsets - at, 0, len(piece))
                    anchor, start, end = anchored(piece, edges, length)
                    text = np.searchsorted(edges, start, "right") - 1
                    content = arrays.word_hashes(piece, start, end)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(rows[begin + text]),
                        pa.array(start + at - offsets[text]), pa.array((end - start).astype(np.int32)),
                    ], ["anchor", "content", "row", "start", "size"])

    return of_texts


def runs_of(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


SPANS = "anchor long, content long, spans array<struct<first:int,last:int>>"


def sorted_shard(length: int):
    """Find, in a shard's different passages, where strings begin that also begin elsewhere; for those that occur once."""

    def repeated(table: pa.Table) -> pa.Table:
        # Rows that repeat a document have brought its passages more than once.
        keys = np.stack([table["anchor"].to_numpy(), table["content"].to_numpy()], axis=1)
        table = table.take(np.unique(keys, axis=0, return_index=True)[1])
        bodies = table["body"].to_pylist()
        data, starts = joined(bodies)
        found = SuffixArray(data, length).repeated(length, 2 * length)
        once = np.flatnonzero(table["n"].to_numpy() == 1)
        spans = [runs_of(found[starts[i] : starts[i] + len(bodies[i]) - length + 1]) for i in once]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.table({"anchor": table["anchor"].take(once), "content": table["content"].take(once), "spans": pa.array(spans, kind)})

    return repeated


def strings(length: int):
    """Every string of a passage as a hash, for anchors with too many different passages for one array."""

    def of_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, n, body in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "n", "body"))):
                at = np.arange(len(body) - length + 1)
                hashes = arrays.word_hashes(np.frombuffer(body, np.uint8), at, at + length).view(np.int64)
                same = lambda x: pa.array(np.full(len(at), x, np.int64))
                yield pa.RecordBatch.from_arrays([same(anchor), same(content), same(n), pa.array(at.astype(np.int32)), pa.array(hashes)], ["anchor", "content", "n", "at", "hash"])

    return of_passages


def in_shards(texts: DataFrame, length: int, shards: int) -> DataFrame:
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    return texts.groupBy(shard).applyInArrow(sorted_shard(length), SPANS)


def by_hash(texts: DataFrame, length: int) -> DataFrame:
    found = texts.mapInArrow(strings(length), "anchor long, content long, n long, at int, hash long").dropDuplicates(["anchor", "content", "at"])
    repeated = found.groupBy("hash").agg(F.sum("n").alias("places")).where("places > 1")
    span = F.struct(F.col("at").alias("first"), F.col("at").alias("last"))
    return found.where("n = 1").join(repeated, "hash").groupBy("anchor", "content").agg(F.collect_list(span).alias("spans"))


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written once as Parquet, which takes far less room than a checkpoint of so many hashes."""
    path = fresh_dir(rows.sparkSession, "passages")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """For each `row` of (id, body, row) with any: `spans` of first and last starts, in bytes, of its repeated strings."""
    found = stored(rows.select("row", "body").mapInArrow(passages(length), "anchor long, content long, row long, start long, size int"))
    place = F.min(F.struct("row", "start")).alias("place")
    kinds = stored(found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.max("size").alias("size"), place))
    shared = kinds.groupBy("anchor").agg(F.sum("n").alias("places"), F.sum("size").alias("bytes"), F.min("n").alias("least")).where("places > 1")
    kinds = stored(kinds.join(shared, "anchor").select("anchor", "content", "n", "size", "place.*", "bytes", "least"))
    places, size = kinds.agg(F.sum("n"), F.sum(F.when(F.col("least") == 1, F.col("size")))).first()

    body = F.substring(F.col("body").cast("binary"), (F.col("start") + 1).cast("int"), F.col("size")).alias("body")
    # With the id, this join reads the same columns as the one that removes the spans, so both use one shuffle of the texts.
    texts = lambda which: kinds.where((F.col("least") == 1) & which).join(rows, "row").select("anchor", "content", "n", body, "id")
    spans = in_shards(texts(F.col("bytes") <= LARGE_BYTES), length, (size or 0) // SHARD_BYTES + 1)
    if not kinds.where((F.col("least") == 1) & (F.col("bytes") > LARGE_BYTES)).isEmpty():
        spans = spans.unionByName(by_hash(texts(F.col("bytes") > LARGE_BYTES), length))

    # The list of what occurs very often is short, so its many places needn't meet in one task.
    key, hot = ["anchor", "content"], F.col("n") > F.lit(max(1, int(HOT_SHARE * (places or 0))))
    often = F.broadcast(kinds.where(hot).select(*key))
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("size") - length).alias("last")))
    spans = spans.where(F.size("spans") > 0).unionByName(kinds.where((F.col("n") > 1) & ~hot).select(*key, whole.alias("spans")))
    met = found.join(often, key).withColumn("spans", whole)
    met = met.unionByName(found.join(often, key, "left_anti").join(spans, key))
    moved = F.transform("spans", lambda s: F.struct((F.col("start") + s["first"]).alias("first"), (F.col("start") + s["last"]).alias("last")))
    return met.groupBy("row").agg(F.flatten(F.collect_list(moved)).alias("spans"))


REMOVED = "struct<kept:binary,n_removed:long,n_spans:long>"


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row per row of `docs`: its id, the `kept` bytes, `n_bytes`, `n_removed` and `n_spans`.

    Every byte goes that is covered by a string of `length` bytes which also begins anywhere else, in the same
    text or another; all copies go, the first too.  Strings are judged on the texts as given, in UTF-8, and never
    cross from one text to the next.  `n_spans` counts the runs removed.  A null text is empty.
    """
    text = text_or_empty(docs, text_col)
    rows = docs.select(docs[id_col].alias("id"), text.alias("body")).withColumn("row", F.xxhash64("id", "body"))

    @F.arrow_udf(REMOVED)
    def removed(bodies: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for body, found in zip(bodies, spans):
            if not body.is_valid:
                out.append(None)
                continue
            body, kept, at, count = body.as_py(), [], 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in found.as_py()):
                if first > at or not count:
                    kept.append(body[at:first])
                    count += 1
                at = max(at, last + length)
            kept.append(body[at:])
            whole = b"".join(kept)
            out.append({"kept": whole, "n_removed": len(body) - len(whole), "n_spans": count})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    body = F.col("body").cast("binary")
    found = repeated_spans(rows, length)
    rows = rows.join(found, "row", "left").withColumn("less", removed(F.when(F.col("spans").isNotNull(), body), "spans"))
    return rows.select(
        F.col("id").alias(id_col), F.coalesce("less.kept", body).alias("kept"), F.octet_length("body").cast("long").alias("n_bytes"),
        F.coalesce("less.n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("less.n_spans", F.lit(0)).cast("long").alias("n_spans"),
    )
