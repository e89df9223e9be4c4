"""Near duplicates: documents whose sets of word n-grams overlap enough, by Jaccard similarity.

Candidates come from an index of set parts.  N-grams are dealt into parts by hash, into so many that two
similar sets must have a part in common, whatever their other words.  Lists of the index name a
document and the first in the list, never all pairs.  Documents that lists connect form a family, and
only families are compared.  Unrelated documents that quote the same phrases can make a family large.  Its
n-grams are then dealt anew: similar sets have a part in common again, while others seldom meet twice.

A family is compared by set relations.  Sets stand in order of size, so those too large or too small are
skipped as a block.  A set that is highly similar to an earlier one is filed under it, and the distances
to the earlier one then answer for both: what is far from it is far from everything filed under it, and
what is linked to it needs no further comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.llm import arrays
from emberlens.llm.columns import only, text_or_empty
from emberlens.session import settled
from emberlens.operators.components import connected_components

#: Documents of a family that one task compares at most with as many others; larger families are dealt anew.
BLOCK_DOCS = 4000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its distinct runs of `words` words, as sorted hashes; a shorter text is one run."""
    out = []
    for _, part in arrays.parts(texts):
        data, offsets = arrays.raw(part)
        data = arrays.LOWER[data]
        starts, ends, before = arrays.word_spans(data, offsets)
        hashes = arrays.word_hashes(data, starts, ends)
        runs = arrays.windows(hashes, words)
        for a, b in zip(before[:-1], before[1:]):
            short = arrays.windows(hashes[a:b], b - a)[:1] if a < b < a + words else runs[a:a]
            out.append(np.unique(runs[a : b - words + 1]) if b - a >= words else short)
    return out


def parts_of(size: int, percent: int) -> tuple[int, int]:
    """Into how many parts sets of up to `size` are dealt, and how many of them similar sets may differ in."""
    differ = 2 * (100 - percent) * size // (100 + percent)
    return differ + (3 * differ + 19) // 20 + 1, differ


def signatures(own: np.ndarray, percent: int, deal: int = 0) -> np.ndarray:
    """The index keys of a set: a hash of each of its parts.  Similar sets share a key in every `deal`.

    Sizes are cut into intervals so that similar sets lie in the same or in neighbouring ones; a set is
    entered for its own interval and for the next.  Parts of few n-grams are common to unrelated sets, so
    they are left out as long as similar sets must share others.
    """
    if not len(own):
        return np.empty(0, np.int64)
    own = arrays.mixed(own + np.uint64(deal)) if deal else own
    low, level = 1, 0
    while (high := low * 100 // percent) < len(own):
        low, level = high + 1, level + 1
    found = []
    for step, top in ((level, high), (level + 1, (high + 1) * 100 // percent)):
        count, differ = parts_of(top, percent)
        part = (own % np.uint64(count)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sums = np.append(np.uint64(0), np.cumsum(arrays.mixed(own[order] + np.uint64(step))))
        sizes = np.bincount(part, minlength=count)
        ends = np.cumsum(sizes)
        keys = arrays.mixed((sums[ends] - sums[ends - sizes]) ^ arrays.mixed(np.arange(count, dtype=np.uint64) + np.uint64(step << 32)))
        least = next(n for n in (3, 2, 1, 0) if np.count_nonzero(sizes < n) < count - differ)
        found.append(keys[sizes >= least])
    return np.concatenate(found).view(np.int64)


def common(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly those sets which chains of similar ones connect."""
    links, first = [], {}
    for i, s in enumerate(sets):
        j = first.setdefault(s.tobytes(), i)
        if i != j:
            links.append((i, j))
    order = sorted(first.values(), key=lambda i: len(sets[i]))
    far = 2 * (1 - percent / 100) + 1e-9
    heads: list[int] = []
    filed: dict[int, list[tuple[float, int]]] = {}
    for x in order:
        own, home = sets[x], None
        for h in reversed(heads):
            if len(sets[h]) < (1 - far) * len(own):
                break  # all earlier ones are smaller still, and so is what is filed under them similar enough to x
            both = common(own, sets[h])
            either = len(own) + len(sets[h]) - both
            distance = 1 - both / either
            if 100 * both >= percent * either:
                links.append((x, h))
                home = home or (distance, h)
            elif distance <= far:
                for d, y in filed[h]:
                    if abs(distance - d) <= far / 2 + 1e-9:
                        both = common(own, sets[y])
                        if 100 * both >= percent * (len(own) + len(sets[y]) - both):
                            links.append((x, y))
                            break
        if home:
            filed[home[1]].append((home[0], x))
        else:
            heads.append(x)
            filed[x] = []
    return links


def families_of(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The `component` of each `node` of `rows` (node, text) that may be similar to another; similar ones share it."""

    def connected(members: DataFrame, deal: int) -> DataFrame:
        @F.arrow_udf("array<long>")
        def index_keys(texts: pa.Array) -> pa.Array:
            found = [signatures(s, percent, deal) for s in shingle_sets(texts, words)]
            return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))

        index = members.select("node", "family", F.explode(index_keys("text")).alias("key"))
        met = index.withColumn("first", F.min("node").over(Window.partitionBy("family", "key"))).where("node != first")
        return settled(connected_components(settled(met.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())))

    def by_size(families: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        large = settled(families.groupBy("component").count().where(F.col("count") > BLOCK_DOCS).select(F.col("component").alias("family")))
        inside = families.join(large, F.col("component") == F.col("family"), "left_semi")
        return families.join(large, F.col("component") == F.col("family"), "left_anti"), inside, inside.count()

    done, crowd, size = by_size(connected(rows.withColumn("family", F.lit(0).cast("long")), 0))
    deal, before = 1, None
    # Families of documents that are truly alike stay as large as they are.
    while size and (before is None or size < 0.9 * before):
        members = rows.join(crowd.select(F.col("node").alias("member"), F.col("component").alias("family")), F.col("node") == F.col("member"))
        before = size
        small, crowd, size = by_size(connected(members, deal))
        done, deal = done.unionByName(small), deal + 1
    return done.unionByName(crowd)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of `docs`: its id, a checksum `mark` of its text, `n_shingles` and `component_id`.

    Two documents link when their sets of runs of `words` words have at least `percent` % of their union in
    common; A-Z count as lower case.  `component_id` is the smallest id that links lead to, the row's own
    included.  A text without words has an empty set and links with nothing.
    """
    text = text_or_empty(docs, text_col)
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("mark"), text.alias("text")).withColumn("node", F.xxhash64("id", "mark"))

    @F.arrow_udf("long")
    def set_size(texts: pa.Array) -> pa.Array:
        return pa.array([len(s) for s in shingle_sets(texts, words)], pa.int64())

    families = families_of(rows.select("node", "text"), words, percent)
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    families = settled(families.join(blocks, "component").withColumnRenamed("node", "member"))
    mine = F.pmod("node", F.col("blocks")).cast("int")
    # Every two blocks of a family meet in one task.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))
    tasks = rows.join(families, F.col("node") == F.col("member")).select("node", "text", "component", F.explode(pairs).alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        links = np.array(linked(shingle_sets(table["text"].combine_chunks(), words), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    links = settled(tasks.select("component", "task.i", "task.j", "node", "text").groupBy("component", "i", "j").applyInArrow(compare, "a long, b long"))
    linked_to = connected_components(links).withColumnRenamed("node", "member")
    found = settled(rows.select("id", "mark", "node", set_size("text").alias("n_shingles")))
    found = found.join(linked_to, F.col("node") == F.col("member"), "left").withColumn("component", F.coalesce("component", "node"))
    smallest = settled(found.groupBy("component").agg(F.min("id").alias("component_id")))
    return found.join(smallest, "component").select("id", "mark", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near duplicates: of each component the document with the smallest id stays.

    Texts without words are near duplicates of nothing and stay; so do rows that repeat the id and text of one that stays.
    """
    stays = near_duplicates(docs, id_col, text_col, words, percent).where(F.col("id").eqNullSafe(F.col("component_id")))
    return only(docs, stays.select("id", "mark"), id_col, text_col)
