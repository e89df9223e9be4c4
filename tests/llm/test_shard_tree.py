import zlib
from collections import Counter

from emberlens.llm import shard_tree
from tests.llm import samples as S


def test_sizes_slots_and_growth(spark):
    docs = S.documents(spark, [*S.ODD, *(f"text {i}" for i in range(3000))])
    tree = shard_tree.uniform_tree(8)
    out = shard_tree.sharded(docs, tree, shard_tree.grown(tree, 8)).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in out) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    for shard in range(8):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots))) and 280 < len(slots) < 480
    moved = [r for r in out if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {8} and 230 < len(moved) < 450


def test_a_heavier_shard_only_moves_rows_into_its_subtree(spark):
    docs = spark.range(4000)
    tree = shard_tree.uniform_tree(8)
    heavier = {**tree, "region-0": {**tree["region-0"], "rack-0": {"shard-0": (0, 3.0), "shard-1": (1, 1.0)}}}
    rows = docs.select(shard_tree.shard_of(docs.id, tree).alias("a"), shard_tree.shard_of(docs.id, heavier).alias("b")).collect()
    # Rows that move end in region 0, which grew; those that were there before end in its rack 0.
    assert all(a == b or (b < 4 and (a >= 4 or b < 2)) for a, b in rows)
    assert 3 / 10 * 4000 * 0.85 < sum(b == 0 for _, b in rows) < 3 / 10 * 4000 * 1.15


def test_slots_do_not_depend_on_how_runs_are_cut(spark):
    rows = spark.range(1000).selectExpr("id", "id % 2 AS shard")
    out = shard_tree.with_slots(rows, "shard", ["id"], rows_per_run=30).collect()
    assert all(sorted(r.slot for r in out if r.shard == k) == list(range(500)) for k in (0, 1))


def test_no_rows(spark):
    assert shard_tree.sharded(S.empty(spark), shard_tree.uniform_tree(8)).count() == 0
