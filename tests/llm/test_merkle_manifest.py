import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from emberlens.llm import merkle_manifest as M
from tests.llm import samples as S


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings from its level up."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    near = lambda level, i: level[i ^ 1] if i ^ 1 < len(level) else ""
    return levels[-1][0], [[near(level, i >> k) for k, level in enumerate(levels[:-1])] for i in range(len(leaves))]


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.lang, r.text)))
        groups[r.lang].append((r.doc_id is not None, r.doc_id or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([x[2] for x in sorted(groups[g])]) for g in order}
    root, above = tree([trees[g][0] for g in order])
    return Counter((x[2], trees[g][0], root, "".join(trees[g][1][i] + above[k])) for k, g in enumerate(order) for i, x in enumerate(sorted(groups[g])))


def proven(docs):
    return M.with_proofs(docs.select("doc_id", "lang", "kept", M.leaf_of(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf")))


@pytest.mark.parametrize("ids", [
    [*range(3)], [0, 1, 2, None, None, 5, 5, 5, 5], [-3, 2**62, -(2**63), 2**63 - 1, 64, 63, 65, 0], [*range(600)], [7 * i for i in range(257)] + [7] * 3, [9],
])
def test_matches_plain_trees(spark, ids):
    docs = S.documents(spark, [(i, f"text {k % 50}") for k, i in enumerate(ids)])
    docs = docs.withColumn("lang", F.when(F.col("size") % 5 == 0, F.lit(None)).when(F.col("size") % 5 == 1, "é").otherwise("en"))
    rows = proven(docs).select("doc.leaf", "subroot", "root", M.siblings(F.col("proof")), M.root_from(F.col("doc.leaf"), F.col("proof")).alias("again")).collect()
    assert Counter(tuple(r[:4]) for r in rows) == expected(docs.collect())
    assert all(r.again == r.root for r in rows)


def test_a_changed_row_is_found(spark):
    rows = proven(S.documents(spark, S.ODD)).withColumn("other", M.root_from(M.leaf_of(F.lit("changed")), F.col("proof")))
    assert rows.where("other = root").isEmpty() and rows.count() == len(S.ODD)


def test_no_rows(spark):
    assert proven(S.empty(spark)).count() == 0
