import hashlib
import random
from collections import Counter, defaultdict

import pytest

from emberlens.llm.prefix_trie import sequences, trie

SCHEMA = "conv_id long, turn long, role string, text string, n long, part int, mark string"


def expected(turns):
    """Every opening and its members, listed outright."""
    convs = defaultdict(list)
    for r in turns:
        if r[0] is not None:
            convs[r[0]].append(((r[1] is not None, r[1] or 0), (r[2] or "", r[3] or "")))
    convs = {c: tuple(t for _, t in sorted(x, key=lambda t: t[0])) for c, x in convs.items()}
    members = defaultdict(list)
    for c, seq in convs.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    out = []
    for node, ids in members.items():
        under = [m for m in members if m[: len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in ids if convs[c] == node)))
        out.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(m) == len(node) + 1 for m in under),
            sum(not any(len(x) == len(m) + 1 and x[:-1] == m for x in members) for m in under),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in under if m), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return Counter(out)


def made_up(seed, count, kinds, longest):
    """Made-up chat turns: few different ones, so that openings are shared."""
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", None]), "é" * rng.randrange(kinds) or None) for c in range(count) for t in range(rng.randrange(1, longest))]


@pytest.mark.parametrize("partitions", ["1", "2", "7", "40"])
@pytest.mark.parametrize("turns", [
    made_up(1, 60, 2, 5), made_up(2, 80, 3, 9), made_up(3, 5, 1, 30),
    [(c, t, "user", "same") for c in (*range(40), 5000, 9000) for t in range(3)],
    [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (None, 1, "user", "lost"), (3, 5, "user", "\U0001f600" * 3000)],
], ids=["dense", "mixed", "long", "equal", "odd"])
def test_matches_listed_openings(spark, turns, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = trie(sequences(spark.createDataFrame([(*t, 0, 0, "x") for t in turns], SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(map(tuple, rows)) == expected(turns)


def test_no_conversations(spark):
    assert trie(sequences(spark.createDataFrame([], SCHEMA))).count() == 0
