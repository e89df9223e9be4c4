import random
from collections import Counter

import pytest

from emberlens.llm import repeated_text
from tests.llm import samples as S


def expected(rows, length):
    bodies = [(r.text or "").encode() for r in rows]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for r, b in zip(rows, bodies):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((r.doc_id, kept, len(b), len(b) - len(kept), len([x for x in bytes(gone).split(b"\0") if x])))
    return Counter(out)


def copies(seed, count=60):
    """Made-up texts that share passages: cuts of one text, some with a letter changed."""
    rng = random.Random(seed)
    base = "".join(rng.choice("abcdé \n") for _ in range(3000))
    out = []
    for _ in range(count):
        a = rng.randrange(2500)
        t = base[a : a + rng.randrange(900)]
        if t and rng.random() < 0.5:
            i = rng.randrange(len(t))
            t = t[:i] + "X" + t[i + 1 :]
        out.append("".join(rng.choice("uvw") for _ in range(rng.randrange(300))) + t)
    return out


@pytest.mark.parametrize("texts,length", [(S.ODD, 400), (S.ODD, 40), (copies(1), 400), (copies(2), 50), (["ab" * 1500, "b" + "ab" * 300], 400)], ids=range(5))
def test_matches_every_string(spark, texts, length):
    docs = S.documents(spark, texts)
    rows = [(r[0], bytes(r[1]), *r[2:]) for r in repeated_text.without_repeats(docs, length=length).collect()]
    assert Counter(rows) == expected(docs.collect(), length)


def test_large_anchors_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "LARGE_BYTES", 2000)
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 500)
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 3000)
    docs = S.documents(spark, copies(3))
    rows = [(r[0], bytes(r[1]), *r[2:]) for r in repeated_text.without_repeats(docs, length=100).collect()]
    assert Counter(rows) == expected(docs.collect(), 100)


def test_no_rows(spark):
    assert repeated_text.without_repeats(S.empty(spark)).count() == 0
