import random

import numpy as np
import pytest

from emberlens.llm.induced_arrays import SuffixArray, joined


def texts(seed):
    rng = random.Random(seed)
    base = bytes(rng.choice(b"ab\x00z") for _ in range(300))
    cut = lambda: base[(a := rng.randrange(300)) : a + rng.randrange(120)]
    return [cut() + bytes([rng.choice(b"abc")]) * rng.randrange(30) + cut() for _ in range(rng.randrange(1, 12))]


@pytest.mark.parametrize("seed", range(40))
def test_suffixes_and_repeats(seed):
    parts, length = texts(seed), 1 + seed % 25
    data, starts = joined(parts)
    found = SuffixArray(data, 400)
    whole = data.tobytes()
    heads = [whole[i : i + 400] for i in found.order]
    assert sorted(found.order.tolist()) == list(range(len(data))) and heads == sorted(heads)
    seen = {}
    for k, t in enumerate(parts):
        for i in range(len(t) - length + 1):
            seen.setdefault(t[i : i + length], []).append(starts[k] + i)
    repeated = SuffixArray(data, length).repeated(length, max(map(len, parts)))
    assert {i for x in seen.values() if len(x) > 1 for i in x} == {i for x in seen.values() for i in x if repeated[i]}


def test_ends_come_first():
    assert np.array_equal(joined([b"a", b""])[0], [99, 1, 1, 0])
    assert SuffixArray(joined([b""])[0], 400).order.tolist() == [1, 0]
