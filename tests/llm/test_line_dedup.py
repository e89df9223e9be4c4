from collections import Counter, defaultdict

import pytest

from emberlens.llm.line_dedup import without_common_lines
from tests.llm import samples as S

SHARED = ["Subscribe now", "  subscribe NOW\t", "other line", "É line", "é line"]
TEXTS = [*S.ODD, *("\n".join([f"own {i}", SHARED[i % 2], "", SHARED[2 + i % 3], "Subscribe now"]) for i in range(12)), "own\n" * 300 + "subscribe now\nend"]


def expected(rows, least, keep_first):
    where = defaultdict(set)
    split = [[(line, S.lower(line).strip(S.BLANKS)) for line in (r.text or "").split("\n")] for r in rows]
    for i, lines in enumerate(split):
        for _, key in lines:
            where[key].add(i)
    order = sorted(range(len(rows)), key=lambda i: (rows[i].doc_id is not None, rows[i].doc_id or 0))
    seen, out = set(), {}
    for i in order:
        kept = []
        for line, key in split[i]:
            if not key or len(where[key]) < least or (keep_first and key not in seen):
                kept.append(line)
            seen.add(key)
        out[i] = (rows[i].doc_id, len(split[i]), len(split[i]) - len(kept), "\n".join(kept))
    return Counter(out.values())


@pytest.mark.parametrize("least", [1, 5, 10])
def test_common_lines_go_everywhere(spark, least):
    docs = S.documents(spark, TEXTS)
    assert Counter(map(tuple, without_common_lines(docs, min_docs=least).collect())) == expected(docs.collect(), least, False)


def test_first_occurrence_can_stay(spark):
    docs = S.documents(spark, [(i, t) for i, t in enumerate(TEXTS[-13:])])
    assert Counter(map(tuple, without_common_lines(docs, min_docs=2, keep_first=True).collect())) == expected(docs.collect(), 2, True)


def test_no_rows(spark):
    assert without_common_lines(S.empty(spark)).count() == 0
