import hashlib
from collections import defaultdict

from emberlens.llm.block_naming import exact_duplicates, without_copies
from tests.llm import samples as S


def test_groups_match_whole_text_comparison(spark):
    docs = S.documents(spark, S.ODD)
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[S.lower(r.text)].append(-1 if r.doc_id is None else r.doc_id)
    want = sorted((
        -1 if r.doc_id is None else r.doc_id, max(groups[S.lower(r.text)]), len(groups[S.lower(r.text)]),
        hashlib.sha256(S.lower(r.text).encode()).hexdigest(),
    ) for r in rows)
    out = exact_duplicates(docs).collect()
    none = lambda x: -1 if x is None else x
    assert sorted((none(r.doc_id), none(r.keep_id), r.group_size, r.text_sha256) for r in out) == want
    kept = [(r.text_sha256, r.doc_id) for r in out if r.kept]
    assert len(kept) == len(groups) == len({k for k, _ in kept})
    assert all(r.doc_id == r.keep_id for r in out if r.kept)


def test_one_row_of_each_text_stays(spark):
    docs = S.documents(spark, [*S.ODD, (7, "third row of id 7")])
    out = without_copies(docs)
    assert out.columns == docs.columns
    assert sorted(S.lower(r.text) for r in out.collect()) == sorted({S.lower(r.text) for r in docs.collect()})


def test_no_rows(spark):
    assert without_copies(S.empty(spark)).count() == 0
    assert exact_duplicates(S.empty(spark)).count() == 0
