"""Small made-up texts and credentials; none of them is real."""

import os
import itertools
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlens.llm import arrays, kneser_ney, line_blocks, merge_replay, mixing, secret_grammar, set_join, suffix_tree
from tests.llm import samples as S


def test_mix_reaches_its_targets_and_agrees_on_reruns(spark):
    texts = [t for t in S.ODD if isinstance(t, tuple) or len(t or "") < 1000] + ["word " * (1 + i % 40) for i in range(600)]
    docs = S.documents(spark, texts, [None if i % 7 == 0 else f"s{i % 4}" for i in range(len(texts))])
    once, again = (mixing.with_copies(docs, (5, 2, 1)).select("doc.source", "size", "source_size", "target", "copies").collect() for _ in range(2))
    assert Counter(once) == Counter(again) and len(once) == len(texts)
    for source in {r.source for r in once}:
        rows = [r for r in once if r.source == source]
        assert rows[0].source_size == sum(r["size"] for r in rows)
        assert abs(sum(r["size"] * r.copies for r in rows) / rows[0].target - 1) < 0.02
    assert all(0 <= r.copies <= 3 for r in once)
    assert mixing.mixed(docs, (5, 2, 1)).columns == docs.columns
    assert mixing.with_copies(S.empty(spark), (5, 2, 1)).count() == 0


def test_encoding_equals_the_tokenizer_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = merge_replay.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=merge_replay.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = merge_replay.encoded(S.documents(spark, [*S.ODD, "aaaaaaaaaaaa abababab <|endoftext|> I'll  \x85 ½"]), ranks)
    rows = docs.withColumn("back", merge_replay.decoder(docs, ranks)("token_ids")).collect()
    assert all(r.token_ids == library.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "") for r in rows)
    assert merge_replay.encoded(S.empty(spark), ranks).count() == 0


def test_secrets_by_pattern_and_by_format(spark):
    keys = ["AKIA" + "".join("ABCDEFGHJK0123456789"[(i * k + k) % 20] for k in range(1, 17)) for i in range(60)]
    texts = [*S.ODD, *(f"made up: {k} and password = 'not{i}real'" for i, k in enumerate(keys)), "late ZKIB" + keys[5][4:], "card 1234567812345678"]
    rows = secret_grammar.with_secrets(S.documents(spark, texts)).select("doc.size", "secrets").collect()
    by_row = {r["size"]: [(s.kind, texts[r["size"]][s.start : s.end]) for s in r.secrets] for r in rows}
    assert by_row[len(S.ODD)] == [("access", keys[0]), ("assign", "password = 'not0real")]
    assert by_row[len(texts) - 2] == [("format", "ZKIB" + keys[5][4:])] and by_row[len(texts) - 1] == []
    assert secret_grammar.with_secrets(S.empty(spark)).count() == 0


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use <div>cookies</div></div>"
        "<article><h1>Tea &amp; milk</h1><p>First\n  part<br>goes on.<script>var p = '</p>'</script><div class=ad>Buy</div><p>Short.</article>"
        "<section id='comments'><p>Nice article, thank you very much for writing all of this down.</p></section><footer>(c)</footer>"
    )
    assert line_blocks.main_text(page) == "Tea & milk\n\nFirst part goes on.\n\nShort."
    body = "A plain page without an article element still has its long paragraphs, and they are what counts here."
    assert line_blocks.main_text(f"<ul><li><a href=a>A</a><li><a href=b>B</a></ul><p>{body}</p><p>{body}</p>") == f"{body}\n\n{body}"
    assert line_blocks.main_text("") == ""


def test_links_in_a_marked_article_are_text():
    page = "<ul><li><a>Menu</a></ul><article><p>A</p><ul><li><a>B</a></li></ul><p>C</p><p><a>D</a></p></article><p>E</p>"
    assert line_blocks.main_text(page) == "A\n\nB\n\nC\n\nD"


def test_all_parts_of_an_unmarked_article_are_kept():
    parts = [f"Part {i} of a made-up article that no element marks, long enough to be told from a menu or a caption." for i in range(5)]
    links = "<ul>" + "".join(f"<li><a href={i}>Offer {i}</a></li>" for i in range(6)) + "</ul>"
    page = (
        f"{links}<div><div><p>{parts[0]}</p></div></div><div><div><p>{parts[1]}</p></div></div><p><img src=a></p><table><tr><td>Year</td></tr>"
        f"<tr><td>1901</td></tr></table><p>{parts[2]}</p><div class=ad><p>Buy</p></div><p>{parts[3]}</p>{links}<p>{parts[4]}</p>{links}"
    )
    assert line_blocks.main_text(page).split("\n\n") == [*parts[:2], "Year", "1901", *parts[2:]]


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x")], "page_id int, html string")
    assert [r.main_text for r in line_blocks.extracted(pages).orderBy("page_id").collect()] == ["", "", "x"]


def test_quality_keeps_prose_and_drops_junk(spark):
    words = "the river rose in spring and a mill stood still while nobody minded rain or wind".split()
    draw = random.Random(5)
    prose = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(80)]
    junk = " ".join(f"{w}#%{i}$$" for i, w in enumerate(words * 3))
    rows = {r.id: r for r in kneser_ney.judged(S.documents(spark, [*S.ODD, *prose, junk])).collect() if r.id is not None}
    assert not rows[len(S.ODD) + len(prose)].kept and rows[14].base_failed
    assert sum(rows[len(S.ODD) + i].kept == (not rows[len(S.ODD) + i].base_failed) for i in range(80)) >= 78
    assert kneser_ney.judged(S.empty(spark)).count() == 0


def test_quality_model_knows_whole_words(spark):
    draw = random.Random(6)
    usual = [" ".join(draw.choice(["xaby", "zabw"]) for _ in range(40)) for _ in range(60)]
    crossed = " ".join(draw.choice(["xabw", "zaby"]) for _ in range(40))  # each run of three letters is usual
    found = [r.log_p for r in kneser_ney.judged(S.documents(spark, [*usual, crossed])).orderBy("id").collect()]
    assert found[-1] < min(found[:-1]) - 0.5


def test_scoring_many_ngrams_takes_little_memory():
    model = arrays.Backoff()
    model.add(np.arange(200), np.full(200, -2.0), np.zeros(1, np.int64), np.zeros(1))
    keys = np.arange(2_000_000) % 250
    tracemalloc.start()
    try:
        scores = model.score(keys)
        assert tracemalloc.get_traced_memory()[1] < 2 * scores.nbytes
    finally:
        tracemalloc.stop()
    assert np.allclose(scores, np.where(keys < 200, -2.0, np.log10(1 / 256)))


def test_scores_of_held_out_text_beat_single_words(spark):
    texts = [*S.ODD, *(f"{a} {b} {a}{b}" for a in "ka lo mi nu".split() for b in ["rat" * k for k in range(1, 12)])]
    docs = S.documents(spark, texts).withColumn("held", F.col("size") % 4 == 1)
    rows = suffix_tree.scored(docs, "held").collect()
    assert Counter(r.n_tokens for r in rows) == Counter(len(S.WORD.findall(t[1] or "" if isinstance(t, tuple) else t or "")) + 1 for t in texts)
    assert sum(r.score - r.base_score for r in rows if r.held_out) > 0
    assert suffix_tree.scored(S.empty(spark).withColumn("held", F.lit(False)), "held").count() == 0


def test_probabilities_of_all_texts_add_up_to_one_at_most(spark):
    learned = ["a b ab", "ab a", "b", "", "a a b", "ba ab"] * 40
    short = [""] + ["".join(t) for n in range(1, 8) for t in itertools.product("ab ", repeat=n)]
    every = [t for t in short if t == " ".join(t.split())]
    docs = S.documents(spark, [*learned, *every]).withColumn("held", F.col("size") >= len(learned))
    total = sum(10**r.score for r in suffix_tree.scored(docs, "held").collect() if r.held_out)
    assert 0.5 < total <= 1 + 1e-9


def test_single_word_scores_match_a_plain_count(spark):
    texts = [*S.ODD, "a b a", "b c", "C d e"]
    docs = S.documents(spark, texts).withColumn("held", F.col("size") % 4 == 1)
    words = [(r.doc_id, r.held, [*S.WORD.findall(S.lower(r.text)), None]) for r in docs.collect()]
    seen = Counter(w for _, held, found in words if not held for w in found)
    share = sum(seen.values()) + 0.5 * (len(seen) + 1)
    want = sorted((str(i), len(found), sum(w in seen for w in found), round(sum(math.log10((seen[w] + 0.5) / share) for w in found), 4)) for i, _, found in words)
    rows = suffix_tree.scored(docs, "held").collect()
    assert sorted((str(r.id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want


def test_near_duplicates_match_all_pairs(spark):
    words = [f"w{i * i % 97}" for i in range(150)]
    near = [" ".join(words[:k] + ["new"] * (j % 3) + words[k + j :]) for k in range(10, 140, 9) for j in range(4)]
    texts = [*S.ODD, *near, "one two three", "One two THREE", "one two"]
    docs = S.documents(spark, texts)
    rows = docs.collect()
    sets = []
    for r in rows:
        w = S.WORD.findall(S.lower(r.text))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    # Rows that repeat id and text are one document to the operator.
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    assert Counter((r.id, r.n_shingles, r.component_id) for r in set_join.near_duplicates(docs).collect()) == want
    assert set_join.near_duplicates(S.empty(spark)).count() == 0


@pytest.mark.parametrize("words, percent, block", [(4, 85, 4000), (5, 80, 4000), (5, 80, 20)])
def test_short_near_duplicates_are_all_found(spark, monkeypatch, words, percent, block):
    """Every text of 5 to 35 words is linked to itself with a word added at the end, where that is similar enough."""
    monkeypatch.setattr(set_join, "BLOCK_DOCS", block)
    pairs = [(n, " ".join(f"w{n}x{k}x{i}" for i in range(n))) for n in range(5, 36) for k in range(12)]
    texts = [t for n, text in pairs for t in (text, text + " more")]
    found = {r.id: r.component_id for r in set_join.near_duplicates(S.documents(spark, texts), words=words, percent=percent).collect()}
    for i, (n, _) in enumerate(pairs):
        alike = 100 * (n - words + 1) >= percent * (n - words + 2)
        assert found[2 * i] == 2 * i and found[2 * i + 1] == 2 * i + (not alike), n
