import time

import pytest

from emberlens.llm.line_blocks import extracted, main_text
from tests.llm import samples as S

STORY = "The river rose in spring and the mill stood still for a week. " * 3


@pytest.mark.parametrize("page,text", [
    (f'<div class="site has-sidebar"><p>{STORY}</p></div>', STORY.strip()),
    (f'<article><p>{STORY}</p><p class="share-price">Up by 3</p><div class="share-links">Send this</div></article>', f"{STORY.strip()}\n\nUp by 3"),
    (f'<nav>Home</nav><p>{STORY}</p><div class="site-footer">Imprint</div><div id="comments">First!</div>', STORY.strip()),
    (f"<p>{STORY}&eacute;&#33;</p><!-- {STORY}", f"{STORY}é!"), ("", ""), ("   ", ""), ("<div", "<div"),
])
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<div", "<div ", '<a "', "<!", "<p class='x' ", "<div>", "<title>", "</p>", "&amp"])
def test_broken_markup_is_read_once(part):
    start = time.time()
    main_text(part * 100_000)
    assert time.time() - start < 20


def test_no_rows_and_null_pages(spark):
    assert extracted(S.empty(spark), "text").count() == 0
    assert extracted(S.documents(spark, [None]), "text").first().main_text == ""
