"""The main text of web pages, found by how text is spread over their lines.

A page is read as lines, one for each block of text.  The lengths of neighbouring lines are summed in a
sliding window.  Where the sums surge, an article begins; where they dive, it ends; what stands between
is kept whole.  An article may have several such parts.  Parts that are never article text, such as menus and scripts, and text inside links add
nothing to the sums.  An article that the page marks needs no search: all its text is kept, links too.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf

from emberlens.llm.columns import text_or_empty

WINDOW = 3
#: The sum of a window, in characters, at which an article begins on a page that doesn't mark it.
SURGE = 80

# Elements that start a new line.
LINES = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose content is no article text, wherever they stand.
ASIDE = set("aside button dialog footer form head iframe menu nav noscript object select svg template".split())
# Elements whose content is not markup; it ends at the first closing tag.
RAW = set("script style textarea title xmp".split())
# A class, id or role that is, or ends in, one of these words marks such content; `has-sidebar` and `share-price` don't.
MARKS = re.compile(
    r"(?:^|\s)(?:(?!(?:has|is|no|with|without)[-_])[a-z0-9]+[-_])*?"
    r"(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|promoted|related|replies|search|share|"
    r"sharing|sidebar|skip|social|sponsored|sponsor|subscribe|toolbar|widget)"
    r"(?:[-_](?:area|bar|block|box|buttons?|container|content|form|inner|items?|links?|list|section|slot|thread|wrapper|[0-9]+))*(?=\s|$)", re.I,
)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# A tag ends where the next one opens, and nothing is tried twice, so that broken markup takes no longer than other text.
TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*+"|'[^']*+'|[^<>"'])*+)>""", re.S)


def tags(html: str) -> list[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of each tag; comments have no name, raw content is part of its tag."""
    out, at = [], 0
    while m := TAG.search(html, at):
        at, name = m.end(), (m[2] or "").lower()
        if name in RAW and not m[1]:
            close = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            name = ""
        out.append((m.start(), at, m[1] or "", name, m[3] or ""))
    return out


def unwanted(name: str, attributes: str, in_article: bool) -> bool:
    if name in ("html", "body", "article", "main"):
        return bool(name == "article" and any(MARKS.search("".join(x)) for x in ATTRIBUTES.findall(attributes)))
    if name in ASIDE or name == "header" and not in_article:
        return True
    return bool(attributes) and (any(MARKS.search("".join(x)) for x in ATTRIBUTES.findall(attributes)) or bool(HIDDEN.search(attributes)))


def lines_of(html: str) -> list[tuple[str, int, bool]]:
    """Text, number of characters outside links, and whether it stands in an article, for each line of the page."""
    found = tags(html)
    ends: dict[int, int] = {}  # of elements, by the index of their opening tag
    open_: dict[str, list[int]] = {}
    for k, (_, _, slash, name, _) in enumerate(found):
        if not slash:
            open_.setdefault(name, []).append(k)
        elif open_.get(name):
            ends[open_[name].pop()] = k
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain, at, skip_to, link, article_to = 0, 0, -1, False, -1

    def end_line() -> None:
        nonlocal plain
        text = " ".join("".join(parts).split())
        lines.append((text, min(plain, len(text)), k <= article_to))
        parts.clear()
        plain = 0

    for k, (start, end, slash, name, attributes) in enumerate([*found, (len(html), len(html), "", "html", "")]):
        if k > skip_to:
            text = unescape(html[at:start])
            parts.append(text)
            plain += 0 if link else len(text.strip())
            if name in LINES:
                end_line()
            elif name == "br":
                parts.append(" ")
            elif name == "a":
                link = not slash
            if not slash and k in ends:
                if unwanted(name, attributes, k <= article_to):
                    skip_to = ends[k]
                    end_line()
                elif name in ("article", "main"):
                    article_to = max(article_to, ends[k])
            elif not slash and name in ("article", "main"):
                article_to = len(found)  # the page was cut off inside its article
        at = end
    return lines


def main_text(html: str, window: int = WINDOW, surge: int = SURGE) -> str:
    """The article's blocks in page order, two line feeds between them; empty if the page has none."""
    lines = lines_of(html)
    if marked := [text for text, _, inside in lines if inside and text]:
        return "\n\n".join(marked)
    # Tags between two blocks leave lines without text, which say nothing about where an article ends.
    lines = [line for line in lines if line[0]]
    sizes = [plain for _, plain, _ in lines]
    sums = [sum(sizes[i : i + window]) for i in range(len(sizes))]
    start, spans = None, []
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= surge:
            start = i
        elif start is not None and total == 0:
            spans.append((start, i))
            start = None
    if not spans and any(sizes):
        spans = [(0, len(lines))]
    # The first window of a part may reach back over lines of links alone.
    spans = [(next(i for i in range(a, b) if sizes[i]), b) for a, b in spans]
    return "\n\n".join(text for a, b in spans for text, _, _ in lines[a:b])


@pandas_udf(T.StringType())
def main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extracted(pages: DataFrame, html_col: str = "html", out_col: str = "main_text") -> DataFrame:
    """`pages` with the main text of each whole page; a null or empty page has an empty one."""
    return pages.withColumn(out_col, main_texts(text_or_empty(pages, html_col)))
