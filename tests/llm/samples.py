"""Small made-up documents for the tests, odd ones included."""

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, size int, kept string, row string"
BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, sources=None):
    """One row per text (or per (id, text)), with columns whose names the operators use inside."""
    rows = []
    for i, t in enumerate(texts):
        doc_id, t = t if isinstance(t, tuple) else (i, t)
        rows.append((doc_id, t, "en", sources[i] if sources else f"s{i % 3}", None, "x", i, "?", None))
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


PROSE = "The river rose in spring\nand the mill stood still.\nNobody minded; É and é differ."
LONG = "one two three four five six seven eight nine ten\n" * 900
ODD = [
    None, "", "", " ", "\n", "\n\n", PROSE, PROSE.upper(), PROSE, PROSE + " ", "É", "é", "a", "A", LONG, LONG.upper(), LONG + "x",
    LONG[:4096], LONG[:4097], LONG[:8192], "x" * 5000, " wide blank ", "tab\tand\x0bfeed", "nul\x00byte", "\U0001f600 \U0001f600",
    (None, PROSE), (None, "no id"), (7, "second row of id 7"), (6, PROSE), (6, PROSE),
]
