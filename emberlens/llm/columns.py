"""Column expressions that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: A word is a run of anything but blanks.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other letter as it is.

    `lower` also changes letters outside A-Z, so it is used only where there are none.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_or_empty(docs: DataFrame, text_col: str) -> Column:
    return F.coalesce(docs[text_col].cast("string"), F.lit(""))


def only(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of `docs` whose id and text checksum are in `kept` (id, mark), whatever their columns are called."""
    mark = F.xxhash64(text_or_empty(docs, text_col))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[id_col].alias("id"), mark.alias("mark"))
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["mark"] == kept["mark"])
    return rows.join(kept, same, "left_semi").select("doc.*")
