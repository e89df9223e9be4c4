"""Filters that return the documents themselves, with any columns they have."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from emberlens.llm import kneser_ney, set_join
from tests.llm import samples as S


def prose(seed, words=120):
    """Made-up prose of common and rare words."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "and", "of", "in", "was"]) if rng.random() < 0.4 else "".join(rng.choice("aeioumnrstldh") for _ in range(rng.randrange(3, 9)))
    return " ".join(word() for _ in range(words))


def clashing(docs):
    """With columns whose names operators might use inside."""
    return docs.withColumns({c: F.lit("x") for c in ("_id", "_mark", "mark", "id", "node", "component", "doc")})


def test_clean_code_and_tables_stay(spark):
    code = "def total(rows):\n" + "\n".join(f"    {prose(i, 2).replace(' ', '_')} = rows[{i}] + {i * 7}  # {prose(i + 900, 5)}" for i in range(30))
    table = "\n".join(f"{prose(i, 4)} | {i * 13} | {prose(i + 500, 3)}" for i in range(40))
    docs = clashing(S.documents(spark, [*map(prose, range(200)), code, table, None, "too short"]))
    kept = kneser_ney.good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == set(range(202))


def test_labelled_junk_goes(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{data}/documents.parquet").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    symbols = docs.where("quality = 0 AND text LIKE '%$$$ %'").count()
    kept = kneser_ney.good(docs)
    assert symbols and kept.where("quality = 0 AND text LIKE '%$$$ %'").isEmpty()
    assert kept.where("quality = 1").count() > 0.95 * docs.where("quality = 1").count()


def test_one_of_each_group_stays(spark):
    text = prose(1)
    docs = clashing(S.documents(spark, [text, text + " more", prose(2), None, "", (9, prose(2)), (None, prose(3)), text]))
    kept = set_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.select("doc_id").collect()) == Counter([0, 2, 3, 4, None])
