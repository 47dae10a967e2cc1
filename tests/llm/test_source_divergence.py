"""Term counts and source reports against plain Python and DuckDB."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from linkrank.llm.source_divergence import DIVERGENCE_SQL, source_divergence, term_counts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_terms_of_every_length_are_counted(spark):
    rng = random.Random(4)
    words = ["a" * n for n in (1, 7, 8, 9, 15, 16, 17, 31, 32, 33, 70_000)] + ["Été", "ÄÖ", "naïve", "日本語の文", "Abc", "abc", "x"]
    texts = [None, "", "12 34", "\x00é\x7f", "joined", "joined"] + [rng.choice([" ", "-", "1"]).join(rng.choices(words, k=40)) for _ in range(30)]
    rows = [(t, rng.choice(["en", None]), rng.choice(["one", "two", None]), "clash") for t in texts]
    counts, holders = Counter(), defaultdict(set)
    for i, (text, lang, source, _) in enumerate(rows):
        for term in TERM.findall(lower(text or "")):
            counts[lang or "", source or "", term] += 1
            holders[lang or "", source or "", term].add(i)
    found = term_counts(spark.createDataFrame(rows, "text string, lang string, source string, term string").repartition(3))
    assert {(r["lang"], r["source"], r["term"]): (r["n"], r["docs"]) for r in found.collect()} == {k: (n, len(holders[k])) for k, n in counts.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_reports_equal_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/documents.parquet"
    found = [tuple(r) for r in source_divergence(spark.read.parquet(path)).collect()]
    with duckdb.connect() as db:
        db.execute(f"create view documents as select * from '{path}'")
        assert sorted(found) == sorted(db.sql(DIVERGENCE_SQL).fetchall())


def test_languages_without_kept_terms(spark):
    rows = [("one two", "en", "a"), ("three", "en", "b"), (None, "fr", "a")]
    found = source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"))
    assert sorted(tuple(r) for r in found.collect()) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
