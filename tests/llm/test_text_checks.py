"""Benchmark overlaps, toxicity and personal data. All texts here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from linkrank.llm.personal_data import personal_data
from linkrank.llm.spaced_seeds import benchmark_overlaps, drop_contaminated
from linkrank.llm.toxicity import fit_chain

WORDS = [f"word{i}" for i in range(500)]


def test_passages_are_found_in_spite_of_changed_words(spark):
    rng = random.Random(4)
    items = [" ".join(rng.choices(WORDS, k=40)) for _ in range(5)]
    changed = items[1].split()
    changed[9], changed[25] = "other", "words"
    docs = [
        (0, " ".join(rng.choices(WORDS, k=300))),
        (1, f"{' '.join(rng.choices(WORDS, k=50))}. {items[0].upper()}! And more"),
        (2, " ".join(changed)),
        (3, items[2] + "\n" + items[3]),
        (4, None),
        (5, ""),
        (6, " ".join(items[4].split()[:8])),  # too little of it
        (None, items[0]),
    ]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([*enumerate(items), (9, items[0]), (10, None), (11, "short"), (None, "x y")], "item_id bigint, text string")
    result = benchmark_overlaps(docs, items)
    found = {(r["doc_id"], r["item_id"]): tuple(r)[2:] for r in result.collect()}
    assert found == {(1, 0): (50, 0, 40, 40), (2, 1): (0, 0, 40, 38), (3, 2): (0, 0, 40, 40), (3, 3): (40, 0, 40, 40)}
    assert {r["doc_id"] for r in drop_contaminated(docs, result).collect()} == {0, 4, 5, 6, None}
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), items).count() == 0


def test_short_items_are_found_word_for_word(spark):
    rng = random.Random(5)
    items = {n: " ".join(rng.sample(WORDS, n)) for n in (4, 5, 8, 11, 12)}
    filler = [" ".join(rng.choices(["filler", "text"], k=30)) for _ in range(2)]
    docs = [(n, f"{filler[0]} {text.title()}; {filler[1]}") for n, text in items.items()]
    docs += [(100 + n, f"{filler[0]} {' '.join([*text.split()[:-1], 'changed'])}") for n, text in items.items() if n < 12]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert {tuple(r) for r in found.collect()} == {(n, n, 30, 0, n, n) for n in (5, 8, 11, 12)}


def test_chain_learns_categories_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        poor = int(rng.random() < 0.4)
        toxic = int(poor and rng.random() < 0.5)
        words = rng.choices(WORDS, k=60) + ["spammy"] * poor + [rng.choice(["nastyword", "vileword"])] * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words), poor, toxic))
    rows += [(9000, None, 0, 0), (9001, "nastyword", None, 1), (None, "x", 0, 0)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, poor int, toxic int")
    chain = fit_chain(data.where("doc_id < 600 or doc_id > 899"))
    held_out = data.where("doc_id between 600 and 899").withColumn("p", chain.probabilities(F.col("text"))).collect()
    for category in ("poor", "toxic"):
        right = sum((r["p"][category] >= 0.5) == bool(r[category]) for r in held_out)
        assert right >= 0.97 * len(held_out)
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(chain.probabilities(F.col("text")).alias("p")).collect()
    assert empty[0] == empty[1]


def test_chain_without_labelled_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, poor int, toxic int")
    p = spark.createDataFrame([("x",)], "text string").select(fit_chain(none).probabilities(F.col("text")).alias("p")).first()["p"]
    assert (p["poor"], p["toxic"]) == (0.5, 0.5)


def passes_luhn(digits):
    doubled = [2 * int(c) if i % 2 else int(c) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end(), "email"))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end(), "phone"))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


PERSONAL = [
    None, "", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.4 " + "9" * 50 + ".1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "call +49 (0)30 123-456-78 now", "😀 x@y.zz 😀 4111111111111111",
    "9" * 20_000, "a" * 50_000, "1 " * 10_000, "+1 " * 3_000, "a@b." * 3_000, "-1.2.3.4@5.6.7.8", "a@b.c.@d.e", "x@y.z\nx@y.z",
]


def test_base_spans_equal_plain_matching(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PERSONAL)], "doc_id bigint, text string, n_email string")
    for r in personal_data(docs).collect():
        expected = plain_spans(PERSONAL[r["doc_id"]])
        assert r["spans"] == expected
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert r["n_email"] == expected.count("email")


@pytest.mark.parametrize("text, spans", [("my bank: GB82 WEST 1234 5698 7654 32.", "iban:9:36"), ("my bank: GB83 WEST 1234 5698 7654 32.", "")])
def test_account_numbers_need_their_checksum(spark, text, spans):
    row = personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert row["spans"] == spans
    assert [s["score"] for s in row["scored"]] == ([1.0] if spans else [])


ACCOUNTS = [
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
    ("DE89370400440532013000 12 May", ["DE89370400440532013000"]),
    ("GB82 WEST 1234 5698 7654 32 7 FR14 2004 1010 0505 0001 3M02 606 A", ["GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606"]),
    ("AT12 3456 DE89 3704 0044 0532 0130 00 EUR", ["DE89 3704 0044 0532 0130 00"]),  # the first one is none
    ("NO93 8601 1117 947 NOK", ["NO93 8601 1117 947"]),
    ("DE89 3704 0044 0532 0130 00X", []),
]


def test_account_numbers_end_where_their_country_says(spark):
    """The numbers are published examples, the lines around them made up."""
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(ACCOUNTS)], "doc_id bigint, text string")
    for r in personal_data(docs).collect():
        text, expected = ACCOUNTS[r["doc_id"]]
        assert [text[s["start"] : s["end"]] for s in r["scored"] if s["kind"] == "iban"] == expected
