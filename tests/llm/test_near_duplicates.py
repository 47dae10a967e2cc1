"""SimHash groups and repeated lines against brute force."""

import random
import re

import xxhash

from linkrank.llm.line_dedup import near_lines, near_worded_lines, repeated_lines, within_edits
from linkrank.llm.simhash import close_fingerprints, keep_one_of_each, simhash_duplicates
from linkrank.operators.components import connected_components
from pyspark.sql import functions as F

WORDS = [f"w{i}é" for i in range(60)]


def bits_of(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "One", "one", "two words", "\x0btwo\twords ", "É x y", "é x y"]
    for _ in range(12):
        words = rng.choices(WORDS, k=400)
        for _ in range(5):
            texts.append(" ".join(words))
            words = words[:]
            words[rng.randrange(400)] = rng.choice(WORDS)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, bits string")
    expected = {i: bits_of(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in expected for b in expected if a < b and (expected[a] ^ expected[b]).bit_count() <= 2]
    root = groups(expected, links)
    result = simhash_duplicates(docs)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in result.collect()}
    assert found == {i: (f"{expected[i]:016x}", root[i]) for i in expected}
    kept = {r["doc_id"] for r in keep_one_of_each(docs, result).collect()}
    assert kept == set(root.values())


def test_every_close_pair_is_found(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base, base ^ 1 << rng.randrange(64), base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "bits bigint")
    found = {tuple(r) for r in close_fingerprints(table, 2, 6).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert set(found) == {*range(61), *range(100, 160)}
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 160)}) == 1
    assert found[0] != found[100]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        i = rng.randint(0, len(letters))
        letters[i : i + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
    return "".join(letters)


def test_edit_distance_equals_the_full_table(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 12))) for _ in range(800)]
    pairs = [(t, changed(rng, t, rng.randint(0, 5))) for t in texts]
    rows = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        for r in rows.withColumn("near", within_edits(F.col("a"), F.col("b"), edits)).collect():
            assert r["near"] == (distance(r["a"], r["b"]) <= edits), (r, edits)


def test_line_join_finds_every_near_pair(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abé", k=rng.randint(6, 12))) for _ in range(300)]
    texts = sorted({t for x in texts for t in (x, changed(rng, x, 2)) if len(t) > 5})
    found = {(r["a"], r["b"]) for r in near_lines(spark.createDataFrame(list(enumerate(texts)), "id bigint, line string")).collect()}
    assert found == {(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if distance(texts[i], texts[j]) <= 2}


def test_repeated_lines_of_documents(spark):
    long = "a line that is long enough to compare, number "
    rows = [
        (1, f"{long}17\n\n  short \nown line", "x"),
        (2, f"short\nshort\r\n{long}18", "x"),
        (3, None, "x"),
        (4, " \n", "x"),
        (5, f"{long}9!\nshorty\nshort", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id string")
    found = {r["doc_id"]: (r["n_lines"], r["repeats"]) for r in repeated_lines(docs).collect()}
    assert found == {1: (3, []), 2: (3, [0, 1, 2]), 3: (0, []), 4: (0, []), 5: (3, [0, 2])}
    assert repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_few_changed_words_are_linked(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    lines = []
    for n in [*range(8, 45), 70, 95, 120] * 2:
        line = rng.choices(words, k=n)
        lines.append(line)
        for edits in (n // 10, n // 10 + 1):
            other = list(line)
            for _ in range(edits):
                at = rng.randrange(len(other))
                other[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["other"]])
            lines.append(other)
    lines = [list(x) for x in sorted(set(map(tuple, lines)))]
    found = {(r["a"], r["b"]) for r in near_worded_lines(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "id bigint, line string")).collect()}
    near = {
        (i, j)
        for i, a in enumerate(lines)
        for j, b in enumerate(lines[i + 1 :], i + 1)
        if abs(len(a) - len(b)) <= min(len(a), len(b)) // 10 and distance(a, b) <= min(len(a), len(b)) // 10
    }
    assert len(near) > 60
    assert found == near


def test_a_replaced_word_and_a_short_line_with_a_typo_repeat(spark):
    long = " ".join(f"word{i}" for i in range(35))
    docs = spark.createDataFrame([(1, f"{long}\nPrivacy policy"), (2, f"{long.replace('word20', 'something')}\nPrivacy polcy")], "doc_id bigint, text string")
    assert {r["doc_id"]: r["repeats"] for r in repeated_lines(docs).collect()} == {1: [], 2: [0, 1]}
