"""Edit fingerprints: equal texts, edited texts and near copies against brute force."""

import random

import numpy as np

from linkrank.llm.edit_fingerprints import STRETCH, digits, fingerprints, likeness, near_copies, with_fingerprints
from pyspark.sql import functions as F

LETTERS = "etaoin shrdlu cmfwyp vbgkqjxz éß"


def text(rng, n):
    return "".join(rng.choices(LETTERS, k=n))


def edited(rng, old, edits):
    new = list(old)
    for _ in range(edits):
        at = rng.randrange(len(new))
        new[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
    return "".join(new)


def distance(a, b):
    place, letters = np.arange(len(b) + 1), np.array(list(b))
    row = place
    for i, x in enumerate(a, 1):
        new = np.minimum(row[1:] + 1, row[:-1] + (letters != x))
        row = np.minimum.accumulate(np.concatenate([[i], new]) - place) + place
    return int(row[-1])


def test_a_fingerprint_depends_on_the_text_alone():
    rng = random.Random(1)
    texts = [None, "", "a", "ab", text(rng, STRETCH - 1), text(rng, STRETCH), text(rng, STRETCH + 1), text(rng, 3 * STRETCH + 5), "z" * 50_000]
    together = fingerprints(texts + texts[::-1])
    assert (together == together[::-1]).all()
    assert (np.concatenate([fingerprints([t]) for t in texts]) == together[: len(texts)]).all()
    assert not together[:2].any() and len({bytes(row) for row in together[: len(texts)]}) == len(texts) - 1


def test_likeness_falls_with_edits(spark):
    rng = random.Random(2)
    rows = []
    for size in (400, 3_000, 30_000):
        for _ in range(20):
            old = text(rng, size)
            rows.append((size, old, edited(rng, old, 3), old[: size // 2] + text(rng, size // 2), text(rng, size)))
    table = spark.createDataFrame(rows, "size int, old string, few string, half string, other string")
    names = {f"f_{c}": c for c in ("old", "few", "half", "other")}
    marked = with_fingerprints(table, names)
    means = marked.groupBy("size").agg(*[F.avg(likeness("f_old", f"f_{c}")).alias(c) for c in ("old", "few", "half", "other")])
    for row in means.collect():
        assert row["old"] == 1 and row["few"] > 0.8 and 0.4 < row["half"] < 0.65 and row["other"] < 0.15
    assert all(len(r[0]) == 128 for r in marked.select(digits("f_old")).collect())


def test_near_copies_against_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "", "short"]
    for _ in range(12):
        old = text(rng, rng.choice([300, 900]))
        texts += [old, old, edited(rng, old, 2), edited(rng, old, 4), edited(rng, old, 60)]
    plain = [t or "" for t in texts]
    limit = {(a, b): min(6, 0.03 * max(len(s), len(t))) for a, s in enumerate(plain) for b, t in enumerate(plain) if a < b}
    near = {(a, b) for (a, b), most in limit.items() if abs(len(plain[a]) - len(plain[b])) <= most and distance(plain[a], plain[b]) <= most}
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    others = [{plain[j] for pair in near if i in pair for j in pair} - {plain[i]} for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, digest string")
    found = {r["doc_id"]: (r["group_id"], r["links"]) for r in near_copies(docs, max_edits=6).collect()}
    assert all(links <= len(others[i]) and group >= root[i] for i, (group, links) in found.items())  # nothing but true links
    assert sum(links for _, links in found.values()) >= 0.9 * sum(map(len, others))
    assert sum(group == root[i] for i, (group, _) in found.items()) >= 0.9 * len(texts)
    assert found[0] == found[1] == (0, 0)
    assert near_copies(docs.limit(0)).count() == 0
