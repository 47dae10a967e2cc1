"""Vector codes against the same rounds worked out over all distances."""

import math

import numpy as np
import pytest

from linkrank.llm.vector_codes import EntryMasks, encode_vectors


def brute_force(vectors, parts, entries, rounds):
    """``vectors`` in order of their ids."""
    v = np.floor(4096 * np.array(vectors, float)).astype(int).reshape(len(vectors), parts, -1)
    books = v[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((v[:, :, None] - books[None]) ** 2).sum(-1)
        chosen = distance.argmin(-1)
        if turn < rounds:
            for part, book in enumerate(books):
                for entry in range(len(book)):
                    mine = v[chosen[:, part] == entry, part]
                    if len(mine):
                        book[entry] = mine.sum(0) // len(mine)
    return chosen, distance.min(-1).sum(-1), books


@pytest.mark.parametrize("count", [1, 15, 100])
def test_masks_find_the_nearest_entry(count):
    rng = np.random.default_rng(count)
    entries = rng.integers(-5, 6, (count, 4)) * 100  # coarse, so that many distances are equal
    points = np.concatenate([rng.integers(-900, 900, (500, 4)), entries])
    distance = ((points[:, None] - entries[None]) ** 2).sum(-1)
    chosen, found = EntryMasks(entries).nearest(points)
    assert (chosen == distance.argmin(1)).all() and (found == distance.min(1)).all()


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[50:60] = vectors[40]  # repeated rows
    odd = [None, [None] + [0.5] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11]
    rows = [(i, v.tolist(), "a", 7) for i, v in enumerate(vectors)] + [(1000 + i, v, "b", 7) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, code string, v int").repartition(5)
    found = encode_vectors(table, parts=3, entries=9, rounds=4)
    chosen, error, books = brute_force(vectors, 3, 9, 4)
    assert (found.codebooks == books).all()
    expected = {i: (bytes(c.tolist()).hex(), int(e)) for i, (c, e) in enumerate(zip(chosen, error))}
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.codes.collect()} == expected
    restored = np.array([found.vector(expected[i][0]) for i in range(len(vectors))])
    assert np.allclose((((restored - vectors) * 4096) ** 2).sum(1), error, rtol=0.05, atol=2e4)


def test_few_and_unusable_vectors(spark):
    def table(*rows):
        return spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")

    assert encode_vectors(table(None), parts=2).codes.count() == 0
    few = encode_vectors(table([1.0, 2.0], [1.0, 2.0]), parts=2)
    assert [r["code"] for r in few.codes.collect()] == ["0000", "0000"]
    for wrong in (table([1.0, 2.0], [1.0]), table([1.0, 2.0, 3.0]), table([1e9, 0.0])):
        with pytest.raises(ValueError):
            encode_vectors(wrong, parts=2)
