"""Vector codes against plain k-means that compares every vector with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from visitflow.llm.codes import GROUP, Assignment, assign, compress_vectors, squared_distances, with_group_error

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    """Whole numbers of Python throughout, every distance computed."""
    points = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    width = len(next(iter(points.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in points.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        code = {i: [min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)] for i, v in cut.items()}
        if step < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    own = [cut[i][p] for i in cut if code[i][p] == e]
                    if own:
                        books[p][e] = [sum(xs) // len(own) for xs in zip(*own)]
    return {i: (code[i], sum(distance(cut[i][p], books[p][code[i][p]]) for p in range(parts))) for i in cut}, np.array(books)


def check(spark, rows: list[tuple], **options: int) -> None:
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    length = len(rows[0][1])
    usable = {r[0]: r[1] for r in rows if r[1] is not None and len(r[1]) == length and all(x is not None and math.isfinite(x) for x in r[1])}
    want, want_books = plain_codes(usable, **options)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == want
    assert books.tolist() == want_books.tolist()
    of_label = {r[0]: r[2] for r in rows}
    for r in with_group_error(found).collect():
        assert r.label_error == sum(e for i, (_, e) in want.items() if of_label[i] == of_label[r.vec_id])


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.3).tolist(), [None, 1, 2][i % 3], "x") for i in range(600)]
    # Copies, ties on a coarse grid, and rows without a usable vector.
    rows += [(600 + i, rows[5][1], 1, None) for i in range(40)]
    rows += [(700 + i, (rng.integers(-1, 2, 8) / 1024).tolist(), None, "x") for i in range(60)]
    rows += [(900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [float("inf")] + [0.0] * 7, 1, "x"), (904, [1.0], 1, "x"), (905, [], 1, "x")]
    check(spark, rows, parts=2, entries=40, rounds=4)


def test_few_and_very_large_vectors(spark):
    check(spark, [(i, [float(i), -4e3 * i, 0.5, 1.6e4], 1, "x") for i in range(5)], parts=4, entries=256, rounds=2)
    assert compress_vectors(spark.createDataFrame([(1, [1e30, 0.0], 1, "x"), (2, [-1e30, 0.0], 1, "x")], SCHEMA), parts=2)[0].count() == 2


def test_no_vectors_and_unequal_parts(spark):
    for rows in ([], [(1, None, 1, "x")], [(1, [], 1, "x")]):
        found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert with_group_error(found).count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 6, 1, "x")], SCHEMA), parts=4)


def test_bounds_save_comparisons_and_change_nothing():
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(64, 1, 8)) * 1000).astype(int)[rng.integers(0, 64, 4000)] + rng.integers(-40, 40, (4000, 1, 8))
    history = points[:64].transpose(1, 0, 2)[None]
    found = Assignment.unknown(4000, 1, 64)
    compared = []
    for _ in range(6):
        found = assign(points, found, history)
        exact = squared_distances(points[:, 0], history[-1, 0])
        assert (found.code[:, 0] == exact.argmin(axis=1)).all() and (found.error[:, 0] == exact.min(axis=1)).all()
        compared.append(found.compared)
        moved = [points[found.code[:, 0] == e, 0].sum(axis=0) // max(1, (found.code[:, 0] == e).sum()) for e in range(64)]
        history = np.concatenate([history, np.array(moved)[None, None]])
    assert compared[0] == 4000 * 64 and GROUP < 64
    assert compared[-1] < compared[0] / 2
