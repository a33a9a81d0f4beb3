"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np
import pytest

from paymart.llm import vectors


def expected(rows, similarity=vectors.SIMILARITY):
    size = max({len(v) for _, v in rows if v}, key=[len(v) for _, v in rows if v].count)
    usable = [i for i, (_, v) in enumerate(rows) if v and len(v) == size and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([rows[i][1] for i in usable], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= similarity
    np.fill_diagonal(linked, False)
    label = np.array([rows[i][0] for i in usable])
    for _ in usable:
        label = np.minimum(label, np.where(linked, label, 1 << 60).min(axis=1))
    found = {rows[i][0]: (int(n), int(c)) for i, n, c in zip(usable, linked.sum(axis=1), label)}
    return sorted((i, *found.get(i, (0, i)), found.get(i, (0, i))[1] == i) for i, _ in rows)


@pytest.mark.parametrize("together", [1000, 20])
def test_links_match_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(vectors, "COMPARED_TOGETHER", together)  # buckets of more vectors are cut into parts
    random = np.random.default_rng(3)
    base = random.normal(size=(300, 24))
    chain = [np.cos(0.25 * k) * base[0] / np.linalg.norm(base[0]) + np.sin(0.25 * k) * np.eye(24)[1] for k in range(6)]
    copies = base[5] + random.normal(size=(120, 24)) * 0.12
    values = [*base, *chain, *copies, *[base[7]] * 30, base[8] * 1e-3, -base[8], np.zeros(24)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [None, [], [1.0, 2.0], [None, *rows[0][1][1:]], [float("nan"), *rows[0][1][1:]], [float("inf"), *rows[0][1][1:]]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, node string").repartition(4)
    found = sorted(tuple(r) for r in vectors.near_duplicate_vectors(table).collect())
    want = expected(rows)
    missed = sum(w[1] - f[1] for f, w in zip(found, want, strict=True))
    assert all(f[1] <= w[1] for f, w in zip(found, want, strict=True)) and missed <= 0.02 * sum(w[1] for w in want)
    assert [f for f, w in zip(found, want, strict=True) if f[1] == w[1] == 0] == [w for w in want if w[1] == 0]
    assert {f[0] for f in found if f[2] == 7} == {7, *range(426, 456)}


def test_tables_without_usable_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(1, None), (2, [0.0, 0.0]), (None, None)], schema)
    assert sorted(map(tuple, vectors.near_duplicate_vectors(rows).collect()), key=str) == [(1, 0, 1, True), (2, 0, 2, True), (None, 0, None, True)]


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(3, [1.0, 0.0]), (3, [0.0, 1.0]), (5, [0.0, 2.0]), (None, [3.0, 0.1])], "vec_id long, embedding array<float>")
    found = sorted((tuple(r) for r in vectors.near_duplicate_vectors(rows).collect()), key=str)
    assert found == [(3, 1, 3, True), (3, 1, 3, True), (5, 1, 3, False), (None, 1, 3, False)]


def test_missed_pairs_stay_few_at_any_size():
    random = np.random.default_rng(4)
    one = random.normal(size=(3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = random.normal(size=one.shape)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    two = 0.95 * one + np.sqrt(1 - 0.95**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    codes = vectors.BinaryCodes(one)
    differing = codes(one) ^ codes(two)
    for size in (1_000, 1_000_000):
        masks = vectors.bit_subsets(size)
        assert ((differing[:, None] & masks) == 0).any(axis=1).mean() > 0.97
