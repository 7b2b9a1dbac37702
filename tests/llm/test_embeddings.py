"""Whitening and hard negatives against plain calculations, on vectors that are made up here."""

import numpy as np
import pytest

from reelmetrics.llm.eigen import Inertia, leading_eigenpairs
from reelmetrics.llm.hard_negatives import _reaching, mine_hard_negatives
from reelmetrics.llm.whitening import whitened_components

VECTORS = "vec_id long, x array<long>, label int, score string, deviation string, n int"


def vectors(spark, rows):
    """The last three columns only clash with names that operators use."""
    return spark.createDataFrame([(k, x, label, "s", "d", 5) for k, x, label in rows], VECTORS)


@pytest.mark.parametrize("values", [
    np.linspace(90, 60, 64), np.logspace(0, -9, 40), np.r_[np.full(5, 3.0), np.full(20, 1.0)], np.r_[4.0, 1.0, np.zeros(30)], np.array([2.0])])
def test_eigenpairs_have_no_residual_and_none_is_missed(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, directions = leading_eigenpairs(matrix, 12)
    expected = np.sort(values[values > 0])[::-1][:12]
    assert np.allclose(found, expected, rtol=0, atol=1e-12 * values.sum())
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12 * values.sum()
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)
    for place in (0.5, 2.0, 61.3):
        assert Inertia(matrix).above(place) == (values > place).sum()


@pytest.mark.parametrize("spread", [1e-2, 1e-3, 1e-5, 1e-8])
def test_eigenpairs_are_found_among_many_that_lie_close_together(spread):
    rng = np.random.default_rng(4)
    values = np.r_[1.7, 1.6, 1 + spread * rng.uniform(-1, 1, 62)]
    turn = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, directions = leading_eigenpairs(matrix, 32)
    assert np.allclose(found, np.sort(values)[::-1][:32], rtol=0, atol=1e-13)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12


def test_whitening_equals_a_plain_calculation(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.standard_normal((300, 6)) * [90, 70, 50, 30, 20, 0] + 1_000_000).astype(int)
    odd = [(900, None, 1), (901, [1, None, 3, 4, 5, 6], 1), (902, [1, 2], 1), (903, [], 1)]
    table = vectors(spark, [(k, row.tolist(), None) for k, row in enumerate(x)] + odd)
    found = whitened_components(table, "x").toPandas()
    assert len(found) == 300 * 5  # the sixth dimension never varies
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for part in found.groupby("component"):
        number, rows = part[0], part[1].sort_values("vec_id")
        plain = (x - x.mean(axis=0)) @ directions[:, -number] / np.sqrt(values[-number])
        assert min(np.abs(rows.whitened - plain).max(), np.abs(rows.whitened + plain).max()) < 1e-8
        assert np.allclose(rows.explained, values[-number] / values.sum())
        assert rows.deviation.tolist() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert found.identity_error.max() < 1e-9 and set(found.n) == {300}


def test_whitening_without_rows_or_variance_is_empty(spark):
    for rows in ([], [(1, None, 1)], [(1, [4, 5], 1)], [(k, [4, 5], 1) for k in range(3)]):
        assert whitened_components(vectors(spark, rows), "x").count() == 0


def brute_force(rows, anchors):
    usable = [(k, np.array(x), label) for k, x, label in rows if k is not None and label is not None and x and None not in x]
    out = []
    for a, x, label in (r for r in usable if r[0] in anchors):
        ranked = sorted(((int(-(x @ y)), k, other) for k, y, other in usable if k != a))
        for p in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -p[0] <= 100 * -r[0] <= 95 * -p[0]][:3]
            out += [(a, p[1], rank + 1, r[1], -p[0], -r[0]) for rank, r in enumerate(near)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.integers(-60, 60, (6, 20))
    rows = [(k, (centres[k % 6] * (k % 5 > 0) + rng.integers(-25, 25, 20)).tolist(), int(rng.integers(0, 3))) for k in range(400)]
    rows += [(k, rows[7][1], 1) for k in range(400, 440)]  # equal vectors: ties by id
    rows += [(440, [0] * 20, 1), (441, None, 1), (442, rows[1][1], None), (443, [None] * 20, 1), (None, rows[1][1], 1), (444, rows[2][1], 9)]
    anchors = {k for k in range(0, 450, 20)} | {7, 444}
    found = mine_hard_negatives(vectors(spark, rows).repartition(5), f"vec_id in ({','.join(map(str, anchors))})")
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, anchors)


def test_hard_negatives_of_nothing(spark):
    for rows in ([], [(1, [3, 4], 1)], [(1, [3, 4], 1), (2, [3, 4], 2)]):
        assert mine_hard_negatives(vectors(spark, rows), "true").count() == 0


def test_the_index_finds_all_pairs_over_their_thresholds():
    rng = np.random.default_rng(2)
    queries, rows = rng.integers(-40, 40, (30, 50)), rng.integers(-40, 40, (500, 50)) * rng.integers(0, 3, (500, 1))
    products = queries @ rows.T
    for share in (0.0, 0.2, 0.5, 0.9):
        thresholds = (share * (queries ** 2).sum(axis=1)).astype(int)
        q, r, found = _reaching(queries, thresholds, rows)
        assert set(zip(q.tolist(), r.tolist())) == set(zip(*(k.tolist() for k in np.nonzero(products >= thresholds[:, None]))))
        assert (found == products[q, r]).all()
