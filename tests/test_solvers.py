"""Triangular systems, singular vectors and factors against NumPy on small made-up matrices."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.operators.patterns import dominant_patterns
from tessera.operators.similar_rows import similar_rows
from tessera.operators.triangular import solve_lower

SYSTEMS = "left_id long, right_id long, n long"
ENTRIES = "operand_id long, i long, j long, v double"
VECTORS = "operand_id long, i long, v double"


def _entries(operand_id, a):
    return [(operand_id, int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]


@pytest.mark.parametrize("block_rows", [5, 64])
def test_triangular_systems(spark, block_rows):
    rng = np.random.default_rng(3)
    full = np.tril(rng.normal(size=(23, 23))) + 5 * np.eye(23)
    sparse = np.where(rng.random((23, 23)) < 0.1, full, 0) + np.eye(23)
    chain = np.eye(23) + 0.5 * np.eye(23, k=-1)
    above = full + np.triu(np.ones((23, 23)), 1)  # entries above the diagonal are not read
    matrices = {1: full, 2: sparse, 3: chain, 4: above, 5: np.array([[2.0]])}
    singular = full.copy()
    singular[7, 7] = singular[9, 9] = 0
    b = {10: rng.normal(size=23), 11: np.eye(23)[4], 12: np.zeros(23)}
    systems = [(m, r, len(a)) for m, a in matrices.items() for r in b] + [(6, 10, 23), (6, 11, 23), (7, 10, 2)]
    entries = [e for m, a in (matrices | {6: singular}).items() for e in _entries(m, a)]
    vectors = [(r, i, float(v)) for r, x in b.items() for i, v in enumerate(x) if v]
    got = solve_lower(
        spark.createDataFrame(systems, SYSTEMS), spark.createDataFrame(entries, ENTRIES), spark.createDataFrame(vectors, VECTORS), block_rows
    ).collect()
    x = {(r.left_id, r.right_id, r.i): r.x for r in got}
    assert len(x) == len(got) == 4 * 3 * 23 + 3 + 3
    assert x[6, 10, 7] is None and x[6, 11, 7] is None and x[7, 10, 0] is None
    for m, a in matrices.items():
        for r, right in b.items():
            want = np.linalg.solve(np.tril(a), right[: len(a)])
            np.testing.assert_allclose([x[m, r, i] for i in range(len(a))], want, rtol=1e-9, atol=1e-9)


def test_no_triangular_systems(spark):
    empty = solve_lower(spark.createDataFrame([], SYSTEMS), spark.createDataFrame([], ENTRIES), spark.createDataFrame([], VECTORS))
    assert empty.collect() == []


@pytest.mark.parametrize("key_work, whole_rows", [(20, 0), (10**7, 0), (20, 60), (10**7, 4000)])
def test_similar_rows(spark, key_work, whole_rows):
    rng = np.random.default_rng(4)
    sparse = np.where(rng.random((120, 30)) < 0.1, rng.normal(size=(120, 30)), 0)
    near = sparse[:40] * np.exp(0.4 * rng.normal(size=(40, 30)))
    scaled = 3 * sparse[:20]
    common = np.c_[np.ones(25), np.where(rng.random((25, 29)) < 0.05, 0.5, 0)]
    common[::5] *= -1  # opposite directions are not alike
    matrices = {1: np.r_[sparse, near, scaled], 2: np.r_[common, common], 3: 1e-200 * common, 4: np.ones((1, 3))}
    rows = [e for m, a in matrices.items() for e in _entries(m, a)]
    rows += [(5, -3, 7, 1.0), (5, 2, 7, 1e300), (5, 4, 7, -1.0), (5, 5, 8, 1.0)]
    got = similar_rows(spark.createDataFrame(rows, ENTRIES), key_work=key_work, whole_rows=whole_rows).collect()
    want = {(5, -3, 2): 1.0}
    for m, a in matrices.items():
        a = a / np.abs(a).max()
        lengths = np.linalg.norm(a, axis=1)
        cosines = a @ a.T / np.maximum(np.outer(lengths, lengths), 1e-300)
        want |= {(m, int(i), int(j)): cosines[i, j] for i, j in zip(*np.nonzero(cosines >= 0.9)) if i < j}
    assert len(got) == len(want) > 150
    for r in got:
        assert r.similarity == pytest.approx(want[r.operand_id, r.row_a, r.row_b], rel=1e-9)


def test_patterns_do_not_depend_on_where_they_are_found(spark):
    rng = np.random.default_rng(9)
    cells = {(int(m), *map(int, rng.integers(-2, 5, 3 + m))) for m in rng.integers(0, 2, 150)}
    rows = [(m, list(coords), float(rng.normal())) for m, *coords in cells] + [(7, [1, 1, 1], 1.0), (7, [1, 1, 2], -1.0), (8, [3, 4, 5], 0.0)]
    entries = spark.createDataFrame(rows, "operand_id long, coords array<long>, v double")
    keys = ["operand_id", "axis", "idx"]
    whole, spread = (dominant_patterns(entries, 2, most).toPandas().sort_values(keys) for most in (10**6, 0))
    assert whole[keys].values.tolist() == spread[keys].values.tolist()
    np.testing.assert_allclose(whole[["weight", "strength"]], spread[["weight", "strength"]], rtol=1e-9, atol=1e-12)
