"""Raw text files, matrix blocks and part prices against plain Python on small made-up input."""

from __future__ import annotations

import random
import re

import numpy as np

from tessera.operators import least_squares
from tessera.plans import blocks


def _lines(data: bytes) -> list[tuple[int, str]]:
    ends = [m.end() for m in re.finditer(rb"\r\n|\r|\n", data)]
    starts = [0, *ends]
    return [
        (at, data[at : after].decode().rstrip("\r\n"))
        for at, after in zip(starts, [*ends, len(data)])
        if at < len(data)
    ]


def test_blocks_link_rows_and_columns(spark, tmp_path):
    cells = [(1, 5, 5, 1.0), (1, 9, 5, 2.0), (1, 9, 2, float("nan")), (1, 5, 7, 0.0), (1, 7, 7, 1.0), (2, 9, 7, 1.0), (1, None, 5, 1.0)]
    spark.createDataFrame(cells, "operand_id long, i long, j long, v double").write.parquet(str(tmp_path / "matrix_entries.parquet"))
    got = {tuple(r) for r in blocks.independent_blocks(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "row", 5, 5), (1, "row", 9, 5), (1, "col", 5, 5), (1, "col", 2, 5),
        (1, "row", 7, 7), (1, "col", 7, 7), (2, "row", 9, 9), (2, "col", 7, 9),
    }


def test_small_and_large_matrices_have_the_same_blocks(spark, tmp_path, monkeypatch):
    order = random.Random(2).sample(range(-50, 150), 200)
    chain = [(1, a, k, 1.0) for k, pair in enumerate(zip(order, order[1:])) if k % 40 for a in pair]
    spark.createDataFrame([*chain, (2, 3, 3, 1.0)], "operand_id long, i long, j long, v double").write.parquet(str(tmp_path / "matrix_entries.parquet"))
    spread = {tuple(r) for r in blocks.independent_blocks(spark, str(tmp_path), whole=1).collect()}
    monkeypatch.setattr(blocks, "connected_components", None)  # small matrices need no joined steps
    assert {tuple(r) for r in blocks.independent_blocks(spark, str(tmp_path)).collect()} == spread
    assert {(1, "row", r, min(order[k : k + 40])) for k in range(1, 200, 40) for r in order[k : k + 40]} <= spread


def test_equations_stay_in_place_or_are_joined_with_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "PIECE", 7)
    rng = np.random.default_rng(4)
    a = rng.integers(1, 9, (60, 30)) * (rng.random((60, 30)) < 0.2)
    t = rng.uniform(1, 1000, 60)
    cells = spark.createDataFrame([(int(i), int(j), float(a[i, j]), float(t[i])) for i, j in zip(*a.nonzero())], "i long, j long, v double, t double")
    want = np.linalg.solve(a.T @ a + np.eye(30), a.T @ t)
    shuffled = []
    spread = least_squares._solve_spread
    monkeypatch.setattr(least_squares, "_solve_spread", lambda *given: shuffled.append(1) or spread(*given))
    for held in (30, 29):
        got = dict(least_squares.solve(cells, 0.001, held).collect())
        assert np.allclose([got[j] for j in range(30)], want, atol=0.001)
        assert len(shuffled) == (held < 30)
    assert least_squares.solve(cells.limit(0), 0.001).collect() == []
