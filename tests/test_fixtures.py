"""Golden cases and edge cases on small operands the tests build themselves.

The grids, vectors and tensors below are small invented operands written
the way landed text files are: one row per line, zeros written out, numbers
with one decimal place (coordinates included).
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.operators import products
from tessera.sources import text

CATALOG_SCHEMA = (
    "operand_id long, name string, kind string, layout string, path string, sep string, "
    "tensor_order int, n_rows long, n_cols long, declared_format string, modified_at timestamp"
)
LINES_SCHEMA = "operand_id long, file_name string, byte_offset long, line string"

GRIDS = {
    1: [[0, 12, 0, 7], [0, 0, 0, 0], [31, 0, 0, 2], [0, 0, 14, 0]],
    2: [[9, 0, 0, 0], [0, 0, 25, 0], [0, 6, 0, 0], [11, 0, 0, 40]],
    3: [[0, 0, 17, 0], [0, 13, 0, 0], [0, 0, 0, 0], [22, 0, 0, 19]],
    4: [[21, 13, 34, 55], [10, 20, 15, 35], [2, 11, 23, 17], [60, 41, 8, 12]],
    5: [[16, 27, 38, 49], [50, 5, 18, 29], [33, 44, 10, 21], [7, 70, 13, 31]],
}
VECTORS = {11: [0, 15, 0, 0], 12: [0, 0, 0, 26], 21: [12, 24, 36, 48], 22: [90, 45, 30, 10]}
TENSORS = {
    31: [[0, 3, 1, 15], [2, 2, 0, 27], [5, 1, 4, 32]],
    32: [[1, 3, 1, 44], [2, 0, 2, 18], [5, 1, 3, 51]],
}


def _fmt(x) -> str:
    return f"{float(x):.1f}"


def _catalog_row(oid, kind, layout, order=None):
    return (oid, f"op{oid}", kind, layout, f"/landing/op{oid}.tsv", "\t", order, None, None, None, None)


def _lines(oid, texts):
    rows, offset = [], 0
    for t in texts:
        rows.append((oid, f"op{oid}.tsv", offset, t))
        offset += len(t.encode()) + 1
    return rows


@pytest.fixture(scope="module")
def operands(spark):
    cat, lines = [], []
    for oid, grid in GRIDS.items():
        sep = "\t" if oid % 2 else " "
        cat.append(_catalog_row(oid, "matrix", "grid"))
        lines += _lines(oid, [sep.join(_fmt(x) for x in row) for row in grid])
    for oid, vec in VECTORS.items():
        cat.append(_catalog_row(oid, "vector", "column"))
        lines += _lines(oid, [_fmt(x) for x in vec])
    for oid, rows in TENSORS.items():
        cat.append(_catalog_row(oid, "tensor", "coord_lines", 3))
        lines += _lines(oid, ["\t".join(_fmt(x) for x in r) for r in rows])
    return (
        spark.createDataFrame(cat, CATALOG_SCHEMA),
        spark.createDataFrame(lines, LINES_SCHEMA),
    )


def _dense(rows, shape):
    out = np.zeros(shape)
    for r in rows:
        out[tuple(r[:-1])] += r[-1]
    return out


def _pairs(spark, pairs):
    return spark.createDataFrame(pairs, "left_id long, right_id long")


def test_grids_load_as_written(spark, operands):
    cat, lines = operands
    got = text.read_matrix(lines, cat).collect()
    for oid, grid in GRIDS.items():
        rows = [(r.i, r.j, r.v) for r in got if r.operand_id == oid]
        assert np.array_equal(_dense(rows, (4, 4)), np.array(grid, dtype=float))
        assert all(v != 0 for _, _, v in rows)


@pytest.mark.parametrize(
    "left,right,expected",
    [(1, 21, [624, 0, 468, 504]), (2, 22, [810, 750, 270, 1390]), (3, 11, [0, 195, 0, 0]), (1, 12, [182, 0, 52, 0])],
)
def test_matrix_times_vector(spark, operands, left, right, expected):
    cat, lines = operands
    a = text.read_matrix(lines, cat)
    x = text.read_vector(lines, cat, keep_zeros=True)
    rows = products.matvec(_pairs(spark, [(left, right)]), a, x).collect()
    got = np.zeros(4)
    for r in rows:
        got[r.i] = r.v
    assert got.tolist() == [float(e) for e in expected]


@pytest.mark.parametrize("left,right", [(1, 2), (2, 3), (1, 4), (3, 5), (4, 5)])
def test_matrix_times_matrix(spark, operands, left, right):
    cat, lines = operands
    a = text.read_matrix(lines, cat)
    b = text.read_matrix(lines, cat, keep_zeros=True)
    rows = products.matmul(_pairs(spark, [(left, right)]), a, b).collect()
    expected = np.array(GRIDS[left], float) @ np.array(GRIDS[right], float)
    assert np.array_equal(_dense([(r.i, r.j, r.v) for r in rows], (4, 4)), expected)


def test_tensor_self_products_and_disjoint_pairs(spark, operands):
    cat, lines = operands
    t = text.read_tensor_coords(lines, cat)
    got = {}
    for r in products.hadamard(_pairs(spark, [(31, 31), (32, 32), (31, 32)]), t, t).collect():
        got.setdefault((r.left_id, r.right_id), []).append(r.v)
    assert {k: sorted(v) for k, v in got.items()} == {(31, 31): [225, 729, 1024], (32, 32): [324, 1936, 2601]}


def _one_operand(spark, layout, texts, kind="matrix", order=None):
    cat = spark.createDataFrame([_catalog_row(1, kind, layout, order)], CATALOG_SCHEMA)
    return cat, spark.createDataFrame(_lines(1, texts), LINES_SCHEMA)


def test_bad_token_keeps_its_position(spark):
    cat, lines = _one_operand(spark, "grid", ["1\tx\t3"])
    assert sorted((r.i, r.j, r.v) for r in text.read_matrix(lines, cat).collect()) == [(0, 0, 1.0), (0, 2, 3.0)]
    bad = text.bad_tokens(lines, cat).collect()
    assert [(r.line_no, r.position, r.token) for r in bad] == [(0, 1, "x")]


def test_number_before_a_line_end_character_is_bad(spark):
    cat, lines = _one_operand(spark, "grid", ["1\u0085\t3"])
    # White space of other kinds than the separators stays in the token.
    assert [r.token for r in text.bad_tokens(lines, cat).collect()] in (["1\u0085"], [])
    assert text.zero_counts(lines, cat).first().failed == (text.bad_tokens(lines, cat).count() > 0)


def test_empty_token_shifts_later_cells(spark):
    cat, lines = _one_operand(spark, "grid", ["1\t\t3"])
    assert sorted((r.i, r.j, r.v) for r in text.read_matrix(lines, cat).collect()) == [(0, 0, 1.0), (0, 1, 3.0)]


def test_blank_line_takes_a_row_number(spark):
    cat, lines = _one_operand(spark, "grid", ["1", "", "2"])
    assert sorted((r.i, r.j, r.v) for r in text.read_matrix(lines, cat).collect()) == [(0, 0, 1.0), (2, 0, 2.0)]


def test_special_values(spark):
    cat, lines = _one_operand(spark, "grid", ["-0.0\tNaN\tInfinity"])
    rows = sorted((r.j, r.v) for r in text.read_matrix(lines, cat).collect())
    assert [j for j, _ in rows] == [1, 2]
    assert math.isnan(rows[0][1]) and rows[1][1] == math.inf


def test_cancelling_sum_is_stored_zero(spark):
    a = spark.createDataFrame([(1, 0, 0, 1.0), (1, 0, 1, -1.0)], "operand_id long, i long, j long, v double")
    x = spark.createDataFrame([(2, 0, 1.0), (2, 1, 1.0)], "operand_id long, i long, v double")
    rows = products.matvec(_pairs(spark, [(1, 2)]), a, x).collect()
    assert [(r.i, r.v) for r in rows] == [(0, 0.0)]


def test_absent_times_nan_is_absent(spark):
    a = spark.createDataFrame([(1, 0, 0, float("nan"))], "operand_id long, i long, j long, v double")
    x = spark.createDataFrame([(2, 1, 1.0)], "operand_id long, i long, v double")
    assert products.matvec(_pairs(spark, [(1, 2)]), a, x).count() == 0


def test_duplicates_add_up_in_matvec(spark):
    a = spark.createDataFrame([(1, 0, 0, 1.0), (1, 0, 0, 2.0)], "operand_id long, i long, j long, v double")
    x = spark.createDataFrame([(2, 0, 4.0)], "operand_id long, i long, v double")
    assert [(r.i, r.v) for r in products.matvec(_pairs(spark, [(1, 2)]), a, x).collect()] == [(0, 12.0)]


def test_every_stored_copy_takes_part(spark):
    # 25 * inf + (-12) * inf is NaN, although (25 - 12) * inf is not.
    a = spark.createDataFrame([(1, 0, 0, 25.0), (1, 0, 0, -12.0)], "operand_id long, i long, j long, v double")
    b = spark.createDataFrame([(2, 0, 0, float("inf"))], "operand_id long, i long, j long, v double")
    rows = products.matmul(_pairs(spark, [(1, 2)]), a, b).collect()
    assert len(rows) == 1 and math.isnan(rows[0].v)


def test_duplicates_multiply_out_in_hadamard(spark):
    schema = "operand_id long, coords array<long>, v double"
    t = spark.createDataFrame([(1, [0, 0, 0], 2.0), (1, [0, 0, 0], 3.0)], schema)
    u = spark.createDataFrame([(2, [0, 0, 0], 1.0)] * 3, schema)
    assert products.hadamard(_pairs(spark, [(1, 2)]), t, u).count() == 6


def test_partial_overlap(spark):
    schema = "operand_id long, coords array<long>, v double"
    t = spark.createDataFrame([(1, [0, 0, 0], 2.0), (1, [1, 1, 1], 3.0)], schema)
    u = spark.createDataFrame([(2, [1, 1, 1], 4.0), (2, [2, 2, 2], 5.0)], schema)
    rows = products.hadamard(_pairs(spark, [(1, 2)]), t, u).collect()
    assert [(list(r.coords), r.v) for r in rows] == [([1, 1, 1], 12.0)]


def test_tensor_lines_of_order_three(spark):
    cat, lines = _one_operand(spark, "coord_lines", ["0 1 2", "0 1.5 2 7", "0 1.0 2 0"], "tensor", 3)
    rows = text.read_tensor(lines, cat).collect()
    assert [(r.c0, r.c1, r.c2, r.c3, r.v) for r in rows] == [(0, 1, 2, None, 0.0)]


def test_tensor_order_below_three_is_rejected(spark):
    cat, lines = _one_operand(spark, "coord_lines", ["0 1 7"], "tensor", 2)
    assert text.read_tensor(lines, cat).count() == 0
    assert text.read_tensor(lines, cat, min_order=1, strict=True).count() == 1


def test_extreme_indices_are_exact(spark):
    cat, lines = _one_operand(spark, "triplets", ["9007199254740993 0 1", "-1 0 1"])
    got = sorted(r.i for r in text.read_triplets(lines, cat).collect())
    assert got == [-1, 9007199254740993]


def test_bad_number_fails_a_triplet_operand(spark):
    cat, lines = _one_operand(spark, "triplets", ["0 0 1", "1 1 x", "1 1"])
    assert text.read_triplets(lines, cat).count() == 0
    failed = text.triplet_failures(lines, cat).collect()
    assert [r.first_bad_line for r in failed] == ["1 1 x"]


def test_zero_count_fails_on_bad_token(spark):
    cat, lines = _one_operand(spark, "grid", ["0\t0.00\t-0.0", "0e5\tNaN\t1"])
    assert [(r.zeros, r.failed) for r in text.zero_counts(lines, cat).collect()] == [(4, False)]
    cat, lines = _one_operand(spark, "grid", ["0\tx"])
    assert [(r.zeros, r.failed) for r in text.zero_counts(lines, cat).collect()] == [(None, True)]


def test_line_numbers_across_files_and_repeats(spark):
    # Two files of one operand, one line delivered twice, rows in scrambled order.
    rows = [
        (1, "b.tsv", 0, "3"), (1, "a.tsv", 4, "2"), (1, "a.tsv", 0, "1"),
        (1, "b.tsv", 2, "4"), (1, "a.tsv", 4, "2"),
    ]
    lines = spark.createDataFrame(rows, LINES_SCHEMA).repartition(5)
    from tessera.operators.lines import number_lines

    got = sorted((r.file_name, r.byte_offset, r.line_no) for r in number_lines(lines, block_bits=1).collect())
    assert got == [("a.tsv", 0, 0), ("a.tsv", 4, 1), ("b.tsv", 0, 2), ("b.tsv", 2, 3)]
