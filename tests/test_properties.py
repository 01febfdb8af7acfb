"""Property tests: products against NumPy on random integer matrices, laws of
the products, and independence from partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import products

MATRIX = "operand_id long, i long, j long, v double"
VECTOR = "operand_id long, i long, v double"

small = st.integers(min_value=1, max_value=5)


def _entries(rng, oid, shape, density=0.5):
    dense = rng.integers(-3, 4, size=shape) * (rng.random(shape) < density)
    rows = [(oid, int(i), int(j), float(dense[i, j])) for i, j in zip(*np.nonzero(dense))]
    return dense.astype(float), rows


def _to_dense(rows, shape, cols=("i", "j")):
    out = np.zeros(shape)
    for r in rows:
        out[tuple(getattr(r, c) for c in cols)] += r.v
    return out


def _pairs(spark, pairs):
    return spark.createDataFrame(pairs, "left_id long, right_id long")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(m=small, k=small, n=small, seed=st.integers(0, 10_000))
def test_matmul_equals_dense_product(spark, m, k, n, seed):
    rng = np.random.default_rng(seed)
    a, a_rows = _entries(rng, 1, (m, k))
    b, b_rows = _entries(rng, 2, (k, n))
    left = spark.createDataFrame(a_rows, MATRIX)
    right = spark.createDataFrame(b_rows, MATRIX)
    got = products.matmul(_pairs(spark, [(1, 2)]), left, right).collect()
    assert np.array_equal(_to_dense(got, (m, n)), a @ b)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(m=small, k=small, n=small, seed=st.integers(0, 10_000))
def test_chained_product_is_associative(spark, m, k, n, seed):
    rng = np.random.default_rng(seed)
    a, a_rows = _entries(rng, 1, (m, k))
    b, b_rows = _entries(rng, 2, (k, n))
    x = rng.integers(-3, 4, size=n).astype(float)
    mats = spark.createDataFrame(a_rows + b_rows, MATRIX)
    vec = spark.createDataFrame([(3, int(i), float(x[i])) for i in range(n)], VECTOR)
    bx = products.matvec(_pairs(spark, [(2, 3)]), mats, vec)
    bx_as_vector = bx.selectExpr("right_id + 100 AS operand_id", "i", "v")
    a_bx = products.matvec(_pairs(spark, [(1, 103)]), mats, bx_as_vector).collect()
    assert np.array_equal(_to_dense(a_bx, (m,), cols=("i",)), a @ (b @ x))


def test_identity_leaves_a_matrix_unchanged(spark):
    rng = np.random.default_rng(7)
    a, a_rows = _entries(rng, 1, (6, 6), density=0.6)
    eye = [(2, i, i, 1.0) for i in range(6)]
    mats = spark.createDataFrame(a_rows + eye, MATRIX)
    got = products.matmul(_pairs(spark, [(1, 2)]), mats, mats).collect()
    assert np.array_equal(_to_dense(got, (6, 6)), a)


def test_hadamard_commutes(spark):
    schema = "operand_id long, coords array<long>, v double"
    rows = [(1, [0, 1, 2], 2.0), (1, [1, 1, 1], 3.0), (2, [1, 1, 1], 5.0), (2, [0, 1, 2], -1.0), (2, [4, 4, 4], 1.0)]
    t = spark.createDataFrame(rows, schema)
    ab = sorted((tuple(r.coords), r.v) for r in products.hadamard(_pairs(spark, [(1, 2)]), t, t).collect())
    ba = sorted((tuple(r.coords), r.v) for r in products.hadamard(_pairs(spark, [(2, 1)]), t, t).collect())
    assert ab == ba == [((0, 1, 2), -2.0), ((1, 1, 1), 15.0)]


def test_result_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    _, a_rows = _entries(rng, 1, (20, 15), density=0.4)
    _, b_rows = _entries(rng, 2, (15, 10), density=0.4)
    base = spark.createDataFrame(a_rows + b_rows, MATRIX)
    results = []
    for parts in (1, 3, 17):
        mats = base.repartition(parts)
        got = products.matmul(_pairs(spark, [(1, 2)]), mats, mats).collect()
        results.append(sorted((r.i, r.j, r.v) for r in got))
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("left_rows,right_rows", [(40, 5), (5, 40)])
def test_hot_keys_are_split_whichever_side_is_heavy(spark, left_rows, right_rows):
    # One inner index forms most products, as a hot key would.
    rows = [(1, i, 0, float(i % 5)) for i in range(left_rows)] + [(1, i, i + 1, 1.0) for i in range(10)]
    rows += [(2, 0, j, float(j + 1)) for j in range(right_rows)] + [(2, 3, 1, 2.0)]
    mats = spark.createDataFrame(rows, MATRIX)
    pairs = _pairs(spark, [(1, 2)])
    plain = sorted(tuple(r) for r in products.matmul(pairs, mats, mats).collect())
    split = sorted(tuple(r) for r in products.matmul(pairs, mats, mats, key_work=20).collect())
    assert plain == split and len(plain) > 0
    left = mats.where("operand_id = 1").select(F.col("j").alias("k"), "i")
    right = mats.where("operand_id = 2").select(F.col("i").alias("k"), "j")
    left, right, keys = products.split_hot_keys(left, right, ["k"], key_work=20)
    buckets = left.join(right, keys).where("k = 0").groupBy("_row", "_column").count().collect()
    assert len(buckets) > 3 and sum(b["count"] for b in buckets) == left_rows * right_rows


def test_key_heavy_on_both_sides_is_copied_little(spark):
    """A million row pairs under one key, all rows equal, spread over cells without many copies."""
    rows = spark.range(1000).select(F.lit(0).alias("k"), F.lit("same").alias("x"))
    left, right, keys = products.split_hot_keys(rows, rows.withColumnRenamed("x", "y"), ["k"], key_work=10_000)
    assert left.count() <= 11_000 and right.count() <= 11_000
    cells = [r["count"] for r in left.join(right, keys).groupBy("_row", "_column").count().collect()]
    assert sum(cells) == 1_000_000 and len(cells) >= 100 and max(cells) <= 30_000
    light = products.split_hot_keys(rows, rows, ["k"], key_work=1_000_000)
    assert light[2] == ["k"] and light[0].count() == 1000


@pytest.mark.parametrize("together", [None, "o"])
def test_tasks_of_a_join_follow_its_row_pairs(spark, together):
    """Few bytes that form many pairs are dealt to many tasks, and every pair is formed once."""
    rows = spark.range(2000).select((F.col("id") % 2).alias("o"), (F.col("id") % 200).alias("k"), "id")
    left, right, keys = products.split_hot_keys(rows, rows.withColumnRenamed("id", "other"), ["o", "k"], task_work=500, together=together)
    formed = [r["count"] for r in left.join(right, keys).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(formed) == 20_000 and max(formed) <= 2_000
