"""Streaming and incremental jobs give the batch result whatever the arrival
order, batch sizes or restarts; power iteration against NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera_testing import data_root, same_rows
from tessera.plans import iterative, versions
from tessera.sources.tables import Tables


def _land(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in shuffled order; return the file paths' folder."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_version_merge_does_not_depend_on_order(spark, scratch):
    folder = str(data_root() / "sf0.01")
    t = Tables(spark, folder)
    first = t.operands.where(F.col("operand_id") % 2 == 0)
    second = t.operands.where(F.col("operand_id") % 2 == 1)
    results = []
    for name, order in (("ab", (first, second)), ("ba", (second, first))):
        prev = None
        for k, cat in enumerate(order):
            out = f"{scratch}/{name}{k}"
            versions.merge_landed_versions(spark, prev, Tables.with_catalog(t, cat), out)
            prev = out
        results.append([tuple(r) for r in spark.read.parquet(f"{prev}/entries").collect()])
    whole = [tuple(r) for r in versions.merge_current_text_matrices(spark, folder, out=f"{scratch}/whole").collect()]
    for result in results:
        ok, why = same_rows(result, whole)
        assert ok, why


def _numpy_power(a: np.ndarray, steps: int):
    x = np.ones(a.shape[0])
    for step in range(1, steps + 1):
        y = a @ x
        norm = np.linalg.norm(y)
        if norm == 0:
            return 0.0, 0.0, step
        x = y / norm
    z = a @ x
    return float(x @ z), float(np.linalg.norm(z)), steps


def test_power_iteration_matches_numpy(spark, scratch):
    cat_schema = (
        "operand_id long, name string, kind string, layout string, path string, sep string, "
        "tensor_order int, n_rows long, n_cols long, declared_format string, modified_at timestamp"
    )
    rng = np.random.default_rng(5)
    mats = {
        1: rng.integers(0, 5, size=(6, 6)).astype(float),
        2: np.array([[0.0, 1.0], [0.0, 0.0]]),  # nilpotent: A A 1 = 0, stops at step 2
        3: np.diag([3.0, -1.0, 2.0]),
    }
    cat = [(k, f"m{k}", "matrix", "table", None, None, None, m.shape[0], m.shape[1], None, None)
           for k, m in mats.items()]
    rows = [(k, int(i), int(j), float(m[i, j])) for k, m in mats.items() for i, j in zip(*np.nonzero(m))]
    # Entries outside the declared shape and non-finite values are ignored.
    rows += [(1, 9, 0, 5.0), (3, 0, 0, float("nan")), (3, 0, 0, 1.0)]
    spark.createDataFrame(cat, cat_schema).write.parquet(f"{scratch}/operands.parquet")
    spark.createDataFrame(rows, "operand_id long, i long, j long, v double").write.parquet(
        f"{scratch}/matrix_entries.parquet")
    got = {r.operand_id: r for r in iterative.power_iteration(spark, scratch).collect()}
    mats[3][0, 0] = 0.0  # with the NaN copy, (0, 0) sums to NaN and is dropped
    for k, m in mats.items():
        ev, norm, steps = _numpy_power(m, 20)
        assert got[k].steps_done == steps
        assert abs(got[k].eigenvalue - ev) <= 1e-9 * max(1.0, abs(ev))
        assert abs(got[k].norm - norm) <= 1e-9 * max(1.0, norm)
