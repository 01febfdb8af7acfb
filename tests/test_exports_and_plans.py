"""Text exports, number formatting, approximate statistics and physical plans."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera_testing import data_root, duck
from tessera.functions.formatting import with_double_text
from tessera.plans import degrees, exports, orders, requested
from tessera.sources import text


def _jvm_style(v: float) -> str:
    """Shortest round-trip text of ``v`` in the JVM layout, from Python's repr."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    d = Decimal(repr(abs(v))).as_tuple()
    digits = "".join(map(str, d.digits)).rstrip("0") or "0"
    exp = len(d.digits) + d.exponent - 1
    if 1e-3 <= abs(v) < 1e7:
        if exp >= 0:
            whole = (digits + "0" * (exp + 1))[: exp + 1]
            return f"{sign}{whole}.{digits[exp + 1:] or '0'}"
        return f"{sign}0.{'0' * (-exp - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def test_double_text_is_shortest_round_trip(spark):
    rnd = random.Random(11)
    values = [3.0, -0.5, -0.0, 0.0, 1e7, 9999999.0, 1e-4, 0.001, 123456789.0, float("nan"),
              float("inf"), float("-inf"), 0.1 + 0.2, 2.82879384806159e17, 1e23, 5e-324, 7.706201355813225e18]
    values += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(63)))[0] for _ in range(1500)]
    values += [round(rnd.uniform(-100, 100), rnd.randint(0, 7)) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = dict(with_double_text(df, "v", "s").select("id", "s").collect())
    bad = [(values[i], got[i]) for i in range(len(values)) if got[i] != _jvm_style(values[i])]
    assert not bad, bad[:5]


def test_a_folder_does_not_get_a_file_from_every_task(spark, scratch):
    cells = spark.range(0, 4000, 1, 8).selectExpr("id % 5 left_id", "id % 2 right_id", "id i", "id j", "id / 4 v")
    exports.write_lines(cells, ["left_id", "right_id"], f"{scratch}/lines")
    assert len(list(Path(scratch).rglob("*.txt"))) <= 10 + 8  # ten folders, and at most one more file for each task
    back = spark.read.text(f"{scratch}/lines").selectExpr("left_id", "right_id", "value")
    want = cells.selectExpr("left_id", "right_id", "concat('(', i, ', ', j, ') -> ', v)")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("export", [exports.export_entries, exports.export_triplets])
def test_matrix_exports_write_a_file_for_each_matrix(spark, scratch, export):
    cells = spark.range(0, 4000, 1, 8).selectExpr("id % 50 operand_id", "id i", "id j", "id / 4 v")
    cells.write.option("maxRecordsPerFile", 500).parquet(f"{scratch}/matrix_entries.parquet")
    with_small_splits = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "4k"}
    for name, value in with_small_splits.items():
        spark.conf.set(name, value)
    try:
        assert export(spark, scratch, out=f"{scratch}/lines").count() == 4000
    finally:
        for name in with_small_splits:
            spark.conf.unset(name)
    assert len(list(Path(f"{scratch}/lines").rglob("*.txt"))) <= 50 + 8


def test_triplet_export_reads_back_unchanged(spark, scratch):
    folder = str(data_root() / "odd")
    lines = exports.export_triplets(spark, folder, out=f"{scratch}/triplets")
    # Catalog every exported operand as a triplet file and read it back.
    ids = lines.select("operand_id").distinct()
    cat = ids.select(
        "operand_id", F.lit("matrix").alias("kind"), F.lit("triplets").alias("layout"),
        F.lit(None).cast("int").alias("tensor_order"),
    )
    as_lines = lines.select(
        "operand_id", F.lit("f").alias("file_name"),
        F.monotonically_increasing_id().alias("byte_offset"), "line",
    )
    back = text.read_triplets(as_lines, cat)
    src = spark.read.parquet(f"{folder}/matrix_entries.parquet").where("i is not null and j is not null and v is not null")
    key = ["operand_id", "i", "j", F.col("v").cast("string").alias("v")]
    assert back.select(*key).exceptAll(src.select(*key)).count() == 0
    assert src.select(*key).exceptAll(back.select(*key)).count() == 0


def test_entry_export_writes_one_folder_per_operand(spark, scratch):
    folder = str(data_root() / "sf0.001")
    out = f"{scratch}/entries"
    lines = exports.export_entries(spark, folder, out=out)
    assert lines.where(~F.col("line").rlike(r"^\(-?\d+, -?\d+\) -> \S+$")).count() == 0
    n = spark.read.parquet(f"{folder}/matrix_entries.parquet").where(
        "i is not null and j is not null and v is not null").count()
    assert lines.count() == n


def test_approximate_distinct_counts_within_five_percent(spark):
    folder = str(data_root() / "sf0.01")
    got = {r.operand_id: r for r in degrees.approx_distinct_indices(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT operand_id, count(DISTINCT i), count(DISTINCT j), count(DISTINCT (i, j)) FROM matrix_entries "
        "WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL GROUP BY operand_id").fetchall()
    assert len(exact) == len(got)
    for oid, rows, cols, cells in exact:
        r = got[oid]
        for est, true in ((r.rows_est, rows), (r.cols_est, cols), (r.entries_est, cells)):
            assert abs(est - true) <= 0.05 * true


def test_degree_quantiles_within_rank_tolerance(spark):
    folder = str(data_root() / "sf0.01")
    got = {r.operand_id: r for r in degrees.approx_row_degree_quantiles(spark, folder).collect()}
    degs = duck(folder).execute(
        "SELECT operand_id, list(d ORDER BY d) FROM (SELECT operand_id, i, count(*) d FROM matrix_entries "
        "WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL GROUP BY ALL) GROUP BY operand_id").fetchall()
    for oid, ds in degs:
        n = len(ds)
        r = got[oid]
        assert r.max_degree == ds[-1]
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, math.ceil(q * n))
            ranks = [k + 1 for k, d in enumerate(ds) if d == val]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
     requested.matmul_sparse,
    requested.matvec_dense, orders.order_supplier_product, degrees.top_heavy_rows,
])
def test_plans_have_no_python_and_no_single_partition_window(spark, query):
    plan = _plan(query(spark, str(data_root() / "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan
