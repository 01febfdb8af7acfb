"""Iterative products: dominant eigenvalues by power iteration.

All square matrices iterate together: each step is one distributed
matrix-vector product over every still-active operand, one grouped norm,
and one scaling. The Spark driver only runs the fixed loop; every intermediate
vector is written to the shared checkpoint folder so the plan stays short
and a lost executor recomputes one step, not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import entries as ent
from tessera.operators.products import matvec_keyed
from tessera.session import bounded_broadcast, persist_cut
from tessera.sources.tables import Tables

POWER_STEPS = 20


def _square_matrices(t: Tables) -> DataFrame:
    return t.operands.where(
        (F.col("kind") == "matrix") & (F.col("layout") == "table")
        & (F.col("n_rows") == F.col("n_cols")) & (F.col("n_rows") > 0)
    ).select("operand_id", F.col("n_rows").alias("n"))


def _step(a: DataFrame, x: DataFrame) -> DataFrame:
    """y = A x per operand; x is (operand_id, j, _xv)."""
    tagged = x.select("operand_id", F.col("operand_id").alias("_mat"), "j", "_xv")
    return matvec_keyed(a, tagged, ["operand_id"], stored=True)


def power_iteration(spark: SparkSession, folder: str, steps: int = POWER_STEPS) -> DataFrame:
    """Dominant eigenvalue estimate of every declared-square table matrix.

    Entries are summed per coordinate and restricted to 0 <= i, j < n with a
    finite sum. Starting from x = ones, each of ``steps`` steps sets
    x = A x / ||A x||; an operand whose ||A x|| reaches 0 stops there with
    eigenvalue 0 and norm 0. Returns (operand_id, eigenvalue, norm,
    steps_done) with eigenvalue = x . (A x) and norm = ||A x|| for the final x.
    """
    t = Tables(spark, folder)
    square = _square_matrices(t)
    a = (
        ent.sum_matrix(t.matrix_entries.join(bounded_broadcast(square), "operand_id", "left_semi"))
        .join(bounded_broadcast(square), "operand_id", "inner")
        .where(
            (F.col("i") >= 0) & (F.col("i") < F.col("n")) & (F.col("j") >= 0)
            & (F.col("j") < F.col("n")) & ~F.isnan("v") & (F.abs("v") != float("inf"))
        )
        .select("operand_id", "i", "j", "v")
    )
    a = persist_cut(a)
    # Step 1 multiplies by the all-ones vector: y is the row sums.
    y = a.groupBy("operand_id", "i").agg(F.sum("v").alias("v"))
    alive = square.select("operand_id", F.lit(0).alias("done"))
    x = None
    for step in range(1, steps + 1):
        if step > 1:
            y = _step(a, x)
        norms = y.groupBy("operand_id").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("_norm"))
        # Only operands with a positive norm carry a vector into the next step.
        x = persist_cut(
            y.join(norms.where(F.col("_norm") > 0), "operand_id", "inner")
            .select("operand_id", F.col("i").alias("j"), (F.col("v") / F.col("_norm")).alias("_xv"))
        )
        survivors = x.select("operand_id").distinct().withColumn("_ok", F.lit(True))
        alive = persist_cut(
            alive.join(survivors, "operand_id", "left").select(
                "operand_id",
                F.when(F.col("_ok"), F.lit(step)).otherwise(F.col("done")).alias("done"),
            )
        )
    z = _step(a, x)
    final = (
        z.join(x.select("operand_id", F.col("j").alias("i"), "_xv"), ["operand_id", "i"], "left")
        .groupBy("operand_id")
        .agg(
            F.sum(F.coalesce(F.col("_xv"), F.lit(0.0)) * F.col("v")).alias("_rayleigh"),
            F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("_znorm"),
        )
    )
    finished = alive.join(final, "operand_id", "left")
    completed = F.col("done") == steps
    return finished.select(
        "operand_id",
        F.when(completed, F.coalesce(F.col("_rayleigh"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("eigenvalue"),
        F.when(completed, F.coalesce(F.col("_znorm"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("norm"),
        F.when(completed, F.lit(steps)).otherwise(F.col("done") + F.lit(1)).cast("int").alias("steps_done"),
    )
