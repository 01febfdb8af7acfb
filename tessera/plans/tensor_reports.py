"""Totals of coordinate tensors along any axes, and the pattern that describes them best."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import entries as ent
from tessera.operators.patterns import dominant_patterns
from tessera.plans.coordinate_tables import SUM_TENSOR_BY_COORDINATE_SQL
from tessera.session import persist_cut
from tessera.sources.tables import TABLE_LAYOUT, Tables

# Entries of tensors that one task totals; each takes part in 8 totals or more.
TASK_ENTRIES = 500_000


def dominant_tensor_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """The dominant pattern of every table tensor: (operand_id, axis, idx, weight, strength).

    Values at equal coordinates are added first; NaN and infinite sums take no part.
    """
    t = Tables(spark, folder)
    tensors = t.operands.where((F.col("kind") == "tensor") & (F.col("layout") == TABLE_LAYOUT))
    entries = ent.sum_tensor(ent.valid_tensor_rows(t.tensor_entries, tensors))
    return dominant_patterns(entries.where(~F.isnan("v") & (F.abs("v") != float("inf"))))


def tensor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of every tensor over each choice of its axes: (operand_id, c0..c3, total, cells).

    An axis that is added up is null, as are those that the tensor lacks. All
    choices are totalled in one pass; rows of a task that fall together are
    added before they are sent on. A task gets neighbouring entries, of which
    many fall together, and no more than its totals have room for.
    """
    t = Tables(spark, folder)
    entries = persist_cut(ent.sum_tensor(ent.valid_tensor_rows(t.tensor_entries, t.operands)), "tensors")
    tasks = max(math.ceil(entries.count() / TASK_ENTRIES), spark.sparkContext.defaultParallelism)
    entries = entries.repartitionByRange(tasks, "operand_id", "coords")
    kept = F.explode(F.expr("sequence(0, shiftleft(1, size(coords)) - 1)")).alias("kept")
    axes = [F.when(F.col("kept").bitwiseAND(1 << k) != 0, F.get("coords", F.lit(k))).alias(f"c{k}") for k in range(4)]
    return (
        entries.select("operand_id", "coords", "v", kept)
        .groupBy("operand_id", *axes)
        .agg(F.sum("v").alias("total"), F.count("*").alias("cells"))
    )


# Reference SQL (DuckDB) over the tables as views, used to test the job above.
TENSOR_TOTALS_SQL = f"""
WITH t AS ({SUM_TENSOR_BY_COORDINATE_SQL})
SELECT operand_id, c0, c1, c2, c3, sum(v) AS total, count(*) AS cells FROM t WHERE c3 IS NOT NULL
GROUP BY operand_id, CUBE (c0, c1, c2, c3)
UNION ALL
SELECT operand_id, c0, c1, c2, NULL, sum(v), count(*) FROM t WHERE c3 IS NULL GROUP BY operand_id, CUBE (c0, c1, c2)
"""
