"""Independent blocks of matrices: rows and columns that no entry links to the rest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tokens import is_zero
from tessera.operators.components import connected_components
from tessera.operators.whole import WHOLE_ENTRIES, split_tensors
from tessera.session import persist_cut
from tessera.sources.tables import Tables


def independent_blocks(spark: SparkSession, folder: str, whole: int = WHOLE_ENTRIES) -> DataFrame:
    """The block of every row and column of every coordinate matrix.

    Each block can be multiplied or solved alone. Returns (operand_id, axis,
    idx, block): axis is 'row' or 'col', block the smallest row index in it.
    One task finds all blocks of a matrix with up to ``whole`` cells; larger
    ones are searched together, each step over many tasks.
    """
    entries = Tables(spark, folder).matrix_entries.where("i is not null and j is not null").where(~is_zero(F.col("v")))
    cells = persist_cut(entries.select("operand_id", "i", "j").distinct(), "cells")
    small, large = split_tensors(cells, whole)
    found = small.groupBy("operand_id").applyInPandas(_whole_blocks, "operand_id long, axis string, idx long, block long")
    return found if large.isEmpty() else found.union(_spread_blocks(persist_cut(large, "large-cells")))


def _whole_blocks(cells: pd.DataFrame) -> pd.DataFrame:
    """The blocks of one matrix. Rows take the smallest row they know of until none knows a smaller one."""
    rows, i = np.unique(cells["i"].to_numpy(), return_inverse=True)
    columns, j = np.unique(cells["j"].to_numpy(), return_inverse=True)
    known = np.arange(len(rows))
    while True:
        by_column = np.full(len(columns), len(rows))
        np.minimum.at(by_column, j, known[i])
        near = known.copy()
        np.minimum.at(near, i, by_column[j])
        if (near == known).all():
            break
        # The row known so far learns of the smaller one too, so that long chains take few turns.
        smaller = near.copy()
        np.minimum.at(smaller, known, near)
        known = smaller[smaller]
    return pd.DataFrame({
        "operand_id": cells["operand_id"].iloc[0],
        "axis": ["row"] * len(rows) + ["col"] * len(columns),
        "idx": np.r_[rows, columns],
        "block": rows[np.r_[known, by_column]],
    })


def _spread_blocks(cells: DataFrame) -> DataFrame:
    """The blocks of large matrices. Every column ties its rows to the smallest of them, so the search runs over rows only."""
    columns = cells.groupBy("operand_id", "j").agg(F.min("i").alias("first"))
    row = lambda index: F.struct("operand_id", F.col(index).alias("i"))
    links = cells.join(columns, ["operand_id", "j"]).where("i != first").select(row("i").alias("a"), row("first").alias("b"))
    roots = connected_components(links).select("node.operand_id", F.col("node.i").alias("i"), F.col("root.i").alias("root"))
    members = (
        cells.select("operand_id", F.lit("row").alias("axis"), F.col("i").alias("idx"), "i")
        .distinct()
        .union(columns.select("operand_id", F.lit("col"), "j", "first"))
    )
    return members.join(roots, ["operand_id", "i"], "left").select(
        "operand_id", "axis", "idx", F.coalesce("root", "i").alias("block")
    )
