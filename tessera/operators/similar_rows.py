"""Rows of sparse matrices that point in nearly the same direction."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.products import KEY_WORK, split_hot_keys
from tessera.operators.whole import dense, split_matrices
from tessera.session import persist_cut

MIN_SIMILARITY = 0.9
# Most rows that one task compares with each other.
WHOLE_ROWS = 4_000
# Rounding allowed for where bounds decide which pairs are compared in full.
_SLACK = 1e-6
# Groups of columns whose lengths bound a pair's similarity.
_GROUPS = 16


def _directions(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(operand_id, i, j, x), each row scaled to a largest value of 1, and (operand_id, i, first).

    ``first`` is the smallest row with exactly the same scaled values, told
    by 128 bits of hashes. Only these first rows need comparing.
    """
    row = Window.partitionBy("operand_id", "i")
    scaled = cells.select("operand_id", "i", "j", (F.col("v") / F.max(F.abs("v")).over(row)).alias("x"))
    scaled = persist_cut(scaled, "scaled_rows")
    same = [F.expr(f"bit_xor(xxhash64({k}, j, x))").alias(f"h{k}") for k in range(2)]
    rows = scaled.groupBy("operand_id", "i").agg(*same)
    firsts = rows.groupBy("operand_id", "h0", "h1").agg(F.min("i").alias("first"))
    return scaled, persist_cut(rows.join(firsts, ["operand_id", "h0", "h1"]).select("operand_id", "i", "first"), "same_rows")


def _vectors(scaled: DataFrame) -> DataFrame:
    """(operand_id, row, cells, j, x, reach, after) with rows of length 1.

    A row's columns are put in order, those that few rows have first. ``after``
    is the length of what follows a column in that order, and ``reach`` the
    length with the column itself.
    """
    columns = scaled.groupBy("operand_id", "j").agg(F.count("*").alias("rows"))
    row = Window.partitionBy("operand_id", "row")
    common_first = row.orderBy(F.desc("rows"), F.desc("j"))
    square = F.col("x") * F.col("x")
    return (
        scaled.join(columns, ["operand_id", "j"])
        .withColumn("_reach", F.sum(square).over(common_first.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_all", F.sum(square).over(row))
        .select(
            "operand_id",
            "row",
            F.count("*").over(row).alias("cells"),
            "j",
            (F.col("x") / F.sqrt("_all")).alias("x"),
            F.sqrt(F.col("_reach") / F.col("_all")).alias("reach"),
            F.sqrt(F.greatest(F.col("_reach") - square, F.lit(0.0)) / F.col("_all")).alias("after"),
        )
    )


def _candidates(vectors: DataFrame, least: float, key_work: int) -> DataFrame:
    """(operand_id, a, b): all pairs of rows that may be similar, the one with fewer cells as ``a``.

    Take the first column, in the common order, that two rows share. Their
    similarity comes from this column and those after it only, which bounds it
    by the lengths of these parts. So a row is looked up only under the columns
    that reach far enough, which are its rarest ones.

    A second bound takes the columns in ``_GROUPS`` groups: what two rows have
    in common within a group is at most the product of their lengths there.
    Most pairs with only a few columns in common fail it where they are found.
    """
    keys = ["operand_id", "j"]
    group = F.pmod(F.xxhash64("j"), F.lit(_GROUPS))
    square = F.col("x") * F.col("x")
    lengths = F.array(*(F.sqrt(F.sum(F.when(group == g, square).otherwise(0.0))) for g in range(_GROUPS)))
    lengths = vectors.groupBy("operand_id", "row").agg(lengths.alias("lengths"))
    reaching = persist_cut(vectors.where(F.col("reach") >= least - _SLACK).join(lengths, ["operand_id", "row"]), "reaching")
    a = reaching.select(*keys, F.struct("cells", "row").alias("a"), F.col("x").alias("ax"), F.col("after").alias("a_after"), F.col("lengths").alias("a_lengths"))
    b = reaching.select(*keys, F.struct("cells", "row").alias("b"), F.col("x").alias("bx"), F.col("after").alias("b_after"), F.col("lengths").alias("b_lengths"))
    a, b, keys = split_hot_keys(a, b, keys, key_work, stored=True)
    bound = F.col("ax") * F.col("bx") + F.col("a_after") * F.col("b_after")
    in_groups = sum((F.get("a_lengths", F.lit(g)) * F.get("b_lengths", F.lit(g)) for g in range(_GROUPS)), F.lit(0.0))
    return (
        a.join(b, keys)
        .where((F.col("a") < F.col("b")) & (bound >= least - _SLACK) & (in_groups >= least - _SLACK))
        .select("operand_id", F.col("a.row").alias("a"), F.col("b.row").alias("b"))
        .distinct()
    )


def _compare_whole(least: float):
    """Similar rows of one matrix, by the product of its scaled rows with each other."""

    def compare(cells: pd.DataFrame) -> pd.DataFrame:
        rows, _, x = dense(cells)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        similarity = x @ x.T
        a, b = np.nonzero(np.triu(similarity >= least, 1))
        return pd.DataFrame(
            {"operand_id": cells["operand_id"].iloc[0], "row_a": rows[a], "row_b": rows[b], "similarity": np.minimum(similarity[a, b], 1.0)}
        )

    return compare


def similar_rows(cells: DataFrame, least: float = MIN_SIMILARITY, key_work: int = KEY_WORK, whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """All pairs of rows of a matrix whose cosine similarity is at least ``least``, which is above 0.

    ``cells`` (operand_id, i, j, v) holds each cell once, without zeros and
    values that are not finite. Returns (operand_id, row_a, row_b, similarity)
    with row_a < row_b. Every such pair is found, however common its columns
    are. One task compares the rows of a matrix with up to ``whole_rows`` of
    them, if it fits; others are compared over many tasks.
    """
    small, large = split_matrices(persist_cut(cells, "cells"), rows=whole_rows)
    found = small.groupBy("operand_id").applyInPandas(_compare_whole(least), "operand_id long, row_a long, row_b long, similarity double")
    return found if large.isEmpty() else found.union(_similar_in_large(large, least, key_work))


def _similar_in_large(cells: DataFrame, least: float, key_work: int) -> DataFrame:
    """The same for matrices of any size.

    Columns and groups of equal rows that form more than ``key_work`` pairs
    are split over several tasks.
    """
    scaled, same = _directions(cells)
    firsts = same.where("i = first").select("operand_id", "i")
    distinct = scaled.join(firsts, ["operand_id", "i"], "left_semi").withColumnRenamed("i", "row")
    vectors = persist_cut(_vectors(distinct), "unit_rows")
    shorter = vectors.select("operand_id", F.col("row").alias("a"), "j", F.col("x").alias("ax"))
    longer = vectors.select("operand_id", F.col("row").alias("b"), "j", F.col("x").alias("bx"))
    compared = (
        _candidates(vectors, least, key_work)
        .join(shorter, ["operand_id", "a"])
        .join(longer, ["operand_id", "b", "j"])
        .groupBy("operand_id", "a", "b")
        .agg(F.least(F.sum(F.col("ax") * F.col("bx")), F.lit(1.0)).alias("similarity"))
        .where(F.col("similarity") >= least)
    )
    itself = firsts.select("operand_id", F.col("i").alias("a"), F.col("i").alias("b"), F.lit(1.0).alias("similarity"))
    # From pairs of different rows to pairs of all rows.
    left = compared.unionByName(itself).join(same.select("operand_id", F.col("first").alias("a"), F.col("i").alias("_a")), ["operand_id", "a"])
    right = same.select("operand_id", F.col("first").alias("b"), F.col("i").alias("_b"))
    left, right, keys = split_hot_keys(persist_cut(left, "similar_rows"), right, ["operand_id", "b"], key_work, stored=True)
    return (
        left.join(right, keys)
        .where("a != b or _a < _b")
        .select("operand_id", F.least("_a", "_b").alias("row_a"), F.greatest("_a", "_b").alias("row_b"), "similarity")
    )
