"""The dominant pattern of sparse tensors: one weight for each index of each axis."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.whole import WHOLE_ENTRIES, split_tensors
from tessera.session import persist_cut

SWEEPS = 10


def _scaled(sums: DataFrame) -> DataFrame:
    """Sums by index as weights of Euclidean length 1 for each tensor, with their length before that."""
    strength = sums.groupBy("operand_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("strength"))
    weight = F.when(F.col("strength") > 0, F.col("weight") / F.col("strength")).otherwise(0.0)
    return sums.join(strength, "operand_id").select("operand_id", "idx", weight.alias("weight"), "strength")


def _patterns_whole(sweeps: int):
    """All sweeps over one tensor."""

    def find(entries: pd.DataFrame) -> pd.DataFrame:
        found = [np.unique(axis, return_inverse=True) for axis in np.stack(entries["coords"]).T]
        weights = [np.full(len(indices), len(indices) ** -0.5) for indices, _ in found]
        v, strength = entries["v"].to_numpy(), 0.0
        for _ in range(sweeps):
            for axis, (indices, at) in enumerate(found):
                terms = v
                for other, (_, place) in enumerate(found):
                    if other != axis:
                        terms = terms * weights[other][place]
                sums = np.bincount(at, terms, len(indices))
                strength = np.sqrt(np.sum(sums**2))
                weights[axis] = sums / strength if strength != 0 else 0 * sums
        parts = [
            pd.DataFrame({"axis": axis, "idx": indices, "weight": weights[axis] if strength != 0 else 0.0})
            for axis, (indices, _) in enumerate(found)
        ]
        every = pd.concat(parts) if parts else pd.DataFrame(columns=["axis", "idx", "weight"])
        return every.assign(operand_id=entries["operand_id"].iloc[0], strength=strength)

    return find


def dominant_patterns(entries: DataFrame, sweeps: int = SWEEPS, whole: int = WHOLE_ENTRIES) -> DataFrame:
    """Weights whose products best describe the values of each tensor.

    ``entries`` has (operand_id, coords, v) with finite values and each
    coordinate once. A sweep takes the axes in turn: an index's new weight is
    the sum of its entries, each times the weights of its other coordinates.
    Returns (operand_id, axis, idx, weight, strength), with the length of the
    last weights before they were scaled to 1. A tensor whose strength falls to
    0 keeps weights of 0 from then on.

    One task takes all steps of a tensor with up to ``whole`` entries.
    """
    small, large = split_tensors(persist_cut(entries.select("operand_id", "coords", "v"), "tensors"), whole)
    found = small.groupBy("operand_id").applyInPandas(_patterns_whole(sweeps), "operand_id long, axis int, idx long, weight double, strength double")
    return found if large.isEmpty() else found.union(_patterns_of_large(large, sweeps))


def _patterns_of_large(entries: DataFrame, sweeps: int) -> DataFrame:
    """The same for tensors of any size, which take each step together.

    A step's weights, one row for each index, are a written table, so a lost
    executor repeats one step at most.
    """
    entries = persist_cut(entries, "large_tensors")
    axes = entries.agg(F.max(F.size("coords"))).first()[0] or 0
    at = lambda axis: F.get("coords", F.lit(axis))
    weights = [
        persist_cut(
            _scaled(entries.where(F.size("coords") > k).groupBy("operand_id", at(k).alias("idx")).agg(F.lit(1.0).alias("weight"))), "weights"
        )
        for k in range(axes)
    ]
    for _ in range(sweeps):
        for axis in range(axes):
            terms = entries.where(F.size("coords") > axis).select("operand_id", "coords", F.col("v").alias("term"))
            for other, known in enumerate(weights):
                if other != axis:
                    known = known.select("operand_id", F.col("idx").alias("at"), "weight").alias("known")
                    on = (terms["operand_id"] == F.col("known.operand_id")) & (at(other) == F.col("at"))
                    # Tensors of a lower order lack the last axes.
                    terms = terms.join(known, on, "left").select(
                        terms["operand_id"], "coords", (F.col("term") * F.coalesce("weight", F.lit(1.0))).alias("term")
                    )
            sums = terms.groupBy("operand_id", at(axis).alias("idx")).agg(F.sum("term").alias("weight"))
            weights[axis] = persist_cut(_scaled(sums), "weights")
    if not weights:
        return entries.select("operand_id", F.lit(0).alias("axis"), F.lit(0).cast("long").alias("idx"), F.col("v").alias("weight"), F.col("v").alias("strength"))
    every = None
    for axis, known in enumerate(weights):
        part = known.select("operand_id", F.lit(axis).alias("axis"), "idx", "weight", "strength")
        every = part if every is None else every.union(part)
    last = F.max_by("strength", "axis").alias("strength")
    strength = every.groupBy("operand_id").agg(last)
    weight = F.when(F.col("strength") > 0, F.col("weight")).otherwise(0.0)
    return every.drop("strength").join(strength, "operand_id").select("operand_id", "axis", "idx", weight.alias("weight"), "strength")
