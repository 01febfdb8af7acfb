"""Contraction of several sparse tensors that share axes, in an order chosen by their sizes.

A tensor is a DataFrame with one column for each axis and a value ``v``; equal
coordinates add up. Two tensors are joined on the axes that both have, and the
product is summed over those that nothing else needs, before the next join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class _Tensor:
    rows: DataFrame
    size: float
    distinct: dict[str, float]  # by axis, roughly


def _measured(rows: DataFrame) -> _Tensor:
    axes = [c for c in rows.columns if c != "v"]
    found = rows.agg(F.count("*").alias("v"), *(F.approx_count_distinct(c).alias(c) for c in axes)).first()
    return _Tensor(rows, found.v, {c: max(found[c], 1) for c in axes})


def _products(a: _Tensor, b: _Tensor) -> float:
    """About how many pairs of entries the join of two tensors forms."""
    shared = a.distinct.keys() & b.distinct.keys()
    return a.size * b.size / prod(max(a.distinct[c], b.distinct[c]) for c in shared)


def contract(tensors: Sequence[DataFrame], keep: Sequence[str]) -> DataFrame:
    """The product of all tensors, summed over every axis but those to ``keep``.

    Returns (*keep, v): one row for each combination that has an entry in all
    tensors. Each step joins the two tensors that form the fewest products;
    tensors without a common axis are joined only if no others are left.
    Entries with a null coordinate or value are absent.
    """
    left = [_measured(t.dropna()) for t in tensors]
    while len(left) > 1:
        pairs = sorted(
            combinations(range(len(left)), 2),
            key=lambda p: (left[p[0]].distinct.keys().isdisjoint(left[p[1]].distinct), _products(left[p[0]], left[p[1]])),
        )
        a, b = (left[k] for k in pairs[0])
        others = [t for k, t in enumerate(left) if k not in pairs[0]]
        shared = [c for c in a.distinct if c in b.distinct]
        needed = [c for c in {**a.distinct, **b.distinct} if c in keep or any(c in t.distinct for t in others)]
        right = b.rows.withColumnRenamed("v", "_v")
        joined = a.rows.join(right, shared) if shared else a.rows.crossJoin(right)
        rows = joined.groupBy(*needed).agg(F.sum(F.col("v") * F.col("_v")).alias("v"))
        distinct = {c: min(t.distinct[c] for t in (a, b) if c in t.distinct) for c in needed}
        left = [*others, _Tensor(rows, min(_products(a, b), prod(distinct.values())), distinct)]
    return left[0].rows.groupBy(*keep).agg(F.sum("v").alias("v"))
