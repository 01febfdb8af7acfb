"""Least squares over sparse equations, with a small penalty that makes the answer unique.

Conjugate gradients, scaled by each unknown's own weight, need two
matrix-vector products for each step: one number for each equation, and from
these one for each unknown. A step's vectors are a written table, and only
their sums reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import persist_cut

MAX_STEPS = 1_000
# Most unknowns of which every task may hold two numbers each: about 320 MB.
HELD_UNKNOWNS = 20_000_000
# Unknowns in one row of a written vector.
PIECE = 50_000
_DOTS = {"rr": "r * r / d", "rq": "r * q / d", "qq": "q * q / d", "pq": "p * q", "left": "r * r"}


def solve(cells: DataFrame, tolerance: float, held: int = HELD_UNKNOWNS) -> DataFrame:
    """(j, x) that makes the squares of t[i] - sum of v * x[j], plus those of x, smallest in sum.

    ``cells`` (i, j, v, t) has each place (i, j) once and the same t in all
    cells of an equation i; it is read several times, so pass a table. No x is
    off by more than ``tolerance``: the penalty keeps the error below what is
    left of the equations. Up to ``held`` unknowns, every task works out whole
    equations by itself and cells stay where they lie; beyond, each step joins
    the cells with the vectors.
    """
    start = persist_cut(
        cells.groupBy("j").agg((F.sum(F.col("v") * F.col("v")) + 1).alias("d"), F.sum(F.col("v") * F.col("t")).alias("r")), "unknowns"
    )
    unknowns = start.count()
    if not unknowns:
        return start.select("j", F.col("r").alias("x"))
    return _solve_held(cells, start, unknowns, tolerance) if unknowns <= held else _solve_spread(cells, start, tolerance)


def _turn(dots: dict[str, float], tolerance: float) -> tuple[float, float] | None:
    """How far to go along the last direction and how much of it to keep in the next one, or None when solved."""
    if not dots["rr"] or dots["left"] <= tolerance**2:
        return None
    step = dots["rr"] / dots["pq"]
    return step, max(0.0, dots["rr"] - 2 * step * dots["rq"] + step * step * dots["qq"]) / dots["rr"]


def _solve_spread(a: DataFrame, start: DataFrame, tolerance: float) -> DataFrame:
    state = persist_cut(start.select("j", "d", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("d")).alias("p")), "vectors")
    for _ in range(MAX_STEPS):
        by_row = a.join(state.select("j", "p"), "j").groupBy("i").agg(F.sum(F.col("v") * F.col("p")).alias("y"))
        by_column = a.join(by_row, "i").groupBy("j").agg(F.sum(F.col("v") * F.col("y")).alias("q"))
        state = persist_cut(state.join(by_column, "j").withColumn("q", F.col("q") + F.col("p")), "vectors")
        turn = _turn(state.agg(*(F.sum(F.expr(e)).alias(name) for name, e in _DOTS.items())).first().asDict(), tolerance)
        if turn is None:
            return state.select("j", "x")
        left = F.col("r") - turn[0] * F.col("q")
        state = state.select(
            "j", "d", (F.col("x") + turn[0] * F.col("p")).alias("x"), left.alias("r"), (left / F.col("d") + turn[1] * F.col("p")).alias("p")
        )
    raise ArithmeticError(f"not solved after {MAX_STEPS} steps")


def _solve_held(a: DataFrame, start: DataFrame, unknowns: int, tolerance: float) -> DataFrame:
    # An unknown's place in a vector: its piece, and where it stands there.
    piece = F.pmod(F.xxhash64("j"), F.lit(math.ceil(unknowns / PIECE))).cast("int").alias("piece")
    at = (F.row_number().over(Window.partitionBy("piece").orderBy("j")) - 1).alias("at")
    places = persist_cut(start.select("*", piece).select("*", at), "places")
    pieces, width = places.agg(F.max("piece") + 1, F.max("at") + 1).first()
    place = (F.col("piece") * width + F.col("at")).alias("at")
    rows = a.join(places.select("j", place), "j").groupBy("i").agg(F.collect_list(F.struct("at", "v")).alias("cells"))
    rows = rows.select("cells.at", "cells.v").mapInArrow(_packed, "lengths binary, at binary, v binary")
    rows = persist_cut(rows, "equations").coalesce(a.sparkSession.sparkContext.defaultParallelism)

    state = places.groupBy("piece").agg(F.sort_array(F.collect_list(F.struct("at", "d", "r"))).alias("c"))
    none = F.transform("c", lambda _: F.lit(0.0))
    state = persist_cut(state.select("piece", "c.d", none.alias("x"), "c.r", none.alias("p"), none.alias("q")), "vectors")
    columns = ", ".join(f"{c} array<double>" for c in "dxrpq") + ", " + ", ".join(f"{name} double" for name in _DOTS)
    turn = (0.0, 0.0)
    for _ in range(MAX_STEPS):
        sums = rows.mapInArrow(_products(state.inputFiles(), pieces, width, turn), "piece int, q array<double>")
        moved = sums.groupBy("piece").cogroup(state.select("piece", *"dxrpq").groupBy("piece"))
        state = persist_cut(moved.applyInPandas(_next_vectors(turn), f"piece int, {columns}"), "vectors")
        turn = _turn(state.agg(*(F.sum(name).alias(name) for name in _DOTS)).first().asDict(), tolerance)
        if turn is None:
            return state.select("piece", F.posexplode("x").alias("at", "x")).join(places, ["piece", "at"]).select("j", "x")
    raise ArithmeticError(f"not solved after {MAX_STEPS} steps")


def _moved(d: np.ndarray, r: np.ndarray, p: np.ndarray, q: np.ndarray, turn: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """What is left of the equations after a step, and the next direction."""
    r = r - turn[0] * q
    return r, r / d + turn[1] * p


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many equations in one row, as bytes: every step reads them, and cells one by one would take most of its time."""
    for batch in batches:
        if batch.num_rows:
            at, v = (batch[c].flatten().to_numpy() for c in ("at", "v"))
            parts = batch["at"].value_lengths().to_numpy().astype("int32"), at.astype("int32"), v
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], "binary") for x in parts], names=["lengths", "at", "v"])


def _products(files: list[str], pieces: int, width: int, turn: tuple[float, float]):
    """Each task's share in the product of the equations, taken both ways, with the next direction."""

    def direction() -> np.ndarray:
        from pyarrow import parquet
        from pyarrow.fs import FileSystem

        p = np.zeros(pieces * width)
        for uri in files:
            store, name = FileSystem.from_uri(uri)
            with store.open_input_file(name) as file:
                for batch in parquet.ParquetFile(file).iter_batches(batch_size=16, columns=["piece", *"drpq"]):
                    for k, *vectors in zip(batch["piece"].to_pylist(), *(batch[c] for c in "drpq")):
                        part = _moved(*(x.values.to_numpy() for x in vectors), turn)[1]
                        p[k * width : k * width + len(part)] = part
        return p

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = None
        for batch in batches:
            for packed in zip(*(batch[c] for c in ("lengths", "at", "v"))):
                if p is None:
                    p = direction()
                    q = np.zeros(len(p))
                lengths, at, v = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(packed, ("int32", "int32", "float64")))
                y = np.add.reduceat(v * p[at], np.cumsum(lengths) - lengths)
                np.add.at(q, at, v * np.repeat(y, lengths))
        for k in range(pieces if p is not None else 0):
            part = pa.ListArray.from_arrays(pa.array([0, width], "int32"), pa.array(q[k * width : (k + 1) * width]))
            yield pa.RecordBatch.from_arrays([pa.array([k], "int32"), part], names=["piece", "q"])

    return products


def _next_vectors(turn: tuple[float, float]):
    """One piece of all vectors after a step, with the product of the new direction and its part in all sums."""

    def move(sums: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        if state.empty:  # a piece without unknowns
            return pd.DataFrame(columns=["piece", *"dxrpq", *_DOTS])
        d, x, r, p, q = (state[c].iloc[0] for c in "dxrpq")
        x = x + turn[0] * p
        r, p = _moved(d, r, p, q, turn)
        q = sum(part[: len(p)] for part in sums["q"]) + p
        dots = {"rr": r @ (r / d), "rq": r @ (q / d), "qq": q @ (q / d), "pq": p @ q, "left": r @ r}
        return pd.DataFrame({"piece": state["piece"], "d": [d], "x": [x], "r": [r], "p": [p], "q": [q], **dots})

    return move
