"""Packing documents into fixed-length training sequences.

Documents longer than a sequence are cut at its length; what remains of each
is a cutting-stock problem: how to fill sequences with the remainders at hand.
It is solved on the histogram of their lengths, which has one entry for each
length however many documents there are. A linear program weighs patterns of
lengths, a knapsack finds the pattern worth adding next, and the rounded
pattern counts are dealt out to the documents by their rank in length order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import TokenIds, vocabulary_file
from tessera.session import persist_cut

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
# Lengths are planned in classes of so many tokens, each document taken at its class's upper end.
CLASS_TOKENS = 8
_MAX_STEPS = 5_000
# The program is solved when no better solution could save more than this share of sequences, or a whole one.
_GAP = 5e-4

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


@cache
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def token_pieces(
    docs: DataFrame, vocabulary: str, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's token ids, cut at the sequence length; the last piece may be shorter."""
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
    width = 4 * SEQUENCE_TOKENS

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _token_ids(vocabulary)
        schema = pa.schema(
            [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")] + [("ids", pa.binary())]
        )
        for part in parts:
            rows = []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids = encode(text.as_py() or "") + end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    crc = zlib.crc32(piece)
                    rows.append((doc, at // 4, len(piece) // 4, crc, len(ids) // 4, piece if with_ids else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(batches, _PIECE)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable pattern that fits: an unbounded knapsack over the size classes."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for space in range(1, capacity + 1):
        value[space] = value[space - 1]
        if n := fitting[space]:
            worth = value[space - sizes[:n]] + prices[:n]
            best = int(worth.argmax())
            if worth[best] > value[space] + 1e-12:
                value[space], choice[space] = worth[best], best
    pattern, space = np.zeros(len(sizes)), capacity
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[choice[space]] += 1
            space -= sizes[choice[space]]
    return pattern


def weigh_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The linear program's patterns (one for each column) and how often to use each.

    Column generation: the simplex method starts from patterns of one size
    each; the dual prices of the sizes are given to a knapsack, whose pattern
    enters the basis until none is worth more than the sequence it takes.
    """
    patterns = np.diag((capacity // sizes).astype(float))
    if not len(sizes):
        return patterns, demand
    inverse = np.diag(1 / np.diag(patterns))
    for _ in range(_MAX_STEPS):
        prices = inverse.sum(axis=0)
        entering = _best_pattern(prices, sizes, capacity)
        # Prices divided by the best pattern's worth are a feasible dual, hence a bound from below.
        worth = (prices * entering).sum()
        if worth <= 1 + _GAP or (prices * demand).sum() * (1 - 1 / worth) < 1:
            break
        times, change = (inverse * demand).sum(axis=1), (inverse * entering).sum(axis=1)
        rising = change > 1e-9
        leaving = int(np.where(rising, times / np.where(rising, change, 1), np.inf).argmin())
        patterns[:, leaving] = entering
        row = inverse[leaving] / change[leaving]
        inverse = inverse - np.outer(change, row)
        inverse[leaving] = row
    return patterns, np.maximum((inverse * demand).sum(axis=1), 0)


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Which ranks go to which sequence, for pieces ranked by length from 0.

    ``counts`` has the number of pieces by length. Returns rows (class, first
    rank, last rank, pieces in each sequence, first sequence) and the number of
    sequences. What rounding leaves over is packed by best fit, longest first.
    """
    lengths = sorted(counts)
    classes = sorted({-(-n // CLASS_TOKENS) for n in lengths})
    demand = {k: 0 for k in classes}
    for n in lengths:
        demand[-(-n // CLASS_TOKENS)] += counts[n]
    patterns, times = weigh_patterns(
        np.array(classes, dtype=int), np.array([demand[k] for k in classes], dtype=float), capacity // CLASS_TOKENS
    )
    next_rank, end = {}, 0
    for k in classes:
        next_rank[k], end = end, end + demand[k]
    stop = {k: next_rank[k] + demand[k] for k in classes}
    rows, sequences = [], 0
    for pattern, uses in zip(patterns.T, np.floor(times + 1e-6).astype(int)):
        here = [(k, int(n)) for k, n in zip(classes, pattern) if n]
        uses = min([int(uses), *((stop[k] - next_rank[k]) // n for k, n in here)])
        if uses:
            for k, n in here:
                rows.append((k, next_rank[k], next_rank[k] + n * uses - 1, n, sequences))
                next_rank[k] += n * uses
            sequences += uses
    first = np.cumsum([0, *(counts[n] for n in lengths)])
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for k in reversed(classes):
        for rank in range(stop[k] - 1, next_rank[k] - 1, -1):
            length = lengths[np.searchsorted(first, rank, side="right") - 1]
            space = next((s for s in range(length, capacity + 1) if room[s]), None)
            if space is None:
                sequence, space = sequences, capacity
                sequences += 1
            else:
                sequence = room[space].pop()
            room[space - length].append(sequence)
            rows.append((k, rank, rank, 1, sequence))
    return rows, sequences


def pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``SEQUENCE_TOKENS`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32 (of its little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id and offset (its place there), and with ``with_ids`` the ids
    themselves as bytes. Every document ends with token ``END_OF_TEXT``, so a
    null or empty text is one token. Repeated rows are packed as often as they
    occur. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, vocabulary or vocabulary_file(), with_ids, id_col, text_col)
    pieces = persist_cut(pieces.withColumn("place", F.monotonically_increasing_id()), "pieces")
    whole, rest = pieces.where(F.col("length") == SEQUENCE_TOKENS), pieces.where(F.col("length") < SEQUENCE_TOKENS)
    counts = {r.length: r["count"] for r in rest.groupBy("length").count().collect()}  # one row for each length
    rows, sequences = plan(counts)
    slots = spark.createDataFrame(rows, "class long, first long, last long, each long, sequence long")

    # The rank in length order: places count up within a task, tasks follow each other in that order.
    ranked = persist_cut(
        rest.repartitionByRange("length", "place")
        .sortWithinPartitions("length", "place")
        .withColumn("place", F.monotonically_increasing_id()),
        "ranked",
    ).withColumn("task", F.shiftright("place", 33))
    tasks = ranked.groupBy("task").count()
    before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("task", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each task
    ranked = ranked.join(F.broadcast(tasks), "task").select(
        "*",
        (F.col("before") + F.col("place") - F.shiftleft("task", 33)).alias("rank"),
        F.ceil(F.col("length") / CLASS_TOKENS).alias("class"),
    )
    dealt = (
        ranked.join(F.broadcast(slots), "class")
        .where("rank between first and last")
        .withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    )
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    filled = dealt.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    alone = whole.withColumn("sequence_id", F.col("place") + sequences).withColumn("offset", F.lit(0).cast("long"))
    return alone.select(columns).union(filled.select(columns))
