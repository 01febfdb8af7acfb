"""Sparse products as joins and grouped sums over many operand pairs at once.

A *pairs* table (left_id, right_id) says which products to form. Each
product is planned once for all pairs:

* the right operand's entries are tagged with the pairs they take part in
  (a join with the small pairs table, broadcast behind a size check);
* the left entries are joined to them on (left operand, inner index), so the
  shuffle key is the inner index, not the operand, and one large operand
  spreads over many tasks; an index that forms too many products is split;
* a grouped sum per result cell is combined map-side before its shuffle.

Inputs are stored rows: a coordinate stored twice takes part twice, so a
result is the sum over every stored copy (which matters for infinities:
25 * inf + (-12) * inf is NaN, while (25 - 12) * inf is not).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import bounded_broadcast, is_bounded, persist_cut

# Row pairs that one join key may form in one task; keys with more are split.
KEY_WORK = 20_000_000
# Row pairs that one task of a large join forms on average, and rows that it takes in.
TASK_WORK = 10_000_000
TASK_ROWS = 2_000_000


def checked_pairs(pairs: DataFrame) -> tuple[DataFrame, bool]:
    """The distinct pairs, broadcast when their count is within the bound.

    One size check covers both the pairs and the operand ids derived from
    them, which are never more numerous than twice the pairs.
    """
    # The pairs feed several branches of the product plan; written once as a
    # table, they are computed once and the size check reads the small table.
    distinct = persist_cut(pairs.select("left_id", "right_id").distinct(), "pairs")
    small = is_bounded(distinct)
    return (F.broadcast(distinct) if small else distinct), small


def matvec_keyed(matrix: DataFrame, vector: DataFrame, keys: list[str],
                 ids: DataFrame | None = None, key_work: int = KEY_WORK, stored: bool = False) -> DataFrame:
    """y = A x for vectors already tagged with their product keys.

    ``matrix``: (operand_id, i, j, v). ``vector``: keys..., ``_mat`` (the
    matrix operand it multiplies), ``j`` (its index) and ``_xv`` (its value).
    ``ids`` (column operand_id), when given, restricts the matrix rows before
    the shuffle; pass it broadcast-hinted when it is small. Columns forming
    more than ``key_work`` partial products are split (see :func:`split_hot_keys`,
    also for ``stored``).
    Returns keys..., i, v: one row per matrix row that meets a vector entry.
    """
    if ids is not None:
        matrix = matrix.join(ids, "operand_id", "left_semi")
    a = matrix.select(F.col("operand_id").alias("_mat"), "i", "j", F.col("v").alias("_av"))
    a, vector, join_keys = split_hot_keys(a, vector, ["_mat", "j"], key_work, stored, together="_mat")
    return (
        a.join(vector, join_keys, "inner")
        .groupBy(*keys, "i")
        .agg(F.sum(F.col("_av") * F.col("_xv")).alias("v"))
    )


def left_ids(pairs: DataFrame, small: bool) -> DataFrame:
    """The left operand ids of a pairs table, broadcast-hinted when ``small``."""
    ids = pairs.select(F.col("left_id").alias("operand_id")).distinct()
    return F.broadcast(ids) if small else ids


def matvec(pairs: DataFrame, matrix: DataFrame, vector: DataFrame,
           key_work: int = KEY_WORK) -> DataFrame:
    """Matrix-vector products for every (left_id, right_id) pair.

    ``matrix`` (operand_id, i, j, v) and ``vector`` (operand_id, i, v) are
    stored rows; zeros left in them take part. Returns
    (left_id, right_id, i, v); a row meeting no vector entry is absent.
    """
    p, small = checked_pairs(pairs)
    tagged = vector.join(p, vector["operand_id"] == p["right_id"], "inner").select(
        "left_id", "right_id", F.col("left_id").alias("_mat"), F.col("i").alias("j"),
        F.col("v").alias("_xv"),
    )
    return matvec_keyed(matrix, tagged, ["left_id", "right_id"], left_ids(p, small), key_work)


def split_hot_keys(left: DataFrame, right: DataFrame, keys: list[str], key_work: int = KEY_WORK, stored: bool = False,
                   task_work: int = TASK_WORK, together: str | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split join keys that would form more than ``key_work`` row pairs, and deal large joins to enough tasks.

    The row pairs of a key with l left and r right rows are a grid of l by r.
    It is cut into about l * r / key_work cells, as square as both sides allow:
    each left row takes one of the grid's rows and is copied to all its
    columns, each right row the other way round. So a key that is heavy on both
    sides costs few copies. Other keys keep one cell.

    Tasks would otherwise be sized by the bytes they read, which say little of
    the pairs they form. With more than ``task_work`` pairs or ``TASK_ROWS``
    rows in all, both sides are dealt to as many tasks as these limits need.
    Keys with the same value of ``together``, one of ``keys``, then go to as few
    tasks as possible: sums that they share are added up before a shuffle.

    Both sides are counted here and joined by the caller, so pass tables, not
    work to be done twice. Sides with hot keys are written first, unless they
    are ``stored`` already: rows then keep their cells if a task runs again.
    Returns both sides and the join keys to use; all are unchanged if no key is
    hot and the join is small.
    """
    # Keys are counted by their hash, which is shorter than some keys; two that share one are split together.
    group = F.col(together) if together else F.lit(0)
    own = [group.alias("_group"), F.xxhash64(*keys).alias("_hash")]
    rows = left.dropna(subset=keys).select(*own, F.lit(1).alias("_l"), F.lit(0).alias("_r")).union(
        right.dropna(subset=keys).select(*own, F.lit(0), F.lit(1))
    )
    counts = rows.groupBy("_group", "_hash").agg(*(F.sum(c).cast("double").alias(c) for c in ("_l", "_r")))
    pairs = F.col("_l") * F.col("_r")
    # One row for each hot key, and one for all others of a group.
    counts = counts.groupBy("_group", F.when(pairs > key_work, F.col("_hash")).alias("_hash")).agg(
        F.sum("_l").alias("_l"), F.sum("_r").alias("_r"), F.sum(pairs).alias("_pairs")
    )
    counts = persist_cut(counts.withColumn("_tasks", F.col("_pairs") / task_work + (F.col("_l") + F.col("_r")) / TASK_ROWS), "key_counts")

    hot = counts.where("_hash is not null")
    if not hot.isEmpty():
        if not stored:
            left, right = persist_cut(left, "left"), persist_cut(right, "right")
        cells = F.ceil(F.col("_pairs") / key_work)
        across = F.least(F.greatest(F.sqrt(cells * F.col("_r") / F.col("_l")), F.lit(1.0)), "_r")
        hot = hot.withColumn("_across", F.ceil(across).cast("int"))
        hot = bounded_broadcast(hot.select("_hash", F.least(F.ceil(cells / F.col("_across")), "_l").cast("int").alias("_down"), "_across"))
        left = _salted(left, keys, hot, "_row", "_down", "_column", "_across")
        right = _salted(right, keys, hot, "_column", "_across", "_row", "_down")
        keys = [*keys, "_row", "_column"]

    tasks = math.ceil(counts.agg(F.sum("_tasks")).first()[0] or 0)
    if tasks <= 1:
        return left, right, keys
    tasks = max(tasks, left.sparkSession.sparkContext.defaultParallelism)
    place = F.xxhash64(*keys)
    if together:
        # Several pieces for each task, so that tasks get about the same work.
        pieces = counts.groupBy(F.col("_group").alias(together)).agg(F.ceil(4 * F.sum("_tasks")).alias("_pieces")).where("_pieces > 1")
        pieces = bounded_broadcast(pieces)
        left, right = left.join(pieces, together, "left"), right.join(pieces, together, "left")
        place = F.xxhash64(together, F.pmod(place, F.coalesce("_pieces", F.lit(1))))
    task = F.pmod(place, F.lit(tasks)).cast("int")
    left, right = (side.withColumn("_task", task).drop("_pieces").repartitionById(tasks, F.col("_task")) for side in (left, right))
    return left, right, [*keys, "_task"]


def _salted(side: DataFrame, keys: list[str], hot: DataFrame, own: str, own_cells: str, other: str, other_cells: str) -> DataFrame:
    """``side`` with each row of a hot key in one of its ``own`` cells, copied to all of the ``other`` ones."""
    # Numbers spread equal rows too; stored rows get the same ones if a task runs again.
    place = F.pmod(F.xxhash64("_n"), F.coalesce(own_cells, F.lit(1))).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(other_cells, F.lit(1)) - 1))
    numbered = side.withColumns({"_n": F.monotonically_increasing_id(), "_hash": F.xxhash64(*keys)}).join(hot, "_hash", "left")
    return numbered.withColumn(own, place).withColumn(other, copies).drop("_n", "_hash", "_down", "_across")


def matmul(pairs: DataFrame, left: DataFrame, right: DataFrame,
           key_work: int = KEY_WORK) -> DataFrame:
    """Matrix-matrix products for every (left_id, right_id) pair.

    ``left`` and ``right`` are stored matrix rows (they may be the same
    table, for self-products). Returns (left_id, right_id, i, j, v); a cell
    that no pair of entries meets is absent, a cancelling sum stays 0.0.

    Inner indices that form more than ``key_work`` partial products are split
    before the shuffle, whichever side is heavy (see :func:`split_hot_keys`).
    """
    p, small = checked_pairs(pairs)
    b = right.join(p, right["operand_id"] == p["right_id"], "inner").select(
        "left_id", "right_id", F.col("i").alias("_k"), F.col("j").alias("_j"),
        F.col("v").alias("_bv"),
    )
    a = left.join(left_ids(p, small), "operand_id", "left_semi").select(
        F.col("operand_id").alias("left_id"), "i", F.col("j").alias("_k"), F.col("v").alias("_av")
    )
    a, b, keys = split_hot_keys(a, b, ["left_id", "_k"], key_work, together="left_id")
    return (
        a.join(b, keys, "inner")
        .groupBy("left_id", "right_id", "i", F.col("_j").alias("j"))
        .agg(F.sum(F.col("_av") * F.col("_bv")).alias("v"))
    )


def hadamard(pairs: DataFrame, left: DataFrame, right: DataFrame,
             key_work: int = KEY_WORK) -> DataFrame:
    """Element-wise tensor products for every (left_id, right_id) pair.

    ``left`` and ``right`` are valid tensor rows (operand_id, coords, v),
    not summed: a coordinate stored m times on the left and n times on the
    right gives m * n rows. Returns (left_id, right_id, coords, v).
    """
    p, small = checked_pairs(pairs)
    u = right.join(p, right["operand_id"] == p["right_id"], "inner").select(
        "left_id", "right_id", "coords", F.col("v").alias("_uv")
    )
    t = left.join(left_ids(p, small), "operand_id", "left_semi").select(
        F.col("operand_id").alias("left_id"), "coords", F.col("v").alias("_tv")
    )
    t, u, keys = split_hot_keys(t, u, ["left_id", "coords"], key_work)
    return t.join(u, keys, "inner").select(
        "left_id", "right_id", "coords", (F.col("_tv") * F.col("_uv")).alias("v")
    )


def join_fanout(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Partial products a matrix product's join forms, and its heaviest inner index.

    ``left`` and ``right`` are stored matrix rows (not summed). For inner
    index k: left_k = left rows with j = k, right_k = right rows with i = k.
    Returns (left_id, right_id, partial_products, heavy_k, heavy_share).
    """
    p, _ = checked_pairs(pairs)
    left_k = left.groupBy("operand_id", F.col("j").alias("k")).agg(F.count("*").alias("_lk"))
    right_k = right.groupBy("operand_id", F.col("i").alias("k")).agg(F.count("*").alias("_rk"))
    r = right_k.join(p, right_k["operand_id"] == p["right_id"], "inner").select(
        "left_id", "right_id", "k", "_rk"
    )
    lk = left_k.select(F.col("operand_id").alias("left_id"), "k", "_lk")
    per_k = lk.join(r, ["left_id", "k"], "inner").withColumn(
        "_pp", F.col("_lk") * F.col("_rk")
    )
    agg = per_k.groupBy("left_id", "right_id").agg(
        F.sum("_pp").alias("partial_products"),
        # Largest product first, then smallest k.
        F.max(F.struct(F.col("_pp"), (-F.col("k")).alias("_neg_k"))).alias("_top"),
    )
    return pairs.select("left_id", "right_id").distinct().join(
        agg, ["left_id", "right_id"], "left"
    ).select(
        "left_id",
        "right_id",
        F.coalesce(F.col("partial_products"), F.lit(0)).cast("bigint").alias("partial_products"),
        F.when(F.col("partial_products") > 0, -F.col("_top._neg_k")).alias("heavy_k"),
        F.when(
            F.col("partial_products") > 0, F.col("_top._pp") / F.col("partial_products")
        ).alias("heavy_share"),
    )
