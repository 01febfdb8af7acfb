"""Solutions of sparse lower triangular systems, all systems at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.products import split_hot_keys
from tessera.session import bounded_broadcast, persist_cut, work_path

# Neighbouring rows that one task solves together: at most half the square of this many entries.
BLOCK_ROWS = 512


def _solve_block(rows: F.Column) -> F.Column:
    """The values of a block's rows in order; null where one that is needed is not known yet."""

    def with_next(x, row):
        # A missing value makes the sum null, and with it every value that depends on it.
        left = F.aggregate(row.terms, row.r, lambda r, term: r - term.v * F.get(x, term.at))
        return F.concat(x, F.array(F.when(row.waits == 0, left / row.d)))

    return F.aggregate(rows, F.slice(F.array(F.lit(None).cast("double")), 1, 0), with_next)


def every_index(sizes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(left_id, block, i): every row index of matrices of ``sizes`` (left_id, n), dealt out in blocks."""
    first = F.col("block") * block_rows
    last_block = F.floor((F.col("n") - 1) / block_rows)
    return (
        sizes.where("n > 0")
        .select("left_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
        .repartition("left_id", "block")
        .select("left_id", "block", F.explode(F.sequence(first, F.least(first + block_rows, "n") - 1)).alias("i"))
    )


def solve_lower(systems: DataFrame, entries: DataFrame, vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """x with L x = b for every system: (left_id, right_id, i, x), a row for each i from 0 to n - 1.

    ``systems`` has distinct (left_id, right_id, n): matrix, right side and
    size. ``entries`` (operand_id, i, j, v) and ``vectors`` (operand_id, i, v)
    hold finite values with indices from 0 to n - 1, each place once; absent
    ones are 0, and entries above the diagonal are not read. A matrix with a
    zero on its diagonal gives each of its systems one row instead: the
    smallest such i, with x null.

    A step solves every row whose earlier values are known, also those that
    become known within its block, and then takes the new values out of the
    right sides of later blocks. So there are no more steps than blocks in the
    largest matrix, and fewer where rows depend on few others. Each step reads
    and writes only blocks that are not finished.
    """
    block = lambda index: F.floor(F.col(index) / block_rows)
    systems = persist_cut(systems.select("left_id", "right_id", "n"), "systems")
    entries = entries.withColumnRenamed("operand_id", "left_id").where("j <= i")
    sizes = systems.select("left_id", "n").distinct()
    indices = every_index(sizes, block_rows)
    near = block("i") == block("j")
    own = entries.groupBy("left_id", "i").agg(
        F.sum(F.when(F.col("i") == F.col("j"), F.col("v"))).alias("d"),
        F.collect_list(F.when(near & (F.col("j") < F.col("i")), F.struct((F.col("j") % block_rows).cast("int").alias("at"), "v"))).alias("terms"),
        F.count(F.when(~near, 1)).alias("waits"),
    )
    none = F.array().cast("array<struct<at:int,v:double>>")
    rows = persist_cut(
        indices.join(own, ["left_id", "i"], "left").select(
            "left_id", "block", "i", F.coalesce("d", F.lit(0.0)).alias("d"), F.coalesce("terms", none).alias("terms"), F.coalesce("waits", F.lit(0)).alias("waits")
        ),
        "rows",
    )
    far = persist_cut(entries.where(~near).select("left_id", F.col("i").alias("to"), F.col("j").alias("i"), "v"), "far-entries")

    singular = persist_cut(rows.where("d = 0").groupBy("left_id").agg(F.min("i").alias("i")), "singular")
    unsolved = systems.join(singular, "left_id").select("left_id", "right_id", "i", F.lit(None).cast("double").alias("x"))

    solvable = bounded_broadcast(systems.join(singular, "left_id", "left_anti").select("left_id", "right_id"))
    b = vectors.select(F.col("operand_id").alias("right_id"), "i", F.col("v").alias("b"))
    state = rows.join(solvable, "left_id").join(b, ["right_id", "i"], "left").select(
        "left_id", "right_id", "block", "i", F.coalesce("b", F.lit(0.0)).alias("r"), "waits", F.lit(False).alias("known")
    )
    folder, step, spark = work_path(systems.sparkSession, "solution"), 0, systems.sparkSession
    while True:
        whole = (
            state.join(rows.select("left_id", "i", "d", "terms"), ["left_id", "i"])
            .groupBy("left_id", "right_id", "block")
            .agg(F.sort_array(F.collect_list(F.struct("i", "r", "waits", "known", "d", "terms"))).alias("rows"))
            .withColumn("x", _solve_block(F.col("rows")))
            .withColumn("finished", F.forall("x", lambda x: x.isNotNull()))
            .select("left_id", "right_id", "block", "finished", F.explode(F.arrays_zip("rows", "x")).alias("row"))
        )
        whole.select("left_id", "right_id", "block", "finished", "row.rows.i", "row.rows.r", "row.rows.waits", "row.rows.known", "row.x").write.parquet(
            f"{folder}/step={step}"
        )
        done = spark.read.parquet(f"{folder}/step={step}")
        open_rows = done.where("not finished")
        if open_rows.isEmpty():
            solved = spark.read.parquet(folder).where("finished").select("left_id", "right_id", "i", "x")
            return solved.union(unsolved)
        new = done.where("not known and x is not null").select("left_id", "right_id", "i", "x")
        left, right, keys = split_hot_keys(far, new, ["left_id", "i"], stored=True)
        taken = left.join(right, keys).groupBy("left_id", "right_id", F.col("to").alias("i")).agg(
            F.sum(F.col("v") * F.col("x")).alias("taken"), F.count("*").alias("arrived")
        )
        state = open_rows.join(taken, ["left_id", "right_id", "i"], "left").select(
            "left_id", "right_id", "block", "i",
            (F.col("r") - F.coalesce("taken", F.lit(0.0))).alias("r"),
            (F.col("waits") - F.coalesce("arrived", F.lit(0))).alias("waits"),
            F.col("x").isNotNull().alias("known"),
        )
        step += 1
