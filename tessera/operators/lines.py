"""Gap-free line numbers for landed text, computed without a global sort.

A text operand may span many files and one operand may hold a large share
of all lines, so numbering cannot run as one window over the operand.
Instead each line falls into a *block*: its operand, its file and a slice of
byte offsets of fixed width. Blocks are bounded in bytes, so numbering
inside a block is a bounded sort. The only operand-wide step is a running
sum over the per-block line counts, a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each block covers 2**BLOCK_BITS bytes of one file (16 MiB).
BLOCK_BITS = 24

LINE_KEY = ["operand_id", "file_name", "byte_offset"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (operand_id, file_name, byte_offset); repeated deliveries once."""
    return lines.distinct()  # rows with equal keys are copies, and a plain distinct needs no sort


def number_lines(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Number the distinct lines of each operand 0, 1, 2, ... in file order.

    ``lines`` has at least operand_id, file_name, byte_offset (and usually
    line). Order is file_name (binary string order), then byte_offset.
    Repeated deliveries of a line count once. Returns the distinct lines with
    an extra ``line_no`` column.

    Plan: one shuffle on (operand, file, block) with a sort inside each
    bounded block; a count of distinct offsets per block, which needs no text
    and no sort; an operand-wide running sum over that small table; and a join
    of block offsets back to the lines.
    """
    blocked = lines.withColumn("_block", F.shiftright(F.col("byte_offset"), block_bits))
    in_block = Window.partitionBy("operand_id", "file_name", "_block").orderBy("byte_offset")
    # Repeated deliveries are copies: keep the first row of each byte offset and
    # number offsets densely inside the block, in one sort.
    ranked = (
        blocked.withColumn("_prev", F.lag("byte_offset").over(in_block))
        .withColumn("_rank", F.dense_rank().over(in_block))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("byte_offset")))
        .drop("_prev")
    )
    sizes = blocked.groupBy("operand_id", "file_name", "_block").agg(F.count_distinct("byte_offset").alias("_n"))
    operand_order = Window.partitionBy("operand_id").orderBy("file_name", "_block")
    starts = sizes.select(
        "operand_id",
        "file_name",
        "_block",
        (F.sum("_n").over(operand_order.rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    ).fillna(0, subset=["_start"])
    # ``ranked`` is already partitioned on the block key, so only the small
    # block table moves; adaptive execution broadcasts it when it is small.
    numbered = ranked.join(starts, ["operand_id", "file_name", "_block"], "inner")
    return numbered.withColumn(
        "line_no", (F.col("_start") + F.col("_rank") - F.lit(1)).cast("bigint")
    ).drop("_block", "_rank", "_start")
