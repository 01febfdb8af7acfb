"""Matrix Market files: coordinate matrices as text that other tools read too.

A file starts with a banner and comments, then a line with the numbers of rows,
columns and entries, then one line for each entry with indices from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import with_triplet_line
from tessera.functions.tokens import numeric_value, tokens, whole_value
from tessera.session import persist_cut

BANNER = "%%MatrixMarket matrix coordinate real general"


def fits(entries: DataFrame) -> DataFrame:
    """``entries`` with ``fits``: whether the format can hold the entry. It needs a value and indices from 0."""
    return entries.withColumn("fits", F.coalesce(F.expr("i >= 0 and j >= 0 and v is not null"), F.lit(False)))


def write(entries: DataFrame, shapes: DataFrame, path: str) -> None:
    """Write one file for each matrix of ``entries`` (operand_id, i, j, v), in the folder ``operand_id=<id>`` of ``path``.

    ``shapes`` has (operand_id, n_rows, n_cols), null where unknown; a size
    grows to hold all entries. Repeated entries stay. One task writes a file,
    line by line.
    """
    last = entries.groupBy("operand_id").agg(F.max("i").alias("i"), F.max("j").alias("j"), F.count("*").alias("n"))
    sizes = last.join(shapes, "operand_id", "left").select(
        "operand_id",
        F.concat_ws(" ", *(c.cast("string") for c in (F.greatest("n_rows", F.col("i") + 1), F.greatest("n_cols", F.col("j") + 1), F.col("n")))).alias("line"),
    )
    head = sizes.select("operand_id", F.posexplode(F.array(F.lit(BANNER), "line")).alias("part", "line"))
    counted = entries.select("operand_id", (F.col("i") + 1).alias("i"), (F.col("j") + 1).alias("j"), "v")
    lines = head.union(with_triplet_line(counted).select("operand_id", F.lit(2), "line"))
    order = ["operand_id", "part"]
    lines.repartition("operand_id").sortWithinPartitions(*order).select("operand_id", "line").write.partitionBy("operand_id").text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The entries of all files under ``path``: (operand_id, n_rows, n_cols, i, j, v), with the sizes as written.

    Large files are split between tasks. The first line that is no comment has
    the sizes, whichever task reads it.
    """
    scan = spark.read.schema("value string, operand_id bigint").text(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line")).alias("place")
    part = tokens(F.col("value"))
    rows = persist_cut(
        scan.where("value not like '\\%%' and trim(value) != ''")
        .select("operand_id", F.col("_metadata.file_path").alias("file"), place, part.alias("part"))
        .select("operand_id", "file", "place", *(whole_value(F.get("part", F.lit(k))).alias(c) for k, c in enumerate("ij")), numeric_value(F.get("part", F.lit(2))).alias("v")),
        "entries",
    )
    first = rows.groupBy("file").agg(F.min(F.struct("place", "i", "j")).alias("size"))
    return (
        rows.join(first, "file")
        .where(F.col("place") != F.col("size.place"))
        .select("operand_id", F.col("size.i").alias("n_rows"), F.col("size.j").alias("n_cols"), (F.col("i") - 1).alias("i"), (F.col("j") - 1).alias("j"), "v")
    )
