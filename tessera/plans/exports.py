"""Exports of coordinate matrices as text, one folder per operand.

Lines are built with Spark string expressions (see
:mod:`tessera.functions.formatting`) and written by every task in
parallel with ``DataFrame.write.text``; nothing passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import with_entry_line, with_triplet_line
from tessera.operators.entries import valid_matrix_rows
from tessera.session import work_path
from tessera.sources import matrix_market
from tessera.sources.tables import Tables


def write_lines(rows: DataFrame, keys: list[str], out: str, with_line: Callable[[DataFrame], DataFrame] = with_entry_line) -> None:
    """Write each row of ``rows`` as a line of text, in one folder under ``out`` for each value of ``keys``.

    Rows are dealt by ranges of the keys first. So a folder gets one file, or
    a few if its rows fill several tasks, and not one from every task. ``rows``
    is read twice, so pass a table.
    """
    dealt = rows.withColumn("_place", F.monotonically_increasing_id()).repartitionByRange(*keys, "_place").drop("_place")
    with_line(dealt).select(*keys, "line").write.mode("errorifexists").partitionBy(*keys).text(out)


def _read_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines under ``out/operand_id=<id>/`` as (operand_id, line)."""
    back = spark.read.option("basePath", out).text(out)
    return back.select(F.col("operand_id").cast("bigint").alias("operand_id"), F.col("value").alias("line"))


def export_entries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every stored matrix entry as an ``(i, j) -> v`` line, one folder per operand."""
    out = out or work_path(spark, "export_entries")
    write_lines(valid_matrix_rows(Tables(spark, folder).matrix_entries), ["operand_id"], out)
    return _read_lines(spark, out)


def export_triplets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every stored matrix entry as an ``i j v`` line the triplet reader loads back."""
    out = out or work_path(spark, "export_triplets")
    write_lines(valid_matrix_rows(Tables(spark, folder).matrix_entries), ["operand_id"], out, with_triplet_line)
    return _read_lines(spark, out)


def matrix_market_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every coordinate matrix as a Matrix Market file, and load the files back.

    Files lie under ``<out>/files``. Entries that the format can't hold (no
    value, or an index that is missing or negative) are set aside under
    ``<out>/set_aside``. Returns (operand_id, n_rows, n_cols, i, j, v).
    """
    out = out or work_path(spark, "matrix_market")
    t = Tables(spark, folder)
    entries = matrix_market.fits(t.matrix_entries.select("operand_id", "i", "j", "v"))
    entries.where("not fits").drop("fits").write.parquet(f"{out}/set_aside")
    matrix_market.write(entries.where("fits").drop("fits"), t.operands.select("operand_id", "n_rows", "n_cols"), f"{out}/files")
    return matrix_market.read(spark, f"{out}/files")


# Reference SQL (DuckDB) over the tables as views, used to test the job above.
MATRIX_MARKET_FILES_SQL = """
SELECT m.operand_id, greatest(any_value(n_rows) OVER w, max(i) OVER w + 1), greatest(any_value(n_cols) OVER w, max(j) OVER w + 1), i, j, v
FROM matrix_entries m LEFT JOIN operands USING (operand_id) WHERE i >= 0 AND j >= 0 AND v IS NOT NULL
WINDOW w AS (PARTITION BY m.operand_id)
"""
