"""Degree statistics of coordinate matrices: how entries spread over rows and columns.

These tell, before a product runs, which rows or columns will dominate its
tasks. All are grouped aggregates with map-side partial aggregation; the
quantiles use Spark's mergeable approximate-percentile sketch and the
distinct counts HyperLogLog++, so no operand is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.entries import valid_matrix_rows
from tessera.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch (1%), which keeps
# every estimate well inside a 5% error.
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketch: rank error at most 1/10000 of the rows.
PERCENTILE_ACCURACY = 10_000
TOP_ROWS = 10


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return valid_matrix_rows(Tables(spark, folder).matrix_entries).select("operand_id", "i", "j")


def approx_distinct_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct rows, columns and (row, column) cells of every matrix."""
    return _entries(spark, folder).groupBy("operand_id").agg(
        F.approx_count_distinct("i", DISTINCT_RSD).cast("double").alias("rows_est"),
        F.approx_count_distinct("j", DISTINCT_RSD).cast("double").alias("cols_est"),
        F.approx_count_distinct(F.struct("i", "j"), DISTINCT_RSD).cast("double").alias("entries_est"),
    )


def _row_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return _entries(spark, folder).groupBy("operand_id", "i").agg(F.count("*").alias("degree"))


def approx_row_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of entries per row; exact maximum."""
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        _row_degrees(spark, folder)
        .groupBy("operand_id")
        .agg(q.alias("_q"), F.max("degree").alias("max_degree"))
        .select(
            "operand_id",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
            F.col("max_degree").cast("bigint").alias("max_degree"),
        )
    )


def top_heavy_rows(spark: SparkSession, folder: str, k: int = TOP_ROWS) -> DataFrame:
    """The ``k`` rows with the most entries in each matrix, with their share.

    The rank filter lets Spark keep ``k`` rows per operand in every task before
    the shuffle (a partial window group limit), so a huge operand is cheap.
    """
    deg = _row_degrees(spark, folder)
    totals = deg.groupBy("operand_id").agg(F.sum("degree").alias("_total"))
    w = Window.partitionBy("operand_id").orderBy(F.col("degree").desc(), F.col("i").asc())
    top = deg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "operand_id", "inner").select(
        "operand_id",
        F.col("rank").cast("int").alias("rank"),
        "i",
        F.col("degree").cast("bigint").alias("entries"),
        (F.col("degree") / F.col("_total")).alias("share"),
    )


def row_degree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row and column degree summary of every matrix.

    rows, cols = distinct indices; entries = stored rows; mean and largest
    entries per row and per column; heavy_col = the fullest column
    (smallest index on a tie).
    """
    e = _entries(spark, folder)
    rows = e.groupBy("operand_id", "i").agg(F.count("*").alias("d")).groupBy("operand_id").agg(
        F.count("*").alias("rows"), F.sum("d").alias("entries"), F.max("d").alias("max_row")
    )
    cols = e.groupBy("operand_id", "j").agg(F.count("*").alias("d")).groupBy("operand_id").agg(
        F.count("*").alias("cols"),
        F.max("d").alias("max_col"),
        F.min_by("j", F.struct(-F.col("d"), F.col("j"))).alias("heavy_col"),
    )
    return rows.join(cols, "operand_id", "inner").select(
        "operand_id",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("cols").cast("bigint").alias("cols"),
        F.col("entries").cast("bigint").alias("entries"),
        (F.col("entries") / F.col("rows")).alias("mean_row"),
        F.col("max_row").cast("bigint").alias("max_row"),
        (F.col("entries") / F.col("cols")).alias("mean_col"),
        F.col("max_col").cast("bigint").alias("max_col"),
        F.col("heavy_col").cast("bigint").alias("heavy_col"),
    )


# Reference SQL (DuckDB) over the tables as views, used to test the exact jobs above.
TOP_HEAVY_ROWS_SQL = """
WITH d AS (
  SELECT operand_id, i, count(*) AS entries FROM matrix_entries
  WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY operand_id ORDER BY entries DESC, i) AS rank,
         entries / sum(entries) OVER (PARTITION BY operand_id) AS share
  FROM d
)
SELECT operand_id, CAST(rank AS INTEGER) AS rank, i, entries, share FROM r WHERE rank <= 10
"""

ROW_DEGREE_SUMMARY_SQL = """
WITH e AS (SELECT operand_id, i, j FROM matrix_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
r AS (SELECT operand_id, count(*) AS rows, sum(d) AS entries, max(d) AS max_row
      FROM (SELECT operand_id, i, count(*) AS d FROM e GROUP BY ALL) GROUP BY operand_id),
c AS (SELECT operand_id, count(*) AS cols, max(d) AS max_col, arg_min(j, (-d, j)) AS heavy_col
      FROM (SELECT operand_id, j, count(*) AS d FROM e GROUP BY ALL) GROUP BY operand_id)
SELECT operand_id, rows, cols, entries, entries / rows AS mean_row, max_row,
       entries / cols AS mean_col, max_col, heavy_col
FROM r JOIN c USING (operand_id)
"""
