"""Order-level products built from line items, parts and part embeddings.

The order-by-part quantity matrix A (orders x parts) is the left operand of
every product here: A times the part-size vector, A times the part-by-
supplier first-line quantity matrix, A times the part embedding matrix,
and the element-wise product of the finished and open quantity tensors.
Each is a join on the part key and a grouped sum; no operand is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tokens import is_zero
from tessera.operators.products import TASK_WORK, split_hot_keys
from tessera.session import persist_cut
from tessera.sources.tables import read_table

# Part sizes at or below this are "small" in order_small_part_totals.
SMALL_PART_SIZE = 5
# Embedding elements are scaled by this factor and floored to whole numbers.
EMBEDDING_SCALE = 1024.0
# Usual number of positions, by which the work of a task is reckoned.
EMBEDDING_LENGTH = 64


def _lineitem(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lineitem")


def order_part_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """A[i, j] = total quantity of part j in order i; zero sums stay as entries."""
    li = _lineitem(spark, folder)
    return (
        li.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull()
                 & F.col("l_quantity").isNotNull())
        .groupBy(F.col("l_orderkey").alias("i"), F.col("l_partkey").alias("j"))
        .agg(F.sum(F.col("l_quantity").cast("double")).alias("v"))
        .select(F.col("i").cast("bigint").alias("i"), F.col("j").cast("bigint").alias("j"), "v")
    )


def _sparse_order_part(spark: SparkSession, folder: str) -> DataFrame:
    return order_part_matrix(spark, folder).where(~is_zero(F.col("v")))


def _part_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """p_size by part key; a repeated part key takes part once per row."""
    part = read_table(spark, folder, "part")
    return part.where(F.col("p_partkey").isNotNull() & F.col("p_size").isNotNull()).select(
        F.col("p_partkey").cast("bigint").alias("j"), F.col("p_size").cast("double").alias("x")
    )


def _times_vector(a: DataFrame, x: DataFrame) -> DataFrame:
    return a.join(x, "j", "inner").groupBy("i").agg(F.sum(F.col("v") * F.col("x")).alias("v"))


def order_size_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total part size ordered in each order: A times the part-size vector."""
    return _times_vector(_sparse_order_part(spark, folder), _part_sizes(spark, folder))


def order_small_part_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total size of small parts in each order: A times a sparse vector of small sizes."""
    part = read_table(spark, folder, "part")
    small = part.where(
        F.col("p_partkey").isNotNull() & F.col("p_size").isNotNull()
        & (F.col("p_size") <= SMALL_PART_SIZE) & (F.col("p_size") != 0)
    ).select(F.col("p_partkey").cast("bigint").alias("j"), F.col("p_size").cast("double").alias("x"))
    return _times_vector(_sparse_order_part(spark, folder), small)


def _times_matrix(a: DataFrame, b: DataFrame) -> DataFrame:
    """A B for single matrices a (i, j, v) and b (k, j, w)."""
    left = a.select("i", F.col("j").alias("_k"), F.col("v").alias("_a"))
    right = b.select(F.col("k").alias("_k"), "j", F.col("w").alias("_b"))
    left, right = persist_cut(left, "left"), persist_cut(right, "right")  # counted, then joined
    left, right, keys = split_hot_keys(left, right, ["_k"], stored=True)
    return left.join(right, keys, "inner").groupBy("i", "j").agg(
        F.sum(F.col("_a") * F.col("_b")).alias("v")
    )


def order_supplier_product(spark: SparkSession, folder: str) -> DataFrame:
    """A times the part-by-supplier matrix of first-line quantities, over all orders."""
    li = _lineitem(spark, folder)
    b = (
        li.where((F.col("l_linenumber") == 1) & F.col("l_partkey").isNotNull()
                 & F.col("l_suppkey").isNotNull() & F.col("l_quantity").isNotNull())
        .groupBy(F.col("l_partkey").cast("bigint").alias("k"), F.col("l_suppkey").cast("bigint").alias("j"))
        .agg(F.sum(F.col("l_quantity").cast("double")).alias("w"))
        .where(~is_zero(F.col("w")))
    )
    return _times_matrix(_sparse_order_part(spark, folder), b)


def _floored(value: Column) -> Column:
    """floor as a double: beyond 2^52, infinite and NaN values are already whole or stay as they are."""
    return F.when(F.abs(value) < 2.0**52, F.floor(value).cast("double")).otherwise(value)


def order_embedding_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each order projected on the part embeddings: A times the embedding matrix.

    E[k, p] = floor(element p of part k's embedding * 1024), zeros kept; a
    repeated vec_id takes part once for each row. Whole embeddings are joined
    and taken apart afterwards, so the join moves one row for each of them.
    """
    emb = read_table(spark, folder, "embeddings")
    scaled = F.transform("embedding", lambda e: _floored(e.cast("double") * EMBEDDING_SCALE))
    parts = emb.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("k"), scaled.alias("e")
    )
    orders = persist_cut(_sparse_order_part(spark, folder).select("i", F.col("j").alias("k"), "v"), "orders")
    # Every pair of rows forms a cell for each position.
    orders, parts, keys = split_hot_keys(orders, parts, ["k"], task_work=TASK_WORK // EMBEDDING_LENGTH)
    cells = orders.join(parts, keys).select("i", "v", F.posexplode("e").alias("j", "w"))
    return cells.where("w is not null").groupBy("i", F.col("j").cast("bigint").alias("j")).agg(
        F.sum(F.col("v") * F.col("w")).alias("v")
    )


def _status_tensor(li: DataFrame, status: str) -> DataFrame:
    return (
        li.where((F.col("l_linestatus") == status) & F.col("l_partkey").isNotNull()
                 & F.col("l_suppkey").isNotNull() & F.col("l_linenumber").isNotNull()
                 & F.col("l_quantity").isNotNull())
        .groupBy(
            F.col("l_partkey").cast("bigint").alias("c0"),
            F.col("l_suppkey").cast("bigint").alias("c1"),
            (F.col("l_linenumber") - 1).cast("bigint").alias("c2"),
        )
        .agg(F.sum(F.col("l_quantity").cast("double")).alias("v"))
    )


def status_tensor_hadamard(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise product of the finished ('F') and open ('O') quantity tensors."""
    li = _lineitem(spark, folder)
    t = _status_tensor(li, "F").withColumnRenamed("v", "_t")
    u = _status_tensor(li, "O").withColumnRenamed("v", "_u")
    return t.join(u, ["c0", "c1", "c2"], "inner").select(
        "c0", "c1", "c2", (F.col("_t") * F.col("_u")).alias("v")
    )


# Reference SQL (DuckDB) over the tables as views, used to test the jobs above.
ORDER_PART_MATRIX_SQL = """
SELECT l_orderkey AS i, l_partkey AS j, sum(l_quantity) AS v FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY ALL
"""

_A_SQL = f"SELECT * FROM ({ORDER_PART_MATRIX_SQL}) WHERE v <> 0"

ORDER_SIZE_TOTALS_SQL = f"""
WITH a AS ({_A_SQL}),
x AS (SELECT p_partkey AS j, sum(p_size) AS x FROM part
      WHERE p_partkey IS NOT NULL AND p_size IS NOT NULL GROUP BY ALL)
SELECT a.i, sum(a.v * x.x) AS v FROM a JOIN x USING (j) GROUP BY ALL
"""

ORDER_SMALL_PART_TOTALS_SQL = f"""
WITH a AS ({_A_SQL}),
x AS (SELECT p_partkey AS j, sum(p_size) AS x FROM part
      WHERE p_partkey IS NOT NULL AND p_size IS NOT NULL AND p_size <= 5 AND p_size <> 0 GROUP BY ALL)
SELECT a.i, sum(a.v * x.x) AS v FROM a JOIN x USING (j) GROUP BY ALL
"""

ORDER_SUPPLIER_PRODUCT_SQL = f"""
WITH a AS ({_A_SQL}),
b AS (SELECT l_partkey AS k, l_suppkey AS j, sum(l_quantity) AS w FROM lineitem
      WHERE l_linenumber = 1 AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_quantity IS NOT NULL
      GROUP BY ALL HAVING sum(l_quantity) <> 0)
SELECT a.i, b.j, sum(a.v * b.w) AS v FROM a JOIN b ON b.k = a.j GROUP BY ALL
"""

ORDER_EMBEDDING_PRODUCT_SQL = f"""
WITH a AS ({_A_SQL}),
e AS (
  SELECT k, j, sum(w) AS w FROM (
    SELECT vec_id AS k, CAST(p - 1 AS BIGINT) AS j, CAST(floor(CAST(embedding[p] AS DOUBLE) * 1024) AS DOUBLE) AS w
    FROM embeddings, range(1, len(embedding) + 1) r(p)
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND embedding[p] IS NOT NULL
  ) GROUP BY ALL
)
SELECT a.i, e.j, sum(a.v * e.w) AS v FROM a JOIN e ON e.k = a.j GROUP BY ALL
"""

STATUS_TENSOR_HADAMARD_SQL = """
WITH s AS (
  SELECT l_linestatus AS st, l_partkey AS c0, l_suppkey AS c1, l_linenumber - 1 AS c2, sum(l_quantity) AS v
  FROM lineitem
  WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_quantity IS NOT NULL
  GROUP BY ALL
)
SELECT f.c0, f.c1, CAST(f.c2 AS BIGINT) AS c2, f.v * o.v AS v
FROM s f JOIN s o ON f.st = 'F' AND o.st = 'O' AND f.c0 = o.c0 AND f.c1 = o.c1 AND f.c2 = o.c2
"""
