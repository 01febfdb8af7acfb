"""Products for the pairs named in the multiply request queue.

Each job reads the queue once, keeps the distinct operand pairs whose
operation and operands fit, and forms all their products in one plan
(see :mod:`tessera.operators.products`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import entries as ent
from tessera.operators import products
from tessera.plans.exports import write_lines
from tessera.session import bounded_broadcast, persist_cut, work_path
from tessera.sources import text
from tessera.sources.tables import Tables, normalized_op


def requested_pairs(t: Tables, op: str, left_kind: str, right_kind: str,
                    layout: str | None = "table") -> DataFrame:
    """Distinct (left_id, right_id) requested with ``op`` whose operands are catalog
    entries of the given kinds (and ``layout``, when given)."""
    cat = t.operands
    if layout is not None:
        cat = cat.where(F.col("layout") == layout)
    left = cat.where(F.col("kind") == left_kind).select(F.col("operand_id").alias("left_id"))
    right = cat.where(F.col("kind") == right_kind).select(F.col("operand_id").alias("right_id"))
    return (
        t.requests.where(normalized_op(F.col("op")) == op)
        .select("left_id", "right_id")
        .distinct()
        .join(left, "left_id", "left_semi")
        .join(right, "right_id", "left_semi")
    )


def sparse_matrix(t: Tables) -> DataFrame:
    """Stored table matrix rows with zero values dropped (every copy kept)."""
    return ent.drop_zeros(ent.valid_matrix_rows(t.matrix_entries))


def dense_matrix(t: Tables) -> DataFrame:
    """Stored table matrix rows, stored zeros kept."""
    return ent.valid_matrix_rows(t.matrix_entries)


def sparse_vector(t: Tables) -> DataFrame:
    """Stored table vector rows with zero values dropped."""
    return ent.drop_zeros(ent.valid_vector_rows(t.vector_entries))


def dense_vector(t: Tables) -> DataFrame:
    """Stored table vector rows, stored zeros kept."""
    return ent.valid_vector_rows(t.vector_entries)


def matvec_dense(spark: SparkSession, folder: str) -> DataFrame:
    """A x for every requested table matrix-vector pair; the vector's stored zeros take part."""
    t = Tables(spark, folder)
    pairs = requested_pairs(t, "matvec", "matrix", "vector")
    return products.matvec(pairs, sparse_matrix(t), dense_vector(t))


def matvec_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """A x for every requested table pair with zeros dropped from both sides."""
    t = Tables(spark, folder)
    pairs = requested_pairs(t, "matvec", "matrix", "vector")
    return products.matvec(pairs, sparse_matrix(t), sparse_vector(t))


def matmul_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """A B for every requested table matrix pair, zeros dropped from both sides."""
    t = Tables(spark, folder)
    pairs = requested_pairs(t, "matmul", "matrix", "matrix")
    m = sparse_matrix(t)
    return products.matmul(pairs, m, m)


def matmul_dense(spark: SparkSession, folder: str) -> DataFrame:
    """A B for every requested table matrix pair; the right side's stored zeros take part."""
    t = Tables(spark, folder)
    pairs = requested_pairs(t, "matmul", "matrix", "matrix")
    return products.matmul(pairs, sparse_matrix(t), dense_matrix(t))


def _tensor_pairs(t: Tables) -> DataFrame:
    pairs = requested_pairs(t, "hadamard", "tensor", "tensor")
    orders = t.operands.select("operand_id", "tensor_order")
    return (
        pairs.join(orders.select(F.col("operand_id").alias("left_id"),
                                 F.col("tensor_order").alias("left_order")), "left_id")
        .join(orders.select(F.col("operand_id").alias("right_id"),
                            F.col("tensor_order").alias("right_order")), "right_id")
    )


def tensor_hadamard_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Requested table tensor pairs whose orders differ, which give no product."""
    return _tensor_pairs(Tables(spark, folder)).where(
        ~F.col("left_order").eqNullSafe(F.col("right_order"))
    ).select("left_id", "right_id", "left_order", "right_order")


def tensor_hadamard(spark: SparkSession, folder: str, rejected: str | None = None) -> DataFrame:
    """Element-wise products of every requested pair of table tensors of equal order.

    Pairs of unequal order are reported in a table at ``rejected`` (default: a new folder).

    Nothing is summed: a coordinate stored m times on the left and n times
    on the right gives m * n rows. Returns left_id, right_id, c0..c3, v.
    """
    t = Tables(spark, folder)
    tensor_hadamard_rejected(spark, folder).write.parquet(rejected or work_path(spark, "hadamard-rejected"))
    pairs = _tensor_pairs(t).where(F.col("left_order") == F.col("right_order"))
    valid = ent.valid_tensor_rows(t.tensor_entries, t.operands).select("operand_id", "coords", "v")
    return ent.with_c_columns(products.hadamard(pairs, valid, valid), keep=("left_id", "right_id"))


def tensor_self_hadamard(spark: SparkSession, folder: str) -> DataFrame:
    """Every tensor, from a table or a coordinate-line file, multiplied element-wise by itself."""
    t = Tables(spark, folder)
    table_rows = ent.valid_tensor_rows(t.tensor_entries, t.operands.where(F.col("layout") == "table"))
    file_rows = text.read_tensor_coords(t.file_lines, t.operands)
    # Both sides of the product and the search for hot keys read these rows: text is parsed once.
    rows = persist_cut(table_rows.select("operand_id", "coords", "v").unionByName(file_rows), "tensors")
    tensors = t.operands.where(F.col("kind") == "tensor").select(
        F.col("operand_id").alias("left_id"), F.col("operand_id").alias("right_id")
    )
    squared = products.hadamard(tensors, rows, rows).withColumnRenamed("left_id", "operand_id")
    return ent.with_c_columns(squared)


def matmul_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Partial products and heaviest inner index of every requested table matrix product."""
    t = Tables(spark, folder)
    pairs = requested_pairs(t, "matmul", "matrix", "matrix")
    asked = pairs.select(F.explode(F.array("left_id", "right_id")).alias("operand_id")).distinct()
    entries = t.matrix_entries.join(bounded_broadcast(asked), "operand_id", "left_semi")
    stored = ent.drop_zeros(ent.valid_matrix_rows(entries))
    return products.join_fanout(pairs, stored, stored)


def matrix_chain_vector(spark: SparkSession, folder: str) -> DataFrame:
    """A (B x) for every chain where A B and B x are both requested, never forming A B."""
    t = Tables(spark, folder)
    mm = requested_pairs(t, "matmul", "matrix", "matrix").select(
        F.col("left_id").alias("a_id"), F.col("right_id").alias("b_id")
    )
    mv = requested_pairs(t, "matvec", "matrix", "vector")
    a = sparse_matrix(t)
    y = products.matvec(mv, a, dense_vector(t)).select(
        F.col("left_id").alias("b_id"), F.col("right_id").alias("x_id"), "i", "v"
    )
    chains, small = products.checked_pairs(mm.select(F.col("a_id").alias("left_id"),
                                                     F.col("b_id").alias("right_id")))
    tagged = y.join(chains.select(F.col("left_id").alias("a_id"), F.col("right_id").alias("b_id")),
                    "b_id", "inner").select(
        "a_id", "b_id", "x_id", F.col("a_id").alias("_mat"), F.col("i").alias("j"),
        F.col("v").alias("_xv"),
    )
    return products.matvec_keyed(a, tagged, ["a_id", "b_id", "x_id"], products.left_ids(chains, small))


# Number of times repeated_matvec applies the matrix.
REPEAT_STEPS = 3


def repeated_matvec(spark: SparkSession, folder: str, steps: int = REPEAT_STEPS) -> DataFrame:
    """A(A(A x)) for every requested table pair whose matrix is declared square."""
    t = Tables(spark, folder)
    square = t.operands.where(
        F.col("n_rows").isNotNull() & (F.col("n_rows") == F.col("n_cols"))
    ).select(F.col("operand_id").alias("left_id"))
    pairs = requested_pairs(t, "matvec", "matrix", "vector").join(square, "left_id", "left_semi")
    pairs, small = products.checked_pairs(pairs)
    ids = products.left_ids(pairs, small)
    a = sparse_matrix(t)
    x = dense_vector(t)
    keys = ["left_id", "right_id"]
    current = x.join(pairs, x["operand_id"] == pairs["right_id"], "inner").select(
        "left_id", "right_id", F.col("left_id").alias("_mat"), F.col("i").alias("j"),
        F.col("v").alias("_xv"),
    )
    result = None
    for _ in range(steps):
        result = products.matvec_keyed(a, current, keys, ids)
        current = result.select(
            "left_id", "right_id", F.col("left_id").alias("_mat"), F.col("i").alias("j"),
            F.col("v").alias("_xv"),
        )
    return result


def text_matmul_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Multiply every requested pair of text grid matrices and export the products.

    Both sides are read as sparse grids; each product is written as
    ``(i, j) -> v`` lines under ``<out>/left_id=../right_id=..``. Returns per
    pair the entries read on each side, the product's cells and its sum.
    """
    out = out or work_path(spark, "text_matmul_report")
    t = Tables(spark, folder)
    grids = t.operands.where(F.col("layout") == "grid")
    pairs = (
        t.requests.where(normalized_op(F.col("op")) == "matmul")
        .select("left_id", "right_id")
        .distinct()
        .join(grids.select(F.col("operand_id").alias("left_id")), "left_id", "left_semi")
        .join(grids.select(F.col("operand_id").alias("right_id")), "right_id", "left_semi")
    )
    ids = pairs.select(F.col("left_id").alias("operand_id")).unionByName(
        pairs.select(F.col("right_id").alias("operand_id"))
    ).distinct()
    # Only the grids named in requested pairs are read.
    wanted = t.operands.join(bounded_broadcast(ids), "operand_id", "left_semi")
    # Both sides of the product and the counts read these entries: text is parsed once.
    grid = persist_cut(text.read_matrix(t.file_lines, wanted), "grids")
    # The product feeds both the export and the summary, so it is computed once
    # and kept in the shared checkpoint folder.
    product = persist_cut(products.matmul(pairs, grid, grid))
    write_lines(product, ["left_id", "right_id"], out)
    stats = product.groupBy("left_id", "right_id").agg(
        F.count("*").alias("product_entries"), F.sum("v").alias("product_sum")
    )
    counts = grid.groupBy("operand_id").agg(F.count("*").alias("n"))
    return (
        pairs.join(counts.select(F.col("operand_id").alias("left_id"), F.col("n").alias("left_entries")),
                   "left_id", "left")
        .join(counts.select(F.col("operand_id").alias("right_id"), F.col("n").alias("right_entries")),
              "right_id", "left")
        .join(stats, ["left_id", "right_id"], "left")
        .select(
            "left_id",
            "right_id",
            F.coalesce(F.col("left_entries"), F.lit(0)).cast("bigint").alias("left_entries"),
            F.coalesce(F.col("right_entries"), F.lit(0)).cast("bigint").alias("right_entries"),
            F.coalesce(F.col("product_entries"), F.lit(0)).cast("bigint").alias("product_entries"),
            F.col("product_sum"),
        )
    )


# Reference SQL (DuckDB) over the tables as views, used to test the jobs above.
def _pairs_sql(op: str, left_kind: str, right_kind: str) -> str:
    return f"""
SELECT DISTINCT r.left_id, r.right_id FROM multiply_requests r
JOIN operands l ON l.operand_id = r.left_id AND l.kind = '{left_kind}' AND l.layout = 'table'
JOIN operands rt ON rt.operand_id = r.right_id AND rt.kind = '{right_kind}' AND rt.layout = 'table'
WHERE lower(trim(r.op)) = '{op}'
"""


_MATRIX_ROWS_SQL = "SELECT * FROM matrix_entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL"
_VECTOR_ROWS_SQL = "SELECT * FROM vector_entries WHERE i IS NOT NULL AND v IS NOT NULL"

MATVEC_DENSE_SQL = f"""
WITH p AS ({_pairs_sql('matvec', 'matrix', 'vector')}),
a AS ({_MATRIX_ROWS_SQL} AND v <> 0),
x AS ({_VECTOR_ROWS_SQL})
SELECT p.left_id, p.right_id, a.i, sum(a.v * x.v) AS v
FROM p JOIN a ON a.operand_id = p.left_id JOIN x ON x.operand_id = p.right_id AND x.i = a.j
GROUP BY ALL
"""

MATVEC_SPARSE_SQL = f"""
WITH p AS ({_pairs_sql('matvec', 'matrix', 'vector')}),
a AS ({_MATRIX_ROWS_SQL} AND v <> 0),
x AS ({_VECTOR_ROWS_SQL} AND v <> 0)
SELECT p.left_id, p.right_id, a.i, sum(a.v * x.v) AS v
FROM p JOIN a ON a.operand_id = p.left_id JOIN x ON x.operand_id = p.right_id AND x.i = a.j
GROUP BY ALL
"""

MATMUL_SPARSE_SQL = f"""
WITH p AS ({_pairs_sql('matmul', 'matrix', 'matrix')}),
a AS ({_MATRIX_ROWS_SQL} AND v <> 0)
SELECT p.left_id, p.right_id, a.i, b.j, sum(a.v * b.v) AS v
FROM p JOIN a ON a.operand_id = p.left_id JOIN a b ON b.operand_id = p.right_id AND b.i = a.j
GROUP BY ALL
"""

MATMUL_DENSE_SQL = f"""
WITH p AS ({_pairs_sql('matmul', 'matrix', 'matrix')}),
a AS ({_MATRIX_ROWS_SQL} AND v <> 0),
b AS ({_MATRIX_ROWS_SQL})
SELECT p.left_id, p.right_id, a.i, b.j, sum(a.v * b.v) AS v
FROM p JOIN a ON a.operand_id = p.left_id JOIN b ON b.operand_id = p.right_id AND b.i = a.j
GROUP BY ALL
"""

_TENSOR_ROWS_SQL = """
SELECT t.operand_id, t.coords, t.v FROM tensor_entries t JOIN operands o USING (operand_id)
WHERE o.tensor_order IS NOT NULL AND t.v IS NOT NULL AND t.coords IS NOT NULL
  AND list_bool_and(list_transform(t.coords, lambda c: c IS NOT NULL)) AND len(t.coords) = o.tensor_order
"""

TENSOR_HADAMARD_SQL = f"""
WITH p AS ({_pairs_sql('hadamard', 'tensor', 'tensor')}),
t AS ({_TENSOR_ROWS_SQL})
SELECT p.left_id, p.right_id, l.coords[1] AS c0, l.coords[2] AS c1, l.coords[3] AS c2,
       CASE WHEN len(l.coords) >= 4 THEN l.coords[4] END AS c3, l.v * r.v AS v
FROM p
JOIN operands lo ON lo.operand_id = p.left_id
JOIN operands ro ON ro.operand_id = p.right_id AND ro.tensor_order = lo.tensor_order
JOIN t l ON l.operand_id = p.left_id
JOIN t r ON r.operand_id = p.right_id AND r.coords = l.coords
"""

MATMUL_FANOUT_SQL = f"""
WITH p AS ({_pairs_sql('matmul', 'matrix', 'matrix')}),
a AS ({_MATRIX_ROWS_SQL} AND v <> 0),
lk AS (SELECT operand_id, j AS k, count(*) AS n FROM a GROUP BY ALL),
rk AS (SELECT operand_id, i AS k, count(*) AS n FROM a GROUP BY ALL),
pk AS (
  SELECT p.left_id, p.right_id, lk.k, lk.n * rk.n AS pp
  FROM p JOIN lk ON lk.operand_id = p.left_id JOIN rk ON rk.operand_id = p.right_id AND rk.k = lk.k
),
agg AS (
  SELECT left_id, right_id, sum(pp) AS total, arg_max(k, (pp, -k)) AS heavy_k, max(pp) AS top
  FROM pk GROUP BY ALL
)
SELECT p.left_id, p.right_id, CAST(coalesce(total, 0) AS BIGINT) AS partial_products,
       CASE WHEN total > 0 THEN heavy_k END AS heavy_k,
       CASE WHEN total > 0 THEN top / total END AS heavy_share
FROM p LEFT JOIN agg USING (left_id, right_id)
"""

MATRIX_CHAIN_VECTOR_SQL = f"""
WITH mm AS ({_pairs_sql('matmul', 'matrix', 'matrix')}),
mv AS ({_pairs_sql('matvec', 'matrix', 'vector')}),
a AS ({_MATRIX_ROWS_SQL} AND v <> 0),
x AS ({_VECTOR_ROWS_SQL}),
y AS (
  SELECT mv.left_id AS b_id, mv.right_id AS x_id, a.i, sum(a.v * x.v) AS v
  FROM mv JOIN a ON a.operand_id = mv.left_id JOIN x ON x.operand_id = mv.right_id AND x.i = a.j
  GROUP BY ALL
)
SELECT mm.left_id AS a_id, y.b_id, y.x_id, a.i, sum(a.v * y.v) AS v
FROM y JOIN mm ON mm.right_id = y.b_id
JOIN a ON a.operand_id = mm.left_id AND a.j = y.i
GROUP BY ALL
"""

REPEATED_MATVEC_SQL = f"""
WITH p AS (
  SELECT q.* FROM ({_pairs_sql('matvec', 'matrix', 'vector')}) q
  JOIN operands o ON o.operand_id = q.left_id AND o.n_rows = o.n_cols
),
a AS ({_MATRIX_ROWS_SQL} AND v <> 0),
x0 AS (SELECT p.left_id, p.right_id, x.i, x.v FROM p JOIN ({_VECTOR_ROWS_SQL}) x ON x.operand_id = p.right_id),
x1 AS (SELECT x.left_id, x.right_id, a.i, sum(a.v * x.v) AS v FROM x0 x
       JOIN a ON a.operand_id = x.left_id AND a.j = x.i GROUP BY ALL),
x2 AS (SELECT x.left_id, x.right_id, a.i, sum(a.v * x.v) AS v FROM x1 x
       JOIN a ON a.operand_id = x.left_id AND a.j = x.i GROUP BY ALL)
SELECT x.left_id, x.right_id, a.i, sum(a.v * x.v) AS v FROM x2 x
JOIN a ON a.operand_id = x.left_id AND a.j = x.i GROUP BY ALL
"""

TENSOR_SELF_HADAMARD_SQL = r"""
WITH tab AS (
  SELECT t.operand_id, t.coords, t.v FROM tensor_entries t
  JOIN operands o ON o.operand_id = t.operand_id AND o.kind = 'tensor' AND o.layout = 'table'
  WHERE o.tensor_order IS NOT NULL AND t.v IS NOT NULL AND t.coords IS NOT NULL
    AND list_bool_and(list_transform(t.coords, lambda c: c IS NOT NULL)) AND len(t.coords) = o.tensor_order
),
dl AS (
  SELECT DISTINCT ON (f.operand_id, f.file_name, f.byte_offset) f.operand_id, o.tensor_order AS d,
         list_filter(regexp_split_to_array(f.line, '[\s,]+'), lambda x: x <> '') AS toks
  FROM file_lines f JOIN operands o ON o.operand_id = f.operand_id
  WHERE o.kind = 'tensor' AND o.layout = 'coord_lines' AND o.tensor_order >= 3
),
parsed AS (
  SELECT operand_id,
    list_transform(toks[1:d], lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(?:\.0*)?')
                                             THEN TRY_CAST(regexp_replace(t, '\.0*$', '') AS BIGINT) END) AS coords,
    CASE WHEN regexp_full_match(toks[-1], '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
         THEN coalesce(TRY_CAST(toks[-1] AS DOUBLE), 'nan'::DOUBLE) END AS v
  FROM dl WHERE len(toks) = d + 1
),
txt AS (SELECT * FROM parsed WHERE v IS NOT NULL AND list_bool_and(list_transform(coords, lambda c: c IS NOT NULL))),
t AS (SELECT * FROM tab UNION ALL SELECT * FROM txt)
SELECT a.operand_id, a.coords[1] AS c0, a.coords[2] AS c1, a.coords[3] AS c2,
       CASE WHEN len(a.coords) >= 4 THEN a.coords[4] END AS c3, a.v * b.v AS v
FROM t a JOIN t b ON a.operand_id = b.operand_id AND a.coords = b.coords
"""


def chain_bracketing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """For every requested chain A·B·x, the join work of each bracketing.

    Chains are those of matrix_chain_vector. Work is counted in partial
    products (matched entry pairs, every stored copy counted):
    ``ab_partial_products`` to form AB; ``bx_partial_products`` to form
    y = Bx; ``a_bx_partial_products`` to form A y. ``cheaper`` is 'A(Bx)'
    when bx + a_bx is at most ab (forming AB alone already costs ab), else
    '(AB)x'. Returns a_id, b_id, x_id and those four columns.
    """
    t = Tables(spark, folder)
    mm = requested_pairs(t, "matmul", "matrix", "matrix")
    mv = requested_pairs(t, "matvec", "matrix", "vector")
    a = sparse_matrix(t)
    x = dense_vector(t)
    ab = products.join_fanout(mm, a, a).select(
        F.col("left_id").alias("a_id"), F.col("right_id").alias("b_id"),
        F.col("partial_products").alias("ab_partial_products"),
    )
    # Stored entries per column of each matrix and per index of each vector.
    col_counts = a.groupBy("operand_id", "j").agg(F.count("*").alias("_ncol"))
    x_counts = x.groupBy(F.col("operand_id").alias("x_id"), F.col("i").alias("j")).agg(
        F.count("*").alias("_nx")
    )
    bx_work = (
        mv.select(F.col("left_id").alias("b_id"), F.col("right_id").alias("x_id"))
        .join(col_counts.withColumnRenamed("operand_id", "b_id"), "b_id", "inner")
        .join(x_counts, ["x_id", "j"], "inner")
        .groupBy("b_id", "x_id")
        .agg(F.sum(F.col("_ncol") * F.col("_nx")).alias("bx_partial_products"))
    )
    # Rows of y = Bx are the indices A's columns meet in the second product.
    y_rows = products.matvec(mv, a, x).select(
        F.col("left_id").alias("b_id"), F.col("right_id").alias("x_id"), F.col("i").alias("j")
    )
    chains = ab.select("a_id", "b_id").join(
        mv.select(F.col("left_id").alias("b_id"), F.col("right_id").alias("x_id")), "b_id", "inner"
    )
    a_y_work = (
        chains.join(y_rows, ["b_id", "x_id"], "inner")
        .join(col_counts.withColumnRenamed("operand_id", "a_id"), ["a_id", "j"], "inner")
        .groupBy("a_id", "b_id", "x_id")
        .agg(F.sum("_ncol").alias("a_bx_partial_products"))
    )
    out = (
        chains.join(ab, ["a_id", "b_id"], "inner")
        .join(bx_work, ["b_id", "x_id"], "left")
        .join(a_y_work, ["a_id", "b_id", "x_id"], "left")
        .select(
            "a_id", "b_id", "x_id",
            F.col("ab_partial_products").cast("bigint").alias("ab_partial_products"),
            F.coalesce(F.col("bx_partial_products"), F.lit(0)).cast("bigint").alias("bx_partial_products"),
            F.coalesce(F.col("a_bx_partial_products"), F.lit(0)).cast("bigint").alias("a_bx_partial_products"),
        )
    )
    return out.withColumn(
        "cheaper",
        F.when(
            F.col("bx_partial_products") + F.col("a_bx_partial_products") <= F.col("ab_partial_products"),
            F.lit("A(Bx)"),
        ).otherwise(F.lit("(AB)x")),
    )


CHAIN_BRACKETING_COST_SQL = f"""
WITH mm AS ({_pairs_sql('matmul', 'matrix', 'matrix')}),
mv AS ({_pairs_sql('matvec', 'matrix', 'vector')}),
a AS ({_MATRIX_ROWS_SQL} AND v <> 0),
x AS ({_VECTOR_ROWS_SQL}),
ab AS (
  SELECT mm.left_id AS a_id, mm.right_id AS b_id, count(b.i) AS abp
  FROM mm LEFT JOIN a l ON l.operand_id = mm.left_id LEFT JOIN a b ON b.operand_id = mm.right_id AND b.i = l.j
  GROUP BY ALL
),
bx AS (
  SELECT mv.left_id AS b_id, mv.right_id AS x_id, count(*) AS bxp
  FROM mv JOIN a b ON b.operand_id = mv.left_id JOIN x ON x.operand_id = mv.right_id AND x.i = b.j GROUP BY ALL
),
y AS (
  SELECT DISTINCT mv.left_id AS b_id, mv.right_id AS x_id, b.i AS j
  FROM mv JOIN a b ON b.operand_id = mv.left_id JOIN x ON x.operand_id = mv.right_id AND x.i = b.j
),
ay AS (
  SELECT mm.left_id AS a_id, y.b_id, y.x_id, count(*) AS ayp
  FROM mm JOIN y ON y.b_id = mm.right_id JOIN a l ON l.operand_id = mm.left_id AND l.j = y.j GROUP BY ALL
)
SELECT ab.a_id, ab.b_id, mv.right_id AS x_id, ab.abp AS ab_partial_products,
       coalesce(bx.bxp, 0) AS bx_partial_products, coalesce(ay.ayp, 0) AS a_bx_partial_products,
       CASE WHEN coalesce(bx.bxp, 0) + coalesce(ay.ayp, 0) <= ab.abp THEN 'A(Bx)' ELSE '(AB)x' END AS cheaper
FROM ab JOIN mv ON mv.left_id = ab.b_id
LEFT JOIN bx ON bx.b_id = ab.b_id AND bx.x_id = mv.right_id
LEFT JOIN ay ON ay.a_id = ab.a_id AND ay.b_id = ab.b_id AND ay.x_id = mv.right_id
"""
