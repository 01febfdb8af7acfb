"""Operators on coordinate tables: validity, canonical sums and zero dropping.

A matrix is a DataFrame (operand_id, i, j, v), a vector (operand_id, i, v)
and a tensor (operand_id, coords, v). Several operands share one table and
every operator works on all of them at once, grouped by operand_id. Sums
use Spark's partial-then-final aggregation, so a coordinate or operand
holding a large share of the rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.tokens import is_zero
from tessera.session import bounded_broadcast


def valid_matrix_rows(entries: DataFrame) -> DataFrame:
    """Matrix rows whose indices and value are all present."""
    return entries.where(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())


def valid_vector_rows(entries: DataFrame) -> DataFrame:
    """Vector rows whose index and value are present."""
    return entries.where(F.col("i").isNotNull() & F.col("v").isNotNull())


def coords_present(coords) -> F.Column:
    """True when a coordinate list is present and holds no null element."""
    return coords.isNotNull() & F.forall(coords, lambda c: c.isNotNull())


def valid_tensor_rows(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tensor rows with a value and complete coordinates of the operand's order.

    Rows of operands missing from the catalog or without a tensor_order are
    dropped. Adds ``tensor_order``.
    """
    orders = catalog.where(F.col("tensor_order").isNotNull()).select("operand_id", "tensor_order")
    return entries.join(bounded_broadcast(orders), "operand_id", "inner").where(
        F.col("v").isNotNull()
        & coords_present(F.col("coords"))
        & (F.size("coords") == F.col("tensor_order"))
    )


def drop_zeros(entries: DataFrame) -> DataFrame:
    """Entries whose value is not zero (0.0 and -0.0 go; NaN and infinities stay)."""
    return entries.where(~is_zero(F.col("v")))


def sum_matrix(entries: DataFrame) -> DataFrame:
    """One entry per (operand_id, i, j): the sum of the values stored there.

    Rows with a null index or value are absent. Repeated rows add up; a sum
    that cancels stays as 0.0; NaN propagates.
    """
    return (
        valid_matrix_rows(entries)
        .groupBy("operand_id", "i", "j")
        .agg(F.sum("v").alias("v"))
    )


def sum_vector(entries: DataFrame) -> DataFrame:
    """One entry per (operand_id, i): the sum of the values stored there."""
    return valid_vector_rows(entries).groupBy("operand_id", "i").agg(F.sum("v").alias("v"))


def sum_tensor(valid: DataFrame) -> DataFrame:
    """One entry per (operand_id, coords) of valid tensor rows: the summed value."""
    return valid.groupBy("operand_id", "coords").agg(F.sum("v").alias("v"))


def with_c_columns(df: DataFrame, keep=("operand_id",)) -> DataFrame:
    """Replace ``coords`` with columns c0..c3 (unused axes null)."""
    return df.select(
        *keep,
        *[F.try_element_at(F.col("coords"), F.lit(k + 1)).alias(f"c{k}") for k in range(4)],
        "v",
    )
