"""Matrices and tables read as networks: routes between indices, and what flows between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import entries as ent
from tessera.operators.contraction import contract
from tessera.operators.routes import best_routes
from tessera.session import persist_cut
from tessera.sources.tables import TABLE_LAYOUT, Tables, read_table


def shortest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest route from index 0 to every index of each square matrix: (operand_id, idx, distance, via).

    A finite value above zero is the length of a link from its row to its
    column. Values at equal coordinates are added first.
    """
    t = Tables(spark, folder)
    square = t.operands.where(
        (F.col("kind") == "matrix") & (F.col("layout") == TABLE_LAYOUT) & (F.col("n_rows") == F.col("n_cols")) & (F.col("n_rows") > 0)
    ).select("operand_id")
    links = ent.sum_matrix(t.matrix_entries.join(square, "operand_id", "left_semi")).where("v > 0 and v < double('infinity')")
    starts = square.select("operand_id", F.lit(0).cast("long").alias("idx"), F.lit(0.0).alias("value"))
    return best_routes(persist_cut(links, "links"), starts).select("operand_id", "idx", F.col("value").alias("distance"), "via")


def nation_trade_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Total size of the goods that flow between nations: (customer_nation, supplier_nation, v).

    Five tensors are contracted: quantities by order, part and supplier; the
    customer of each order; the nations of customers and of suppliers; and the
    size of each part.
    """

    def tensor(table: str, value: str | None, **axes: str) -> DataFrame:
        v = F.col(value).cast("double") if value else F.lit(1.0)
        return read_table(spark, folder, table).select(*(F.col(c).alias(axis) for axis, c in axes.items()), v.alias("v"))

    flows = contract(
        [
            tensor("lineitem", "l_quantity", order="l_orderkey", part="l_partkey", supplier="l_suppkey"),
            tensor("orders", None, order="o_orderkey", customer="o_custkey"),
            tensor("customer", None, customer="c_custkey", customer_nation="c_nationkey"),
            tensor("supplier", None, supplier="s_suppkey", supplier_nation="s_nationkey"),
            tensor("part", "p_size", part="p_partkey"),
        ],
        keep=["customer_nation", "supplier_nation"],
    )
    return flows.select(F.col("customer_nation").cast("int"), F.col("supplier_nation").cast("int"), "v")


# Reference SQL (DuckDB) over the tables as views, used to test the jobs above.
NATION_TRADE_FLOWS_SQL = """
SELECT CAST(c_nationkey AS INTEGER), CAST(s_nationkey AS INTEGER), sum(CAST(l_quantity AS DOUBLE) * p_size)
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey JOIN part ON l_partkey = p_partkey
WHERE l_quantity IS NOT NULL AND p_size IS NOT NULL AND c_nationkey IS NOT NULL AND s_nationkey IS NOT NULL
GROUP BY ALL
"""
