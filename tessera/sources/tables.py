"""Access to the coordinate tables, the operand catalog and the request queue.

Every job takes the folder that holds the tables as an argument; a table
``name`` is the Parquet dataset ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG = "operands"
FILE_LINES = "file_lines"
MATRIX_ENTRIES = "matrix_entries"
VECTOR_ENTRIES = "vector_entries"
TENSOR_ENTRIES = "tensor_entries"
REQUESTS = "multiply_requests"

# Layouts of text operands, and the layout of operands held in entry tables.
TEXT_LAYOUTS = ("grid", "column", "row", "coord_lines", "triplets")
TABLE_LAYOUT = "table"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The operand catalog, one row per operand version."""
    return read_table(spark, folder, CATALOG)


def normalized_op(col):
    """A request's operation name, trimmed and lower-cased (null stays null)."""
    return F.lower(F.trim(col))


class Tables:
    """The tables of one folder, read lazily and read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def operands(self) -> DataFrame:
        return self.table(CATALOG)

    @property
    def file_lines(self) -> DataFrame:
        return self.table(FILE_LINES)

    @property
    def matrix_entries(self) -> DataFrame:
        return self.table(MATRIX_ENTRIES)

    @property
    def vector_entries(self) -> DataFrame:
        return self.table(VECTOR_ENTRIES)

    @property
    def tensor_entries(self) -> DataFrame:
        return self.table(TENSOR_ENTRIES)

    @property
    def requests(self) -> DataFrame:
        return self.table(REQUESTS)

    @classmethod
    def with_table(cls, base: "Tables", name: str, df: DataFrame) -> "Tables":
        """The same tables as ``base`` with table ``name`` replaced by ``df``."""
        other = cls(base.spark, base.folder)
        other._cache = dict(base._cache)
        other._cache[name] = df
        return other

    @classmethod
    def with_catalog(cls, base: "Tables", operands: DataFrame) -> "Tables":
        """The same tables as ``base`` with a replacement catalog."""
        return cls.with_table(base, CATALOG, operands)
