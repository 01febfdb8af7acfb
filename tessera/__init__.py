"""Sparse vector, matrix and tensor algebra on Spark DataFrames.

Operands are ordinary DataFrames of coordinates and values (COO form).
Readers turn landed text files into coordinate tables, profilers measure
shape and sparsity, and the products (matrix-vector, matrix-matrix and the
element-wise tensor product) are inner equi-joins followed by grouped sums,
planned by Catalyst and run by Spark.
"""

__version__ = "0.1.0"
