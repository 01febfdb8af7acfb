"""Readers that turn landed text operand files into coordinate entries.

Text arrives as the ``file_lines`` table: one row per line, with its
operand, file and byte offset. The catalog (``operands``) says how each
operand's text is laid out:

* ``grid``: one matrix row per line, one token per cell;
* ``column``: a vector, one value per line (the first token counts);
* ``row``: a vector, all values on one line, indexed by token position;
* ``coord_lines``: a tensor, ``order`` coordinates then a value per line;
* ``triplets``: a matrix, ``row col value`` per line.

Every reader splits lines on runs of white space and commas (empty tokens
dropped), reads numbers with :mod:`tessera.functions.tokens`, and works on
all operands at once. Catalog lookups use a size-checked broadcast, so an
operand holding a large share of the lines never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.tokens import is_numeric, is_zero, number, numeric_value, tokens, whole_value
from tessera.operators.lines import LINE_KEY, distinct_lines, number_lines
from tessera.session import bounded_broadcast

_CATALOG_COLS = ["operand_id", "kind", "layout", "tensor_order"]


def _at(arr, index: int):
    """Element ``index`` (1-based, negative from the end) of an array, null when absent."""
    return F.try_element_at(arr, F.lit(index))


def lines_of(lines: DataFrame, catalog: DataFrame, layouts: tuple[str, ...]) -> DataFrame:
    """Lines of catalog operands with one of ``layouts``, tagged with layout and order."""
    wanted = catalog.where(F.col("layout").isin(*layouts)).select(*_CATALOG_COLS)
    return lines.select(*LINE_KEY, "line").join(bounded_broadcast(wanted), "operand_id", "inner")


def numbered_lines_of(lines: DataFrame, catalog: DataFrame, layouts: tuple[str, ...]) -> DataFrame:
    """Distinct, numbered lines of the operands with ``layouts``."""
    return number_lines(lines_of(lines, catalog, layouts))


def _token_rows(numbered: DataFrame) -> DataFrame:
    """One row per token: operand_id, layout, line_no, position, token."""
    return numbered.select(
        "operand_id",
        "layout",
        "line_no",
        F.posexplode(tokens(F.col("line"))).alias("position", "token"),
    )


def explode_cells(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every token of every grid operand with its line number and position."""
    cells = _token_rows(numbered_lines_of(lines, catalog, ("grid",)))
    return cells.select(
        "operand_id", "line_no", F.col("position").cast("int").alias("position"), "token"
    )


def read_matrix(lines: DataFrame, catalog: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """Grid operands as entries: row = line number, column = token position.

    Bad tokens give no entry but keep their position; blank lines give no
    entries but take a line number. Zeros are dropped unless ``keep_zeros``.
    """
    cells = _token_rows(numbered_lines_of(lines, catalog, ("grid",)))
    # Bad tokens go first: a condition on the value would match the pattern twice.
    entries = cells.where(is_numeric(F.col("token"))).select(
        "operand_id",
        F.col("line_no").alias("i"),
        F.col("position").cast("bigint").alias("j"),
        number(F.col("token")).alias("v"),
    )
    return entries if keep_zeros else entries.where(~is_zero(F.col("v")))


def read_vector(lines: DataFrame, catalog: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """Column- and row-layout vectors as entries (operand_id, i, v).

    ``column``: the index is the line number and only the first token counts.
    ``row``: the index is the token's position within its line.
    """
    column = numbered_lines_of(lines, catalog, ("column",)).select(
        "operand_id",
        F.col("line_no").alias("i"),
        numeric_value(_at(tokens(F.col("line")), 1)).alias("v"),
    )
    row = distinct_lines(lines_of(lines, catalog, ("row",))).select(
        "operand_id", F.posexplode(tokens(F.col("line"))).alias("pos", "token")
    ).select("operand_id", F.col("pos").cast("bigint").alias("i"), numeric_value(F.col("token")).alias("v"))
    entries = column.unionByName(row).where(F.col("v").isNotNull())
    return entries if keep_zeros else entries.where(~is_zero(F.col("v")))


def bad_tokens(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every unparseable token of grid, column and row operands, with its place."""
    cells = _token_rows(numbered_lines_of(lines, catalog, ("grid", "column", "row")))
    return cells.where(~is_numeric(F.col("token"))).select(
        "operand_id", "line_no", F.col("position").cast("int").alias("position"), "token"
    )


def text_profile(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The :func:`line_profile` of every grid, column and row operand with lines."""
    return line_profile(lines_of(lines, catalog, ("grid", "column", "row")), "operand_id")


def line_profile(lines: DataFrame, *keys: str) -> DataFrame:
    """One pass over text lines: for each value of ``keys``, the distinct
    lines, most tokens on one line, unparseable tokens and zero tokens.

    Returns (keys, lines, widest, bad, zeros).
    """
    # The token array is built once and then both measured and exploded;
    # splitting inside the generator's row would repeat the split per token.
    split_lines = distinct_lines(lines).select(*keys, tokens(F.col("line")).alias("_toks"))
    toks = split_lines.select(*keys, F.size("_toks").alias("_n"), F.posexplode_outer("_toks").alias("_pos", "_tok"))
    return toks.groupBy(*keys).agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("lines"),
        F.max("_n").alias("widest"),
        F.count_if(F.col("_tok").isNotNull() & ~is_numeric(F.col("_tok"))).alias("bad"),
        F.count_if(is_zero(numeric_value(F.col("_tok")))).alias("zeros"),
    )


def zero_counts(lines: DataFrame, catalog: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Zero tokens written in each grid, column or row operand.

    ``failed`` is true when any token is not a number; ``zeros`` is then null.
    Operands with no lines count no zeros. ``profile`` is a precomputed
    :func:`text_profile` of the same input.
    """
    wanted = catalog.where(F.col("layout").isin("grid", "column", "row")).select("operand_id")
    counted = profile if profile is not None else text_profile(lines, catalog)
    bad = F.coalesce(F.col("bad"), F.lit(0))
    return wanted.join(counted, "operand_id", "left").select(
        "operand_id",
        F.when(bad > 0, F.lit(None).cast("bigint"))
        .otherwise(F.coalesce(F.col("zeros"), F.lit(0)).cast("bigint"))
        .alias("zeros"),
        (bad > 0).alias("failed"),
    )


def _fields(numbered_or_distinct: DataFrame) -> DataFrame:
    return numbered_or_distinct.withColumn("_f", tokens(F.col("line"))).withColumn(
        "n_fields", F.size("_f")
    )


def _coordinate_lines(lines: DataFrame, catalog: DataFrame, layout: str, arity) -> DataFrame:
    """Distinct lines of ``layout`` with their fields and validity flags.

    ``arity`` is the expected number of coordinates (a column). A line of the
    right length is *well formed* when its coordinates are whole numbers and
    its last field is numeric.
    """
    with_fields = _fields(distinct_lines(lines_of(lines, catalog, (layout,))))
    d = arity
    coords = F.transform(F.slice(F.col("_f"), 1, F.greatest(d, F.lit(1))), lambda t: whole_value(t))
    value = numeric_value(_at(F.col("_f"), -1))
    return (
        with_fields.withColumn("_d", d)
        .withColumn("_right_len", F.col("n_fields") == F.col("_d") + 1)
        .withColumn("coords", F.when(F.col("_right_len"), coords))
        .withColumn("v", F.when(F.col("_right_len"), value))
        .withColumn(
            "_well_formed",
            F.col("_right_len")
            & F.forall(F.col("coords"), lambda c: c.isNotNull())
            & F.col("v").isNotNull(),
        )
    )


def _with_c_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "operand_id",
        *[_at(F.col("coords"), k + 1).alias(f"c{k}") for k in range(4)],
        "v",
    )


def _tensor_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return _coordinate_lines(lines, catalog, "coord_lines", F.col("tensor_order"))


def read_tensor_coords(lines: DataFrame, catalog: DataFrame, min_order: int = 3,
                       strict: bool = False) -> DataFrame:
    """Coordinate-line tensors as (operand_id, coords, v).

    Operands whose order is null or below ``min_order`` give no rows. Lines
    with a wrong field count are skipped. A line of right length with a bad
    number is skipped, or, when ``strict``, fails its whole operand.
    """
    parsed = _tensor_lines(lines, catalog).where(
        F.col("tensor_order").isNotNull() & (F.col("tensor_order") >= min_order)
    )
    if strict:
        failed = tensor_failures(lines, catalog, min_order)
        parsed = parsed.join(failed.select("operand_id"), "operand_id", "left_anti")
    return parsed.where(F.col("_well_formed")).select("operand_id", "coords", "v")


def read_tensor(lines: DataFrame, catalog: DataFrame, min_order: int = 3,
                strict: bool = False) -> DataFrame:
    """As :func:`read_tensor_coords`, with coordinates as columns c0..c3."""
    return _with_c_columns(read_tensor_coords(lines, catalog, min_order, strict))


def tensor_failures(lines: DataFrame, catalog: DataFrame, min_order: int = 1) -> DataFrame:
    """Tensor operands that a strict read fails: a right-length line with a bad number."""
    parsed = _tensor_lines(lines, catalog).where(
        F.col("tensor_order").isNotNull() & (F.col("tensor_order") >= min_order)
    )
    return (
        parsed.where(F.col("_right_len") & ~F.col("_well_formed"))
        .groupBy("operand_id")
        .agg(F.min(F.struct("file_name", "byte_offset", "line")).alias("_first"))
        .select("operand_id", F.col("_first.line").alias("first_bad_line"))
    )


def rejected_tensor_orders(catalog: DataFrame, min_order: int = 3) -> DataFrame:
    """Coordinate-line tensors whose order a reader rejects (null or too small)."""
    return catalog.where(
        (F.col("layout") == "coord_lines")
        & (F.col("tensor_order").isNull() | (F.col("tensor_order") < min_order))
    ).select("operand_id", "tensor_order")


def _triplet_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return _coordinate_lines(lines, catalog, "triplets", F.lit(2))


def triplet_failures(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Triplet operands with a bad number on a 3-field line, with the first such line."""
    parsed = _triplet_lines(lines, catalog)
    return (
        parsed.where(F.col("_right_len") & ~F.col("_well_formed"))
        .groupBy("operand_id")
        .agg(F.min(F.struct("file_name", "byte_offset", "line")).alias("_first"))
        .select(
            "operand_id",
            F.col("_first.file_name").alias("file_name"),
            F.col("_first.byte_offset").alias("byte_offset"),
            F.col("_first.line").alias("first_bad_line"),
        )
    )


def read_triplets(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Triplet operands as entries (operand_id, i, j, v), zeros kept.

    Lines with other than three fields are skipped; an operand with a bad
    number on any three-field line fails and gives no rows.
    """
    parsed = _triplet_lines(lines, catalog)
    failed = triplet_failures(lines, catalog).select("operand_id")
    good = parsed.where(F.col("_right_len")).join(failed, "operand_id", "left_anti")
    return good.select(
        "operand_id",
        _at(F.col("coords"), 1).alias("i"),
        _at(F.col("coords"), 2).alias("j"),
        "v",
    )


def bad_arity(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of tensor and triplet files whose field count is wrong.

    Expected fields: tensor_order + 1 for ``coord_lines`` (null order: every
    line is reported), 3 for ``triplets``. Blank lines have 0 fields.
    """
    numbered = _fields(numbered_lines_of(lines, catalog, ("coord_lines", "triplets")))
    expected = F.when(F.col("layout") == "triplets", F.lit(3)).otherwise(
        F.col("tensor_order") + F.lit(1)
    )
    return (
        numbered.withColumn("expected", expected.cast("int"))
        .where(F.col("expected").isNull() | (F.col("n_fields") != F.col("expected")))
        .select("operand_id", "line_no", F.col("n_fields").cast("int").alias("n_fields"), "expected")
    )


def distinct_line_counts(lines: DataFrame, catalog: DataFrame, layouts: tuple[str, ...]) -> DataFrame:
    """Distinct lines per operand (operands without lines are absent)."""
    return (
        lines_of(lines, catalog, layouts)
        .select(*LINE_KEY)
        .distinct()
        .groupBy("operand_id")
        .agg(F.count("*").alias("lines"))
    )
