"""Text forms of entries, written with built-in Spark expressions only.

Doubles are written in the shortest decimal that reads back to the same
value, laid out like the JVM's ``Double.toString``: plain notation with at
least one fractional digit from one thousandth up to ten million
(``3.0``, ``-0.5``, ``0.001``), computerised scientific notation outside it
(``1.0E7``, ``1.0E-4``), and ``NaN``, ``Infinity``, ``-Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Seventeen significant digits always identify a double exactly.
_MAX_DIGITS = 17


def _shortest_scientific(magnitude: Column) -> Column:
    """``d.ddde±xx`` with the fewest significant digits that read back exactly.

    For each length the JVM's rounded form is tried first, then the same
    digits cut short, which covers the rare tie the JVM rounds upwards.
    """
    longest = F.format_string(f"%.{_MAX_DIGITS - 1}e", magnitude)
    long_mantissa = F.substring_index(longest, "e", 1)
    long_exponent = F.substring_index(longest, "e", -1)
    candidates = []
    for digits in range(1, _MAX_DIGITS + 1):
        rounded = F.format_string(f"%.{digits - 1}e", magnitude)
        cut = F.concat(F.substring(long_mantissa, 1, digits + (1 if digits > 1 else 0)),
                       F.lit("e"), long_exponent)
        candidates.append(F.when(rounded.cast("double") == magnitude, rounded))
        candidates.append(F.when(cut.cast("double") == magnitude, cut))
    return F.coalesce(*candidates)


def _has_shorter_text(magnitude: Column) -> Column:
    """Whether fewer digits than the JVM writes read back to the same value.

    Only values written with 16 digits or more can have that, and values
    below the normal range, which have fewer than 15 significant digits.
    """
    text = magnitude.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    power = F.when(F.contains(text, F.lit("E")), F.substring_index(text, "E", -1).try_cast("int")).otherwise(0)
    digits = F.translate(mantissa, ".", "").try_cast("bigint")
    cut = F.call_function("div", digits, F.lit(10).cast("bigint"))
    exponent = F.concat(F.lit("E"), (power - F.length(F.substring_index(mantissa, ".", -1)) + 1).cast("string"))
    near = (F.concat(cut.cast("string"), exponent).cast("double") == magnitude) | (
        F.concat((cut + 1).cast("string"), exponent).cast("double") == magnitude
    )
    return (magnitude < 2.3e-308) | ((F.length(text) > 16) & near)


def _layout(value: Column, sci: Column) -> Column:
    """Lay out the shortest scientific form ``sci`` of ``|value|`` like the JVM."""
    magnitude = F.abs(value)
    mantissa = F.substring_index(sci, "e", 1)
    exponent = F.substring_index(sci, "e", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    # Plain layout, exponent >= 0: integer part padded with zeros, then the rest.
    whole_len = exponent + F.lit(1)
    int_part = F.call_function("rpad", digits, whole_len, F.lit("0"))
    frac_part = F.call_function("substr", digits, whole_len + F.lit(1))
    frac_part = F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    plain_big = F.concat(int_part, F.lit("."), frac_part)
    # Plain layout, exponent < 0: leading zeros after the point.
    plain_small = F.concat(
        F.lit("0."), F.call_function("repeat", F.lit("0"), -exponent - F.lit(1)), digits
    )
    tail = F.call_function("substr", digits, F.lit(2))
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.lit("."),
        F.when(tail == "", F.lit("0")).otherwise(tail),
        F.lit("E"),
        exponent.cast("string"),
    )
    body = (
        F.when((magnitude >= 1e-3) & (magnitude < 1e7) & (exponent >= 0), plain_big)
        .when((magnitude >= 1e-3) & (magnitude < 1e7), plain_small)
        .otherwise(scientific)
    )
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("NaN"))
        .when(value == float("inf"), F.lit("Infinity"))
        .when(value == float("-inf"), F.lit("-Infinity"))
        .when(value == 0.0, value.cast("string"))
        .when(value < 0, F.concat(F.lit("-"), body))
        .otherwise(body)
    )


def with_double_text(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add column ``out``: the shortest round-trip text of double column ``value``.

    Spark's own text is already the shortest for nearly all values; only the
    others are searched for their digits and laid out anew. That search is a
    long expression: inside ``transform`` it stays out of the generated code,
    which the JVM would otherwise find too long to compile.
    """
    longer = ~F.isnan(value) & (F.abs(value) != float("inf")) & (F.col(value) != 0.0)
    found = F.transform(F.array(F.col(value)), lambda v: F.struct(v.alias("v"), _shortest_scientific(F.abs(v)).alias("sci")))
    laid_out = F.transform(found, lambda f: _layout(f["v"], f["sci"]))[0]
    return df.withColumn(
        out, F.when(longer & _has_shorter_text(F.abs(F.col(value))), laid_out).otherwise(F.col(value).cast("string"))
    )


def with_entry_line(df: DataFrame, out: str = "line") -> DataFrame:
    """Add ``out``: each entry (columns i, j, v) written as ``(i, j) -> v``."""
    texted = with_double_text(df, "v", "__v_text")
    return texted.withColumn(
        out,
        F.concat(F.lit("("), F.col("i").cast("string"), F.lit(", "), F.col("j").cast("string"),
                 F.lit(") -> "), F.col("__v_text")),
    ).drop("__v_text")


def with_triplet_line(df: DataFrame, out: str = "line") -> DataFrame:
    """Add ``out``: each entry written as ``i j v``, the form the triplet reader loads."""
    texted = with_double_text(df, "v", "__v_text")
    return texted.withColumn(
        out, F.concat_ws(" ", F.col("i").cast("string"), F.col("j").cast("string"), F.col("__v_text"))
    ).drop("__v_text")
