"""Column expressions that split text lines into tokens and read numbers.

All of them are built-in Spark expressions, so parsing runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between tokens: runs of white space and commas.
SEPARATOR_PATTERN = r"[\s,]+"

# A numeric token, in ASCII only: optional sign, digits with an optional
# fraction (or a fraction alone), optional exponent; or NaN, Inf, Infinity in
# any case with an optional sign. (\z is the very end; $ would allow a line end after it.)
NUMERIC_PATTERN = (
    r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))\z"
)

# A whole number written as a coordinate: optional sign, ASCII digits,
# optionally a point followed only by zeros ("2.0" is 2, "2.5" is not whole).
WHOLE_PATTERN = r"^[+-]?[0-9]+(?:\.0*)?\z"


def tokens(line: Column) -> Column:
    """The tokens of a line: split on separators, empty strings dropped."""
    return F.array_remove(F.split(line, SEPARATOR_PATTERN), "")


def is_numeric(token: Column) -> Column:
    """True when the token is a number (see ``NUMERIC_PATTERN``)."""
    return token.rlike(NUMERIC_PATTERN)


def number(token: Column) -> Column:
    """The double a token stands for, given that it :func:`is_numeric`.

    Spark's cast reads every spelling the pattern admits ("1e5", ".5", "5.",
    "inf", "-Infinity", "NaN" in any case) except a signed NaN, which is
    read explicitly.
    """
    return F.coalesce(
        token.try_cast("double"),
        F.when(F.lower(token).isin("+nan", "-nan"), F.lit(float("nan"))),
    )


def numeric_value(token: Column) -> Column:
    """The double a numeric token stands for; null for a bad token.

    The pattern is checked first, since the cast alone would also accept
    forms such as "1d" or hexadecimal.
    """
    return F.when(is_numeric(token), number(token))


def whole_value(token: Column) -> Column:
    """The exact 64-bit integer a whole-number token stands for; null otherwise.

    The text is cast directly (after removing a ``.000`` suffix), never
    through a double, so indices above 2^53 stay exact.
    """
    return F.when(
        token.rlike(WHOLE_PATTERN),
        F.regexp_replace(token, r"\.0*$", "").try_cast("bigint"),
    )


def is_zero(value: Column) -> Column:
    """True for 0.0 and -0.0; false for NaN, infinities and other numbers."""
    return value == F.lit(0.0)
