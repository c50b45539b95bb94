"""Column expressions shared by every operator.

All but ``composed`` are built from ``pyspark.sql.functions`` so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` removes: Unicode white space plus
# the four ASCII information separators.  Java's ``(?U)\s`` covers the former.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Text that reads as a plain decimal number: optional sign, digits, and an
# optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Text a lenient numeric parser accepts: decimals with optional leading or
# trailing point digits and an optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles the way pandas does, without Spark's ANSI error.

    x / 0 is +infinity or -infinity by the sign of x, 0 / 0 is NULL, and a
    NULL operand gives NULL.  Decimals are cast to double first, so the
    quotient keeps full double precision.
    """
    num = col_of(numerator).cast("double")
    den = col_of(denominator).cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / F.when(den != 0, den))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value here, as it is in pandas."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """Keep finite doubles; NaN and both infinities become NULL."""
    c = col_of(c).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces
    included (Spark's ``trim`` removes only the ASCII space)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def composed(c: Column | str) -> Column:
    """Text in Unicode normal form C, so that an accent is encoded one way.

    Spark has no function for it; this one runs in Python over Arrow
    batches, so apply it to summed rows, not to lines."""

    @F.pandas_udf("string")
    def compose(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC")

    return compose(col_of(c))


def lenient_double(c: Column | str) -> Column:
    """Text to double; text that is not a number becomes NULL."""
    text = F.trim(strip_text(col_of(c).cast("string")))
    return F.when(text.rlike(NUMERIC_TEXT), text.cast("double"))


def strict_double(c: Column | str, what: str = "value") -> Column:
    """Text to double; text that is not a plain decimal number stops the job."""
    text = strip_text(col_of(c).cast("string"))
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(text.rlike(DECIMAL_TEXT), text.cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a number: "), text)).cast("double")
        )
    )


def round2_half_even(c: Column | str) -> Column:
    """Round a double to two places with ties to even on its binary value,
    as ``round(frame, 2)`` does (``rint(x * 100) / 100``)."""
    return F.rint(col_of(c).cast("double") * 100) / 100


def dollar_label(c: Column | str) -> Column:
    """Short money label: ``1.23M`` from a million, ``1.23K`` from a
    thousand, otherwise the amount with one or two decimals.

    Negative amounts are never shortened and there is no suffix past
    millions.  Rounding is half-to-even on the double value, which is what
    Python's ``'%.2f'`` formatting does.
    """
    x = col_of(c).cast("double")
    plain = F.regexp_replace(_two_places(x), r"(\.[0-9])0$", "$1")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x >= 1_000_000, F.concat(_two_places(x / 1_000_000), F.lit("M")))
        .when(x >= 1_000, F.concat(_two_places(x / 1_000), F.lit("K")))
        .otherwise(plain)
    )


def _two_places(x: Column) -> Column:
    # SQL format_number with a pattern formats the exact binary value with
    # half-even rounding and no grouping separators.
    return F.call_function("format_number", x, F.lit("0.00"))
