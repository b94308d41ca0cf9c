"""Column expressions that turn raw feed text into typed values.

All of these are built-in Spark expressions (no Python UDF), so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of every raw field: space, tab, CR, LF.
_WHITESPACE = " \t\r\n"

# Text that the Silver cleaners treat as a missing value (exact case).
SILVER_NULL_TOKENS = ["", "nan", "None", "NULL", "null"]
# Text that the warehouse load treats as missing, compared in lower case.
GOLD_NULL_TOKENS = ["", "nan", "none", "null", "<na>"]

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. 'inf', 'NaN', '12,5', '1d' and '0x1F' do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The only characters such a number can contain.
_NUMBER_CHARS = "0123456789+-.eE"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def strip_outer(col: Column) -> Column:
    """Trim spaces, tabs, CR and LF from both ends (plain ``trim`` keeps tabs)."""
    return F.btrim(col, F.lit(_WHITESPACE))


def strip_outer_quoted(col: Column) -> Column:
    """Trim, remove every leading and trailing double quote, then trim again."""
    return strip_outer(F.btrim(strip_outer(col), F.lit('"')))


def silver_text(col: Column, quoted: bool = False) -> Column:
    """Silver text rule: trim (and unquote), then the exact-case null tokens become NULL."""
    value = strip_outer_quoted(col) if quoted else strip_outer(col)
    return F.when(~value.isin(SILVER_NULL_TOKENS), value)


def is_gold_null_token(value: Column) -> Column:
    return F.lower(value).isin(GOLD_NULL_TOKENS)


def gold_text(col: Column) -> Column:
    """Warehouse text rule: trim, then the case-insensitive null tokens become NULL."""
    value = strip_outer(col)
    return F.when(~is_gold_null_token(value), value)


def is_number(col: Column) -> Column:
    return col.rlike(NUMBER_PATTERN)


def to_double(col: Column) -> Column:
    """A decimal number as double; anything else (or an infinite value) is NULL.

    Only text made of digits, signs, '.', 'e' and 'E' is cast, which rules out
    'NaN', 'Infinity', '1d' and hex forms that the cast would accept; the cast
    itself rejects misplaced signs and points. This character test is much
    cheaper per field than matching ``NUMBER_PATTERN``, with the same result.
    """
    plain = F.translate(col, _NUMBER_CHARS, "") == F.lit("")
    value = F.when(plain, col.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def to_int(col: Column) -> Column:
    """A decimal number truncated to int; out-of-range values are NULL."""
    value = to_double(col)
    return F.when(value.between(_INT_MIN, _INT_MAX), value.cast("int"))


def with_numbers(df: DataFrame, doubles: list[str] | tuple[str, ...] = (),
                 ints: list[str] | tuple[str, ...] = (), longs: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Replace text columns by numbers (:func:`to_double` / :func:`to_int` rules).

    ``longs`` are truncated like ``ints`` but keep every digit of a 64-bit number. Two projections: the guarded cast, then the range checks on its result, so
    that the text is cast once per value.
    """
    if longs:
        df = df.withColumns({c: F.when(F.translate(F.col(c), _NUMBER_CHARS, "") == F.lit(""), F.col(c)).try_cast("decimal(38,18)")
                             for c in longs})
        df = df.withColumns({c: F.when(F.col(c).between(-(1 << 63), (1 << 63) - 1), F.col(c).cast("long")) for c in longs})
    cols = [*doubles, *ints]
    if not cols:
        return df
    cast = df.withColumns({
        c: F.when(F.translate(F.col(c), _NUMBER_CHARS, "") == F.lit(""), F.col(c)).try_cast("double")
        for c in cols
    })
    finite = {c: F.when(F.abs(F.col(c)) < F.lit(float("inf")), F.col(c)) for c in doubles}
    whole = {c: F.when(F.col(c).between(_INT_MIN, _INT_MAX), F.col(c).cast("int")) for c in ints}
    return cast.withColumns({**finite, **whole})


def positive(col: Column) -> Column:
    """True when a number is above zero; NULL counts as not positive."""
    return F.coalesce(col > 0, F.lit(False))
