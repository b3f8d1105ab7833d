"""Column helpers for on-chain amounts.

Amounts are unsigned integers of up to 256 bits.  They travel as decimal digit
strings because ``decimal(38,0)`` holds only about 126 bits.  Everything here
is a built-in Spark expression, except two Arrow-batched pandas UDFs that need
Python's exact big integers: :func:`wide_hex_to_decimal` (only for the rare
words wider than 120 bits, on a filtered branch) and
:func:`exact_relative_change` (the exact ratio behind a tax percentage).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

DIGITS = r"^[0-9]+$"


def is_digits(col: Column) -> Column:
    """True for a non-empty decimal digit string."""
    return col.rlike(DIGITS)


def is_zero_amount(col: Column) -> Column:
    """True for a digit string whose value is zero ('0', '000')."""
    return col.rlike(r"^0+$")


def strip_leading_zeros(col: Column) -> Column:
    """The digit string without leading zeros ('0' stays '0')."""
    return F.regexp_replace(col, r"^0+(?=[0-9])", "")


def scaled_double(digits: Column, exponent) -> Column:
    """``digits * 10**exponent`` as the nearest double.

    The value is built as the text ``<digits>E<exponent>`` and parsed, which
    rounds once and correctly however many digits there are.
    """
    exp = exponent if isinstance(exponent, Column) else F.lit(int(exponent))
    return F.concat(digits, F.lit("E"), exp.cast("string")).try_cast("double")


def numeric_order_key(digits: Column) -> Column:
    """A struct that sorts digit strings by numeric value."""
    stripped = strip_leading_zeros(digits)
    return F.struct(F.length(stripped).alias("len"), stripped.alias("digits"))


# Hex words of at most 30 significant digits (120 bits) are two 15-digit limbs,
# combined exactly in decimal(38,0); wider words take the Python branch.
_LIMB_HEX = 15
NARROW_HEX_DIGITS = 2 * _LIMB_HEX


def significant_hex(word: Column) -> Column:
    """A hex word without its leading zeros."""
    return F.regexp_replace(word, r"^0+", "")


def fits_decimal(word: Column) -> Column:
    """True when a hex word's value has at most 120 bits."""
    return F.length(significant_hex(word)) <= NARROW_HEX_DIGITS


def hex_word_to_decimal(word: Column) -> Column:
    """Exact decimal digit string of a hex word of at most 120 bits (null for wider words)."""
    padded = F.lpad(significant_hex(word), NARROW_HEX_DIGITS, "0")
    hi = F.conv(F.substring(padded, 1, _LIMB_HEX), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(padded, 1 + _LIMB_HEX, _LIMB_HEX), 16, 10).cast("decimal(38,0)")
    value = (hi * F.lit(16**_LIMB_HEX).cast("decimal(38,0)") + lo).cast("decimal(38,0)")
    return F.when(fits_decimal(word), value.cast("string"))


@pandas_udf(T.StringType())
def wide_hex_to_decimal(words: pd.Series) -> pd.Series:
    """Exact decimal digit string of hex words of any width (the rare wide branch)."""
    return pd.Series([None if w is None else str(int(w, 16)) for w in words], dtype=object)


def hex_word_to_long(word: Column) -> Column:
    """A 64-hex-digit word as bigint, null when it exceeds 2**63 - 1."""
    significant = F.regexp_replace(word, r"^0+", "")
    fits = (F.length(significant) < 16) | (
        (F.length(significant) == 16) & (F.substring(significant, 1, 1) < F.lit("8"))
    )
    return F.when(fits, F.conv(F.substring(word, 49, 16), 16, 10).cast("bigint"))


@pandas_udf(T.DoubleType())
def exact_relative_change(expected: pd.Series, actual: pd.Series) -> pd.Series:
    """Nearest double to ``(expected - actual) / expected`` for digit strings of any length."""
    out = []
    for e, a in zip(expected, actual):
        if e is None or a is None:
            out.append(None)
            continue
        den = int(e)
        out.append(None if den == 0 else (den - int(a)) / den)
    return pd.Series(out, dtype="float64")
