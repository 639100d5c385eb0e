"""Text functions: key normalisation, labels, row documents and tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions._util import col_of

# A token is a maximal run of two or more letters, digits or underscores of
# any script, taken from lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def normalize_key(c) -> Column:
    """Trim spaces (only spaces, not tabs) from both ends and upper-case."""
    return F.upper(F.trim(col_of(c).cast("string")))


def is_valid_key(c, placeholders: Sequence[str] = ("", "UNSPECIFIED")) -> Column:
    """True for a normalised key that is neither null nor a placeholder."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*placeholders)


def group_label(keys: Sequence, count=None, sep: str = ", ") -> Column:
    """Join key values as text; a null key is written 'None'.

    With ``count`` the count is appended in plain decimal digits.
    """
    parts = [F.coalesce(col_of(k).cast("string"), F.lit("None")) for k in keys]
    if count is not None:
        parts.append(col_of(count).cast("string"))
    return F.concat_ws(sep, *parts)


def plain_decimal(c) -> Column:
    """A double as its shortest exact decimal with at least one fractional
    digit and no exponent (38.0, 0.25, 10000000.0); other types as text."""
    text = col_of(c).cast("string")
    # Very large and very small numbers print with an exponent: move the point in their digits instead.
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", i)
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    power = part(4).try_cast("int")
    above = F.when(F.length(digits) > power + 1, F.substring(digits, F.lit(1), power + 1)).otherwise(F.rpad(digits, power + 1, "0"))
    below = F.when(F.length(digits) > power + 1, F.substring(digits, power + 2, F.length(digits))).otherwise("0")
    large = F.concat(part(1), above, F.lit("."), below)
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(text.contains("E"), F.when(power >= 0, large).otherwise(small)).otherwise(text)


def row_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """Non-null values of ``columns`` joined by single spaces in column order.

    Text is copied as it is; doubles print as plain decimals; other values
    as Spark's text form.
    """
    parts = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            parts.append(F.when(~F.isnan(c), plain_decimal(c)))
        elif isinstance(dtype, T.StringType):
            parts.append(c)
        else:
            parts.append(c.cast("string"))
    return F.concat_ws(" ", *parts)


def has_visible_text(c) -> Column:
    """True when the text holds at least one non-whitespace character."""
    return col_of(c).rlike(r"(?U)\S")


def tokenize(c) -> Column:
    """Lower-case (Unicode) and split into word tokens, repeats kept.

    'Café 4-dr SUV/x 25.0' gives ['café', 'dr', 'suv', '25'].
    """
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(TOKEN_PATTERN), 0)
