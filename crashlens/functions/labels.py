"""Recoding of the injury outcome into a 0/1 fatal label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions._util import col_of
from crashlens.schema import KILLED, NON_FATAL


def recode_label(c, positive: str = KILLED, negatives: Sequence[str] = NON_FATAL) -> Column:
    """1 for the positive class, 0 for a listed negative, null otherwise.

    Comparison is exact: case and spaces matter, so 'Unknown' and 'killed'
    give null.
    """
    c = col_of(c)
    return F.when(c == positive, F.lit(1)).when(c.isin(*negatives), F.lit(0)).cast("int")


def binarize_label(c, positive: str = KILLED) -> Column:
    """1 when the value equals ``positive`` exactly, else 0 (null included)."""
    return F.when(col_of(c) == positive, F.lit(1)).otherwise(F.lit(0)).cast("int")
