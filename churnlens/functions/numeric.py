"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals the way NumPy does: scale, rint, unscale.

    ``rint`` rounds halves to even on the scaled binary value, which is what
    ``numpy.round`` does; Spark's ``round``/``bround`` work on decimals and
    differ on inputs such as 0.575.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
