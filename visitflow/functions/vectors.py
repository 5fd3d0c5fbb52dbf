"""Element-wise arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_arrays(a: Column, b: Column) -> Column:
    """Add two numeric arrays element by element, to the shorter length.

    ``zip_with`` alone pads the shorter side with nulls, so the result is cut
    to ``least(size(a), size(b))``. A null array gives a null result.
    """
    summed = F.zip_with(a, b, lambda x, y: x + y)
    n = F.least(F.size(a), F.size(b))
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.slice(summed, 1, n))
