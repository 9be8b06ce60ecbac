"""Labelled intervals of numbers."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_bins(c, breaks, labels) -> Column:
    """Label of the interval that holds a number.  An interval leaves out its lower
    break and includes its upper one; breaks may be infinite.  NULL, NaN and numbers
    in no interval give NULL."""
    if len(breaks) != len(labels) + 1 or any(a >= b for a, b in zip(breaks, breaks[1:])):
        raise ValueError("breaks must rise and number one more than the labels")
    value = F.col(c) if isinstance(c, str) else c
    found = F.when(F.isnan(value.cast("double")), F.lit(None).cast("string"))
    for low, high, label in zip(breaks, breaks[1:], labels):
        inside = value.isNotNull()
        if not math.isinf(low):
            inside &= value > F.lit(Decimal(str(low)))
        if not math.isinf(high):
            inside &= value <= F.lit(Decimal(str(high)))
        found = found.when(inside, label)
    return found
