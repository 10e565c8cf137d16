"""Statistical bounds used when turning a measured share into a constraint."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normal quantile for a one-sided 97.5% confidence bound.
Z_975 = 1.96


def share_lower_bound(p: Column, n: Column) -> Column:
    """Lower confidence bound of a share ``p`` measured over ``n`` rows.

    ``floor(100 * (p - 1.96 * sqrt(p * (1 - p) / n))) / 100``, never below 0.
    """
    raw = F.floor(F.lit(100.0) * (p - F.lit(Z_975) * F.sqrt(p * (F.lit(1.0) - p) / n))) / F.lit(100.0)
    return F.greatest(raw.cast("double"), F.lit(0.0))


def share_lower_bound_value(p: float, n: int) -> float:
    """The same bound for one Python value."""
    raw = math.floor(100.0 * (p - Z_975 * math.sqrt(p * (1.0 - p) / n))) / 100.0
    return max(raw, 0.0)
