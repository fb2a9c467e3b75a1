"""Pearson correlation from exact integer moments.

For a pair (x, y) the aggregate keeps n, sum x, sum y, sum x^2, sum y^2 and sum xy over
the rows where both are non-NULL, as decimal(38,0) sums of integers.  Integer sums do not
depend on row order or on how rows are split across tasks, so the coefficient is the
same bit for bit however the data is partitioned, and a constant column is detected
exactly (its centred sum of squares is 0) instead of through floating-point noise.
All moments of all pairs go into one aggregate, one pass over the rows with a map-side
partial aggregate, so only one small row per task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"
MOMENTS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def moment_aggs(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregate expressions for the six moments of (x, y), named ``{prefix}_{moment}``."""
    both = x.isNotNull() & y.isNotNull()
    xe = x.cast(_EXACT)
    ye = y.cast(_EXACT)

    def total(expr: Column) -> Column:
        return F.sum(F.when(both, expr))

    return [
        F.count_if(both).alias(f"{prefix}_n"),
        total(xe).alias(f"{prefix}_sx"),
        total(ye).alias(f"{prefix}_sy"),
        total(xe * xe).alias(f"{prefix}_sxx"),
        total(ye * ye).alias(f"{prefix}_syy"),
        total(xe * ye).alias(f"{prefix}_sxy"),
    ]


def pearson_from_moments(prefix: str) -> Column:
    """Correlation from the moments named by ``moment_aggs``; NULL when undefined."""
    n, sx, sy, sxx, syy, sxy = (F.col(f"{prefix}_{m}") for m in MOMENTS)
    ne = n.cast(_EXACT)
    cov = ne * sxy - sx * sy
    var_x = ne * sxx - sx * sx
    var_y = ne * syy - sy * sy
    r = cov.cast("double") / F.sqrt(var_x.cast("double") * var_y.cast("double"))
    defined = (n >= 2) & (var_x > 0) & (var_y > 0)
    return F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
