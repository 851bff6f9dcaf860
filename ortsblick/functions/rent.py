"""Rent-index class to euros per square metre."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ortsblick.functions.keys import col_of

# Rent-index class -> euros per m², the interpolation anchors of the rent curve.
RENT_ANCHORS = [(1.0, 9.0), (1.5, 11.0), (1.7, 12.0), (1.9, 13.2), (2.1, 14.4),
                (2.3, 15.6), (2.5, 16.8), (2.9, 19.0)]


def interpolate_rent(c, anchors=RENT_ANCHORS) -> Column:
    """Piecewise-linear euros per m² for a rent class, clamped at both ends.

    Written as one CASE chain over the sorted anchors (no ``greatest``/``least``,
    which would turn a NULL class into the lowest rent).  NULL stays NULL.
    """
    pts = sorted(anchors)
    x = col_of(c).cast("double")
    expr = F.when(x.isNull(), F.lit(None).cast("double"))
    expr = expr.when(x <= pts[0][0], F.lit(pts[0][1]))
    for (x0, y0), (x1, y1) in zip(pts, pts[1:]):
        slope = (y1 - y0) / (x1 - x0)
        expr = expr.when(x <= x1, F.lit(y0) + (x - F.lit(x0)) * F.lit(slope))
    return expr.otherwise(F.lit(pts[-1][1]))
