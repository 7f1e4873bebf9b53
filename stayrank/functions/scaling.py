"""Min-max scaling."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Bounds(NamedTuple):
    """Lower and upper scaling bounds. Both are None for an empty or all-null column."""

    low: float | None
    high: float | None

    @property
    def span(self) -> float:
        return 0.0 if self.low is None else float(self.high) - float(self.low)


def min_max_scale(value: Column, bounds: Bounds) -> Column:
    """Scale so the bounds map to 0 and 1, clipping at the upper bound. A zero-width range gives 0."""
    if not bounds.span:
        return F.when(value.isNotNull(), 0.0)
    clipped = F.when(value > bounds.high, bounds.high).otherwise(value)
    return (clipped - float(bounds.low)) / bounds.span
