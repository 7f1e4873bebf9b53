"""Weights and bins for recency, frequency and monetary value (RFM)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of each measure when clustering examples.
RFM_WEIGHTS = {"recency": 0.3, "frequency": 0.4, "monetary": 0.3}

# Lower bound of each bin, as a fraction of the measure's maximum. A low day count means "high" recency.
RFM_BINS = {
    "recency": {"high": 0.0, "medium": 0.33, "low": 0.66},
    "frequency": {"low": 0.0, "medium": 0.20, "high": 0.80},
    "monetary": {"low": 0.0, "medium": 0.15, "high": 0.50},
}

MEASURES = list(RFM_WEIGHTS)
WEIGHTED_MEASURES = [f"{measure}_weighted" for measure in MEASURES]


def rfm_bin(measure: str, max_value: float | None) -> Column:
    """Return the label of the last bin whose lower bound is at or below the measure's value."""
    value = F.col(measure)
    label = F.when(value.isNull(), "null").when(value < 0, "out_of_range")
    for name, min_fraction in reversed(RFM_BINS[measure].items()):
        label = label.when(value >= min_fraction * (max_value or 0), name)
    return label
