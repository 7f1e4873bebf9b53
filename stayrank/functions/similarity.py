"""Listing similarity, computed as a weighted mean of five per-attribute terms."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrank.functions.scaling import Bounds

# Catalogue column for each term. Categorical terms are scored by exact match, numeric terms by distance.
CATEGORICAL_TERMS = {
    "superhost": "host_is_superhost",
    "neighbourhood": "neighbourhood_group_cleansed",
}
NUMERIC_TERMS = {
    "accommodates": "accommodates",
    "price": "price",
    "rating": "review_scores_rating",
}

ATTRIBUTES = [*CATEGORICAL_TERMS.values(), *NUMERIC_TERMS.values()]
SCORE_COLUMNS = [
    "listing_sim",
    *(f"{term}_sim" for term in (*CATEGORICAL_TERMS, *NUMERIC_TERMS)),
]

# Scores equal to nine decimal places are ties, so floating-point noise does not affect ranking.
SCORE_SCALE = 1e9


@dataclass(frozen=True)
class Weights:
    """Relative weights of the similarity terms. They do not need to sum to 1."""

    superhost: float = 0.20
    neighbourhood: float = 0.25
    accommodates: float = 0.10
    price: float = 0.35
    rating: float = 0.10

    def __post_init__(self):
        if min(asdict(self).values()) < 0 or not 0 < self.total < math.inf:
            raise ValueError(
                f"Weights must be finite, not negative and not all zero: {self}"
            )

    @classmethod
    def of(cls, values: Sequence[float]) -> "Weights":
        """Create weights from one value per term, in field order."""
        terms = [field.name for field in fields(cls)]
        if len(values) != len(terms):
            raise ValueError(
                f"Give one weight each for {', '.join(terms)}; got {len(values)}."
            )
        return cls(*values)

    @property
    def total(self) -> float:
        return math.fsum(asdict(self).values())

    def share(self, term: str) -> float:
        return getattr(self, term) / self.total


@dataclass(frozen=True)
class Similarity:
    """Weighted similarity metric with numeric attributes scaled by their catalogue bounds."""

    bounds: Mapping[str, Bounds]
    weights: Weights = Weights()

    @cached_property
    def scores(self) -> dict[str, Column]:
        """``listing_sim`` and per-term scores for the attribute structs ``x`` and ``y``. Numeric nulls propagate."""
        x, y = F.col("x"), F.col("y")
        terms = {
            term: F.when(x[name] == y[name], 1).otherwise(0)
            for term, name in CATEGORICAL_TERMS.items()
        }
        for term, name in NUMERIC_TERMS.items():
            abs_diff = F.abs(x[name].cast("double") - y[name])
            span = self.bounds[name].span
            terms[term] = (
                1.0 - abs_diff / span if span else F.when(abs_diff.isNotNull(), 1.0)
            )
        weighted_sum = sum(
            value * float(getattr(self.weights, term)) for term, value in terms.items()
        )
        return dict(
            zip(SCORE_COLUMNS, [weighted_sum / self.weights.total, *terms.values()])
        )

    def coordinates(self) -> list[Column]:
        """Map a catalogue row to coordinates where Manhattan distance equals the numeric terms' score penalty."""
        coords = []
        for term, name in NUMERIC_TERMS.items():
            low = self.bounds[name].low
            span = self.bounds[name].span
            coords.append(
                (F.col(name) - float(low)) / span * self.weights.share(term)
                if span
                else F.lit(0.0)
            )
        return coords


def quantize_score(score: Column) -> Column:
    """Scale and round a score for use as a sort key. Plain arithmetic avoids a per-row decimal conversion."""
    scaled = score * SCORE_SCALE
    return F.when(
        F.abs(scaled) < 2.0**52, F.floor(scaled + 0.5).cast("double")
    ).otherwise(scaled)
