"""The five categorical facets that describe a listing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FACET = ["metadata_type", "metadata_value"]

# Inclusive upper bound of each nightly price bin. All other prices, including negative ones, map to "500+".
PRICE_BINS = {
    "0-50": 50.99,
    "51-100": 100.99,
    "101-200": 200.99,
    "201-300": 300.99,
    "301-500": 500.99,
}
DEFAULT_PRICE_BIN = "500+"

# Exclusive upper bound of each rating bin; the top bin includes the maximum rating.
RATING_BINS = {"0-1": 2.0, "2-3": 4.0, "4-4.3": 4.4, "4.4-4.8": 4.9}
TOP_RATING_BIN = "4.9-5.0"
MAX_RATING = 5.0

# Listings that accommodate more guests than this share one facet value.
MAX_CAPACITY = 10


def price_bin(price: Column) -> Column:
    """Return the bin label for a nightly price, or the string "null" if it is missing."""
    label = F.when(price.isNull(), "null").when(price < 0, DEFAULT_PRICE_BIN)
    for name, upper_bound in PRICE_BINS.items():
        label = label.when(price <= upper_bound, name)
    return label.otherwise(DEFAULT_PRICE_BIN)


def rating_bin(rating: Column) -> Column:
    """Return the bin label for a review rating, or the string "null" if it is missing."""
    label = F.when(rating.isNull(), "null")
    for name, upper_bound in RATING_BINS.items():
        label = label.when(rating < upper_bound, name)
    return label.when(rating <= MAX_RATING, TOP_RATING_BIN).otherwise("out_of_range")


def capacity_bin(accommodates: Column, max_capacity: int = MAX_CAPACITY) -> Column:
    """Return the guest capacity as a string, grouping values above ``max_capacity`` into one bin."""
    return F.when(accommodates > max_capacity, f"+{max_capacity}").otherwise(
        accommodates.cast("string")
    )


def facet_values() -> dict[str, Column]:
    """Map each facet type to the expression that computes its string value for a catalogue row."""
    return {
        "host_is_superhost": F.col("host_is_superhost").cast("string"),
        "neighbourhood": F.col("neighbourhood_group_cleansed"),
        "accommodates": capacity_bin(F.col("accommodates")),
        "price_bin": price_bin(F.col("price")),
        "rating_bin": rating_bin(F.col("review_scores_rating")),
    }
