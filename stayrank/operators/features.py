"""Long-format features (one row per example and feature) and the dictionary that indexes them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.facets import FACET
from stayrank.functions.rfm import MEASURES, rfm_bin
from stayrank.operators.examples import EXAMPLE_KEY
from stayrank.operators.frames import (
    column_bounds,
    unpivot_columns,
    summarise,
    union_by_name,
)
from stayrank.operators.ordering import with_dense_ids
from stayrank.operators.skew import lookup_join
from stayrank.sources.scratch import materialize

FEATURE_NAME = ["feature_class", "feature_type", "feature_category"]
FEATURE_NAME_SCHEMA = ", ".join(f"{col_name} string" for col_name in FEATURE_NAME)
AFFINITY_CLASS = "user_affinities"


def _as_features(
    df: DataFrame, feature_class: str, value_expr: str, key: Sequence[str] = EXAMPLE_KEY
) -> DataFrame:
    return df.selectExpr(
        *key,
        f"'{feature_class}' AS feature_class",
        "metadata_type AS feature_type",
        "metadata_value AS feature_category",
        f"{value_expr} AS feature_value",
    )


def rfm_bins(examples: DataFrame) -> DataFrame:
    """Return each example's key and ``<measure>_bin`` columns, binned relative to the maxima in ``examples``."""
    bounds = column_bounds(examples, MEASURES)
    return examples.select(
        *EXAMPLE_KEY,
        *[rfm_bin(name, bounds[name].high).alias(f"{name}_bin") for name in MEASURES],
    )


def rfm_features(examples: DataFrame) -> DataFrame:
    """One-hot encode the three RFM bins of each example."""
    bins = unpivot_columns({name: F.col(f"{name}_bin") for name in MEASURES}, *FACET)
    return _as_features(rfm_bins(examples).select(*EXAMPLE_KEY, bins), "user_rfm", "1D")


def affinity_features(affinities: DataFrame) -> DataFrame:
    """Return one feature per facet in an example's history, with the affinity as its value."""
    return _as_features(affinities, AFFINITY_CLASS, "affinity")


def logged_affinities(features: DataFrame) -> DataFrame:
    """Extract the affinities from long-format features, using the affinity job's output schema."""
    renames = {
        "feature_type": "metadata_type",
        "feature_category": "metadata_value",
        "feature_value": "affinity",
    }
    return (
        features.filter(F.col("feature_class") == AFFINITY_CLASS)
        .drop("feature_class")
        .withColumnsRenamed(renames)
    )


def facet_features(facets: DataFrame) -> DataFrame:
    """One-hot encode the five facets of each ``listing_id``."""
    return _as_features(facets, "listing", "1D", ["listing_id"])


def listing_features(examples: DataFrame, facets: DataFrame) -> DataFrame:
    """One-hot encode the five facets of each example's listing, skipping unknown listings."""
    return _as_features(
        lookup_join(examples.select(*EXAMPLE_KEY), facets, ["listing_id"]),
        "listing",
        "1D",
    )


def assemble_features(
    examples: DataFrame, affinities: DataFrame, facets: DataFrame
) -> DataFrame:
    """Union the RFM, affinity and listing features of one data set, dropping affinities with no matching example.

    Orphaned affinities are identified by key alone. There are usually few such keys, in which case they are
    broadcast and the affinities aren't shuffled.
    """
    keyed_df = affinities.dropna(subset=EXAMPLE_KEY)
    # Use an outer join because Spark would push an anti join below the distinct.
    current = examples.selectExpr(*EXAMPLE_KEY, "true AS is_current").hint("merge")
    orphans = (
        keyed_df.select(*EXAMPLE_KEY)
        .distinct()
        .join(current, EXAMPLE_KEY, "left")
        .filter("is_current IS NULL")
    )
    matched_df = lookup_join(
        keyed_df,
        materialize(orphans, "other-examples"),
        EXAMPLE_KEY,
        "left_anti",
        even_keys=True,
    )
    return union_by_name(
        [
            rfm_features(examples),
            affinity_features(matched_df),
            listing_features(examples, facets),
        ]
    )


def affinity_coverage(examples: DataFrame, affinities: DataFrame) -> DataFrame:
    """Return one row counting the affinities with no matching example and the examples with no affinities."""
    affinity_counts = summarise(affinities, EXAMPLE_KEY, affinities="count(*)")
    return summarise(
        examples.selectExpr(*EXAMPLE_KEY, "true AS is_current").join(
            affinity_counts, EXAMPLE_KEY, "full"
        ),
        [],
        affinities_left_out="coalesce(sum(IF(is_current, 0, affinities)), 0)",
        examples_without_affinities="count_if(affinities IS NULL)",
    )


def build_dictionary(features: DataFrame) -> DataFrame:
    """Assign each distinct feature name a ``feature_id`` in sort order, starting at 1."""
    indexed_df = with_dense_ids(
        features.select(*FEATURE_NAME).distinct(), FEATURE_NAME, "feature_id"
    )
    return indexed_df.withColumn("feature_id", F.col("feature_id").cast("int"))


def new_dictionary_entries(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Index the fully non-null names missing from ``dictionary``, starting after its highest ``feature_index``."""
    new_names = (
        features.select(*FEATURE_NAME)
        .dropna()
        .distinct()
        .join(dictionary, FEATURE_NAME, "left_anti")
    )
    return with_dense_ids(
        new_names,
        FEATURE_NAME,
        "feature_index",
        start=max_feature_index(dictionary) + 1,
    )


def max_feature_index(dictionary: DataFrame) -> int:
    """Return the highest ``feature_index``, or 0 if there is none."""
    return dictionary.agg(F.max("feature_index")).first()[0] or 0


def with_feature_index(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace feature names with their ``feature_index``, which is null for unknown names and null values.

    Those rows are kept so that an example with no usable features isn't silently dropped.
    """
    indexed_df = lookup_join(
        features,
        dictionary.select(*FEATURE_NAME, "feature_index"),
        FEATURE_NAME,
        "left",
    )
    return indexed_df.selectExpr(
        *features.drop(*FEATURE_NAME, "feature_value").columns,
        "IF(feature_value IS NULL, NULL, feature_index) AS feature_index",
        "feature_value",
    )


def _examples_per_data_set(features: DataFrame) -> Column:
    counts = summarise(
        features.select("data_set", *EXAMPLE_KEY).distinct(),
        ["data_set"],
        examples="count(*)",
    )
    return counts.selectExpr(
        "map_from_entries(collect_list(struct(data_set, examples)))"
    ).scalar()


def unknown_features(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Report the unindexed features that encoding would drop, with example and user counts per data set."""
    unknown_df = lookup_join(
        features, dictionary.select(*FEATURE_NAME), FEATURE_NAME, "left_anti"
    )
    counts = summarise(
        unknown_df,
        ["data_set", *FEATURE_NAME],
        example_count="count(*)",
        user_count="count(DISTINCT user_id)",
    )
    share = F.col("example_count") / _examples_per_data_set(features)[F.col("data_set")]
    in_training = F.max(F.col("data_set") == "training").over(
        Window.partitionBy(*FEATURE_NAME)
    )
    return counts.withColumns({"example_share": share, "seen_in_training": in_training})


def compare_data_sets(features: DataFrame) -> DataFrame:
    """Compare each feature's count, share of examples and mean value between training and scoring."""
    data_sets = ("training", "scoring")
    counts = {f"{name}_count": f"count_if(data_set = '{name}')" for name in data_sets}
    means = {
        f"{name}_mean": f"avg(feature_value) FILTER (WHERE data_set = '{name}')"
        for name in data_sets
    }
    shares = [
        f"{name}_count / try_element_at(examples, '{name}') AS {name}_share"
        for name in data_sets
    ]
    stats_df = summarise(features, FEATURE_NAME, **counts, **means)
    stats_df = stats_df.withColumn("examples", _examples_per_data_set(features))
    return stats_df.selectExpr(*FEATURE_NAME, *counts, *shares, *means)
