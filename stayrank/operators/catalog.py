"""Catalogue maintenance: parse delivered files, merge updates, validate values and derive facets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrank.functions.facets import MAX_RATING, FACET, facet_values
from stayrank.functions.randomness import SEED, random_key, uniform
from stayrank.functions.similarity import ATTRIBUTES
from stayrank.functions.text import parse_csv_fields, strict_cast
from stayrank.operators.frames import (
    unpivot_columns,
    summarise,
    with_column_no_pushdown,
)
from stayrank.operators.ordering import (
    Fold,
    top_k,
    with_dense_ids,
    with_preceding_aggregates,
)
from stayrank.operators.skew import lookup_join
from stayrank.sources.tables import LISTINGS

# The record with the highest values in these columns is the latest version; pre-existing rows have nulls here.
VERSION_COLUMNS = ["exported_at", "line_id"]
VERSION_SCHEMA = "exported_at timestamp_ntz, line_id bigint"

_IS_RECORD = "line_text <> '' AND NOT startswith(line_text, 'listing_id,')"

# Maps each attribute to (problem label, SQL predicate matching invalid values). Nulls are checked separately.
_VALUE_CHECKS = {
    "host_is_superhost": ("out_of_range", "{0} NOT IN (0, 1)"),
    "neighbourhood_group_cleansed": (
        "untidy",
        "{0} = '' OR startswith({0}, ' ') OR endswith({0}, ' ')",
    ),
    "accommodates": ("out_of_range", "{0} < 1"),
    "price": ("out_of_range", "{0} < 0"),
    "review_scores_rating": ("out_of_range", f"{{0}} NOT BETWEEN 0 AND {MAX_RATING}"),
}


def listing_bins(catalog: DataFrame) -> DataFrame:
    """Replace each listing's attributes with its five facet values, one column per facet type."""
    facet_columns = [
        value.alias(facet_type) for facet_type, value in facet_values().items()
    ]
    return catalog.select(*catalog.drop(*ATTRIBUTES).columns, *facet_columns)


def listing_facets(catalog: DataFrame) -> DataFrame:
    """Bin each listing's attributes and unpivot them into five (facet type, value) rows in a single pass."""
    return listing_bins(catalog).unpivot(
        catalog.drop(*ATTRIBUTES).columns, None, *FACET
    )


def find_invalid_values(catalog: DataFrame) -> DataFrame:
    """Return one row per listing and attribute whose value is null, out of range, empty or untrimmed."""
    problems = {
        name: F.expr(
            f"CASE WHEN {name} IS NULL THEN 'missing' WHEN {predicate.format(name)} THEN '{problem}' END"
        )
        for name, (problem, predicate) in _VALUE_CHECKS.items()
    }
    return catalog.select(
        "listing_id", unpivot_columns(problems, "column_name", "problem")
    ).dropna(subset="problem")


def sample_with_new_ids(
    catalog: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample each listing with probability ``fraction`` and assign consecutive ids starting at 1."""
    sample = catalog.filter(
        uniform(random_key("catalog sample", seed, "listing_id")) < fraction
    )
    sample = sample.withColumnRenamed("listing_id", "source_listing_id")
    renumbered = with_dense_ids(sample, ["source_listing_id"], "listing_id")
    return renumbered.select(*catalog.columns, "source_listing_id")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines, adding the catalogue columns and a ``malformed`` flag. Skip headers and empty lines.

    Unparseable fields become null. The rest of the record is kept to make it easier to repair.
    """
    schema = StructType.fromDDL(LISTINGS.schema)
    split_lines = with_column_no_pushdown(
        lines.filter(_IS_RECORD), "fields", parse_csv_fields(F.col("line_text"))
    )
    typed_columns = [
        strict_cast(F.get("fields", index), field.dataType.simpleString()).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    error_conditions = ["record.listing_id IS NULL", f"size(fields) <> {len(schema)}"]
    for index, name in enumerate(schema.names):
        error_conditions.append(
            f"(get(fields, {index}) IS NOT NULL AND record.{name} IS NULL)"
        )
    records = with_column_no_pushdown(split_lines, "record", F.struct(*typed_columns))
    return records.selectExpr(
        *lines.columns, "record.*", f"{' OR '.join(error_conditions)} AS malformed"
    )


def get_listing_upserts(
    parsed: DataFrame, stored_versions: DataFrame | None = None
) -> DataFrame:
    """Return each listing's latest well-formed record, unless ``stored_versions`` has the same or a newer version."""
    valid_records = parsed.filter("NOT malformed").select(
        "listing_id", *ATTRIBUTES, *VERSION_COLUMNS
    )
    latest = top_k(
        valid_records, ["listing_id"], [F.desc(name) for name in VERSION_COLUMNS], 1
    ).drop("rank")
    if stored_versions is None:
        return latest
    stored = stored_versions.dropna(subset=VERSION_COLUMNS).select(
        "listing_id", F.struct(*VERSION_COLUMNS).alias("stored")
    )
    joined = latest.join(stored, "listing_id", "left")
    return joined.filter(
        F.col("stored").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("stored"))
    ).drop("stored")


def with_merge_outcome(merged: DataFrame, original: DataFrame) -> DataFrame:
    """Add an ``outcome`` column marking each merged listing as inserted, updated or unchanged."""
    before = original.select("listing_id", F.struct(*ATTRIBUTES).alias("before"))
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct(*ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return (
        merged.join(before, "listing_id", "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )


def build_delivery_report(
    lines: DataFrame, parsed: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report line counts by category and listing counts per file, flagging files that arrived after a newer one."""
    files = summarise(
        lines,
        ["file_name"],
        total_lines="count(*)",
        cut_at="max(exported_at)",
        arrival="min(line_id)",
    )
    files = with_preceding_aggregates(
        files, [], ["arrival"], newest_before=Fold.max("cut_at")
    )

    valid_listing_id = F.expr("IF(malformed, NULL, listing_id) AS listing_id")
    per_listing = summarise(parsed, ["file_name", valid_listing_id], lines="count(*)")
    record_counts = summarise(
        lookup_join(
            per_listing,
            catalog.selectExpr("listing_id", "true AS known"),
            ["listing_id"],
            "left",
        ),
        ["file_name"],
        malformed_lines="sum(IF(listing_id IS NULL, lines, 0))",
        good_lines="sum(IF(listing_id IS NULL, 0, lines))",
        distinct_listings="count(listing_id)",
        new_listings="count(listing_id) - count(known)",
    )
    return (
        files.join(record_counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "total_lines",
            "total_lines - malformed_lines - good_lines AS skipped_lines",
            *record_counts.drop("file_name").columns,
            "coalesce(newest_before > cut_at, false) AS arrived_late",
        )
    )
