"""Jobs and reports for the listing catalogue and its CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.randomness import SEED
from stayrank.functions.similarity import ATTRIBUTES
from stayrank.operators import catalog, demand
from stayrank.operators.frames import union_by_name
from stayrank.operators.skew import repartition_if_small
from stayrank.registry import job
from stayrank.sources.csv import read_csv, write_csv
from stayrank.sources.tables import BOOKINGS, BOOKING_EVENTS, LISTINGS, LISTING_LINES
from stayrank.sources.workspace import Workspace

FACETS_TABLE = "listing_metadata"


def read_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input catalogue and derive its facets on the fly."""
    return catalog.listing_facets(LISTINGS.read(spark, data_dir))


def read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered lines and parse them into the catalogue columns plus a ``malformed`` flag."""
    return catalog.parse_lines(
        repartition_if_small(LISTING_LINES.read(spark, data_dir), "line_id")
    )


@job
def listing_metadata_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five categorical facets per listing, which form the vocabulary for all downstream features."""
    return Workspace(spark, output_dir).write(
        read_facets(spark, data_dir), FACETS_TABLE
    )


@job
def listing_facet_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing with its price bin, rating bin, capped capacity and labels."""
    return catalog.listing_bins(LISTINGS.read(spark, data_dir))


@job
def listing_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV lines, writing valid rows and quarantining malformed ones with their raw text."""
    workspace = Workspace(spark, output_dir)
    parsed = read_parsed_lines(spark, data_dir)
    accepted = workspace.write(
        parsed.filter("NOT malformed").drop("line_text"), "deliveries/accepted"
    )
    quarantined = workspace.write(parsed.filter("malformed"), "deliveries/quarantine")
    return union_by_name([accepted, quarantined]).select(
        "line_id", "listing_id", *ATTRIBUTES, "malformed"
    )


@job
def listing_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines, new listings and late arrival for each delivered file before it is applied."""
    lines = LISTING_LINES.read(spark, data_dir)
    listings = LISTINGS.read(spark, data_dir)
    return catalog.build_delivery_report(
        lines, read_parsed_lines(spark, data_dir), listings
    )


@job
def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered record for each listing into a stored copy of the catalogue.

    The table tracks each row's source line, so the upsert is idempotent and deliveries can be applied
    in any order. ``outcome`` compares the result with the input catalogue.
    """
    listings = LISTINGS.read(spark, data_dir)
    schema = f"{LISTINGS.schema}, {catalog.VERSION_SCHEMA}"
    target_table = Workspace(spark, output_dir).upsert_table(
        "catalog", schema, ["listing_id"]
    )
    target_table.start_from(listings)
    parsed = read_parsed_lines(spark, data_dir)
    target_table.write(catalog.get_listing_upserts(parsed, target_table.read()))
    return catalog.with_merge_outcome(target_table.read(), listings).select(
        *listings.columns, "outcome", "line_id"
    )


@job
def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue values that would silently produce null scores or misleading facets."""
    return catalog.find_invalid_values(LISTINGS.read(spark, data_dir))


@job
def catalog_sample_rekey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = 0.05,
    seed: int = SEED,
) -> DataFrame:
    """Write a random sample of the catalogue to CSV for experiments, rekeyed with consecutive ids."""
    path = Workspace(spark, output_dir).path(f"catalog_sample/{LISTINGS.name}.csv")
    write_csv(
        catalog.sample_with_new_ids(LISTINGS.read(spark, data_dir), fraction, seed),
        path,
    )
    return read_csv(
        spark, path, f"{LISTINGS.schema}, source_listing_id bigint", multi_line=True
    )


@job
def facet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supply and demand for each facet: listings, bookings, users and the price paid."""
    return demand.demand_by_facet(
        BOOKINGS.read(spark, data_dir), read_facets(spark, data_dir)
    )


@job
def facet_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who book each facet per month, using HyperLogLog sketches."""
    return demand.monthly_reach(
        BOOKING_EVENTS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )


@job
def listing_booking_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand and the price paid per listing, including unbooked listings and those not in the catalogue."""
    return demand.demand_by_listing(
        BOOKINGS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )
