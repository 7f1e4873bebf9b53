"""Streaming job for catalog updates."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.facets import FACET
from stayrank.operators.catalog import (
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    listing_facets,
    get_listing_upserts,
    parse_lines,
)
from stayrank.registry import job
from stayrank.sources.tables import LISTINGS, LISTING_LINES
from stayrank.sources.workspace import Workspace
from stayrank.streaming.batches import FILES_PER_BATCH, run_batches


@job
def stream_catalog_facets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert catalog updates into the facet table. Late-arriving files never overwrite newer versions."""
    workspace = Workspace(spark, output_dir)
    schema = f"listing_id bigint, metadata_type string, metadata_value string, {VERSION_SCHEMA}"
    facets_table = workspace.upsert_table(
        "catalog_facets/facets", schema, ["listing_id"]
    )
    quarantine_table = workspace.append_table(
        "catalog_facets/quarantine", LISTING_LINES.schema
    )
    facets_table.start_from(listing_facets(LISTINGS.read(spark, data_dir)))

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write(parsed_df.filter("malformed"), batch_id)
        versions_df = (
            facets_table.read_matching(parsed_df, batch_id)
            .select("listing_id", *VERSION_COLUMNS)
            .distinct()
        )
        facets_table.write(
            listing_facets(get_listing_upserts(parsed_df, versions_df)), batch_id
        )

    lines_df = LISTING_LINES.stream(spark, data_dir, files_per_batch)
    run_batches(parse_lines(lines_df), workspace, "catalog_facets", write_batch, follow)
    return facets_table.read().select("listing_id", *FACET, "line_id")
