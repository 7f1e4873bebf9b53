"""Streaming jobs that update each user's recommendations, using the stored lists as their only state."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.operators.frames import union_by_name
from stayrank.operators.recommendations import (
    LIST_LENGTH,
    LIST_SCHEMA,
    current_lists,
    top_listings,
)
from stayrank.operators.stored_model import score_features
from stayrank.operators.vectors import explode_features, parse_libsvm
from stayrank.registry import job
from stayrank.sources.tables import LIBSVM_ROWS, MODEL_TERMS, SCORE_LOG
from stayrank.sources.workspace import Workspace
from stayrank.streaming.batches import FILES_PER_BATCH, run_batches


@job
def stream_fm_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Score incoming LIBSVM candidates with the stored model and keep the top k per user."""
    workspace = Workspace(spark, output_dir)
    terms_df = MODEL_TERMS.read(spark, data_dir)
    schema = (
        "user_id bigint, rec_rank int, row_id bigint, listing_id bigint, y_prob double"
    )
    top_k_table = workspace.upsert_table("live_scoring/lists", schema, ["user_id"])
    quarantine_table = workspace.append_table(
        "live_scoring/quarantine", "row_id bigint, libsvm_features string"
    )

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write(parsed_df.filter("NOT is_valid"), batch_id)
        valid_df = parsed_df.filter("is_valid")
        scores_df = score_features(
            explode_features(valid_df), terms_df, ["row_id", "user_id", "listing_id"]
        )
        combined_df = union_by_name(
            [scores_df, top_k_table.read_matching(valid_df, batch_id).drop("rec_rank")]
        )
        top_k_table.write(
            top_listings(combined_df, k=k, ignore_noise=True, then_by=["row_id"]),
            batch_id,
        )

    candidates_df = LIBSVM_ROWS.stream(spark, data_dir, files_per_batch).filter(
        "data_set = 'scoring'"
    )
    run_batches(
        parse_libsvm(candidates_df), workspace, "live_scoring", write_batch, follow
    )
    return top_k_table.read()


@job
def stream_top_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain each user's top k from a stream of scores, using the latest run that has scored that user."""
    workspace = Workspace(spark, output_dir)
    top_k_table = workspace.upsert_table(
        "live_recommendations/lists", f"{LIST_SCHEMA}, run_no int", ["user_id"]
    )

    def write_batch(scores_df: DataFrame, batch_id: int) -> None:
        combined_df = union_by_name(
            [scores_df, top_k_table.read_matching(scores_df, batch_id).drop("rec_rank")]
        )
        top_k_table.write(current_lists(combined_df.distinct(), k), batch_id)

    score_stream_df = (
        SCORE_LOG.stream(spark, data_dir, files_per_batch)
        .filter("y_prob IS NOT NULL")
        .drop("label")
    )
    run_batches(score_stream_df, workspace, "live_recommendations", write_batch, follow)
    return top_k_table.read()
