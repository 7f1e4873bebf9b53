"""Jobs that compute evaluation metrics and recommendations from the logged scores of model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.operators import evaluation, recommendations
from stayrank.operators.recommendations import LIST_COLUMNS, LIST_LENGTH, LIST_SCHEMA
from stayrank.registry import job
from stayrank.sources.scratch import materialize
from stayrank.sources.tables import BOOKINGS, LISTINGS, SCORE_LOG
from stayrank.sources.workspace import Workspace

_RUN_KEY = ["run_no"]


@job
def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model run's full precision-recall curve, with one point per distinct score."""
    return evaluation.precision_recall_curve(SCORE_LOG.read(spark, data_dir), _RUN_KEY)


@job
def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve (PR AUC) for each model run."""
    return evaluation.precision_recall_area(SCORE_LOG.read(spark, data_dir), _RUN_KEY)


@job
def pr_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model run's PR AUC to within 0.01, without sorting its scores."""
    return evaluation.approximate_precision_recall_area(
        SCORE_LOG.read(spark, data_dir), _RUN_KEY
    )


@job
def ranking_metrics(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision@k, recall@k and hit rate for each model run, averaged over users."""
    return evaluation.list_quality(SCORE_LOG.read(spark, data_dir), _RUN_KEY, k)


@job
def top_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top k listings by score for each user and model run."""
    recs = recommendations.top_listings(SCORE_LOG.read(spark, data_dir), _RUN_KEY, k)
    return recs.select(*_RUN_KEY, *LIST_COLUMNS)


@job
def recommendations_unbooked(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top k from each user's latest run, limited to catalog listings they have not booked."""
    bookings = BOOKINGS.read_raw(spark, data_dir)
    listings = LISTINGS.read(spark, data_dir)
    return recommendations.unbooked_lists(
        SCORE_LOG.read(spark, data_dir), bookings, listings, k
    )


@job
def recommendations_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Upsert each run's recommendations into the current recommendations table, keyed by user.

    A run only replaces recommendations from older runs, so the upsert is idempotent.
    """
    schema = f"{LIST_SCHEMA}, run_no int, previous_rank int"
    table = Workspace(spark, output_dir).upsert_table(
        "current_recommendations", schema, ["user_id"]
    )
    recs = top_recommendations(spark, data_dir, k=k).hint("rebalance", *_RUN_KEY)
    recs = materialize(recs, "lists", folders_by="run_no")
    for (run_no,) in (
        recs.select(*_RUN_KEY).distinct().orderBy(*_RUN_KEY).toLocalIterator()
    ):
        run_recs = recs.filter(F.col("run_no") == run_no)
        table.write(
            recommendations.replacing_lists(run_recs, table.read_matching(run_recs))
        )
    return table.read()


@job
def recommendation_exposure(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare each listing's recommendation and booking counts to detect under- and over-exposure."""
    recs = recommendations.current_lists(SCORE_LOG.read(spark, data_dir), k)
    return recommendations.exposure(
        recs, BOOKINGS.read(spark, data_dir), LISTINGS.read(spark, data_dir)
    )
