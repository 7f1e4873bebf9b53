"""Jobs and reports that use the factorization machine stored as a table of terms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayrank.functions.similarity import quantize_score
from stayrank.operators import stored_model
from stayrank.operators.affinity import affinities
from stayrank.operators.catalog_search import rank_catalog_top_k
from stayrank.operators.examples import EXAMPLE_KEY
from stayrank.operators.features import (
    FEATURE_NAME,
    affinity_features,
    facet_features,
    rfm_features,
    with_feature_index,
)
from stayrank.operators.frames import summarise, union_by_name
from stayrank.operators.ordering import top_k
from stayrank.operators.recommendations import LIST_COLUMNS, LIST_LENGTH, top_listings
from stayrank.operators.vectors import explode_features
from stayrank.plans.catalog import read_facets
from stayrank.plans.data_sets import SCORING, TRAINING, split
from stayrank.plans.vectors import read_valid_rows
from stayrank.registry import job
from stayrank.sources.scratch import materialize
from stayrank.sources.tables import BOOKINGS, FEATURE_LOG, MODEL_TERMS, OFFERS
from stayrank.sources.workspace import Workspace


def _read_scoring_features(
    spark: SparkSession, data_dir: str, terms: DataFrame
) -> DataFrame:
    return with_feature_index(
        split(FEATURE_LOG.read(spark, data_dir))[SCORING],
        stored_model.feature_terms(terms),
    )


def _get_top_recommendations(example_scores: DataFrame, k: int) -> DataFrame:
    listing_scores = summarise(
        example_scores, ["user_id", "listing_id"], y_prob="max(y_prob)"
    )
    return top_listings(listing_scores, k=k, ignore_noise=True).select(*LIST_COLUMNS)


@job
def fm_score_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the booking probability for each valid LIBSVM row using the stored model."""
    features = explode_features(read_valid_rows(spark, data_dir))
    key_cols = ["row_id", "data_set", "user_id", "listing_id"]
    return stored_model.score_features(
        features, MODEL_TERMS.read(spark, data_dir), key_cols
    )


@job
def fm_recommend_stored(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Apply the stored model to the logged scoring features and write recommendations, without retraining."""
    terms = MODEL_TERMS.read(spark, data_dir)
    scores = stored_model.score_features(
        _read_scoring_features(spark, data_dir, terms), terms, EXAMPLE_KEY
    )
    return Workspace(spark, output_dir).write(
        _get_top_recommendations(scores, k), "stored_model_recommendations"
    )


@job
def recommendation_reasons(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Explain each of the stored model's recommendations by decomposing its margin into feature contributions."""
    terms = MODEL_TERMS.read(spark, data_dir)
    features = materialize(
        _read_scoring_features(spark, data_dir, terms), "scoring-features"
    )
    scores = materialize(
        stored_model.score_features(features, terms, EXAMPLE_KEY), "example-scores"
    )
    pair_key = ["user_id", "listing_id"]
    top_examples = top_k(
        scores,
        pair_key,
        [quantize_score(F.col("y_prob")).desc(), "frequency", "label"],
        1,
    )
    recs = (
        _get_top_recommendations(scores, k)
        .join(top_examples, pair_key)
        .select(*EXAMPLE_KEY, "rec_rank")
    )
    contributions = stored_model.with_contributions(
        features.join(recs, EXAMPLE_KEY), terms, pair_key
    )
    rank_window = Window.partitionBy(*pair_key).orderBy(
        quantize_score(F.col("contribution")).desc(), "feature_index"
    )
    return contributions.withColumn(
        "reason_rank", F.row_number().over(rank_window)
    ).select(
        "user_id",
        "rec_rank",
        "listing_id",
        "feature_index",
        *FEATURE_NAME,
        "contribution",
        "reason_rank",
    )


@job
def recommend_whole_catalog_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write each scoring user's top k listings from the full catalog, using the stored model and their latest offer."""
    offers = split(OFFERS.read_staged(spark, data_dir))[SCORING]
    facets = read_facets(spark, data_dir)
    affinity = affinities(
        offers, BOOKINGS.read_staged(spark, data_dir), facets, "segment"
    )
    latest = top_k(
        offers.select(*EXAMPLE_KEY),
        ["user_id"],
        [F.desc("frequency"), "listing_id", "label"],
        1,
    )
    users = union_by_name([rfm_features(offers), affinity_features(affinity)]).join(
        latest, EXAMPLE_KEY, "left_semi"
    )
    recs = rank_catalog_top_k(
        users, facet_features(facets), MODEL_TERMS.read(spark, data_dir), k
    )
    return Workspace(spark, output_dir).write(recs, "whole_catalog_recommendations")


@job
def fm_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = 10,
    step_size: float = 0.2,
    reg_param: float = 0.05,
    max_parameters: int = stored_model.MAX_PARAMETERS,
) -> DataFrame:
    """Continue training the stored model on the LIBSVM training rows and save the result as a new model."""
    terms = MODEL_TERMS.read(spark, data_dir)
    training = split(read_valid_rows(spark, data_dir))[TRAINING]
    updated = stored_model.continue_training(
        training, terms, iterations, step_size, reg_param, max_parameters
    )
    new_terms = terms.drop("weight", "factors").join(updated, "feature_index")
    stored_terms = Workspace(spark, output_dir).write(
        new_terms, f"models/warm_start/{MODEL_TERMS.name}.parquet"
    )
    return stored_terms.select(*updated.columns)


@job
def fm_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strength and co-occurrence count of the stored model's pairwise feature interactions."""
    training = split(read_valid_rows(spark, data_dir))[TRAINING]
    return stored_model.compute_interactions(
        training, MODEL_TERMS.read(spark, data_dir)
    )
