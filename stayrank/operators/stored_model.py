"""Scoring, explanation and incremental training for a factorization machine stored as a table of terms.

The table has a ``weight`` and ``factors`` per ``feature_index``; index 0 holds the intercept. Pairwise
interactions are summed without enumerating the pairs: for each factor, their sum equals half the
difference between the squared sum and the sum of squares (Rendle, 2010).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.operators.features import max_feature_index
from stayrank.operators.frames import create_small_df, summarise
from stayrank.operators.skew import lookup_join
from stayrank.operators.vectors import SPARSE_COLUMNS, truncate_features
from stayrank.sources.scratch import materialize

TERMS_SCHEMA = "feature_index bigint, weight double, factors array<double>"

# Training broadcasts the whole model to every executor: 8 bytes per parameter, so at most 128 MiB by default.
MAX_PARAMETERS = 2**24


def feature_terms(terms: DataFrame) -> DataFrame:
    """Return the terms excluding the intercept. With their names, they form the model's feature dictionary."""
    return terms.filter("feature_index > 0")


def _intercept_and_loadings(terms: DataFrame) -> tuple[float, list[str]]:
    """Return the intercept and, for each factor, the SQL expression for a feature's loading on it."""
    intercept, factor_count = (
        terms.filter("feature_index = 0").selectExpr("weight", "size(factors)").first()
    )
    return intercept, [
        f"feature_value * factors[{factor}]" for factor in range(factor_count)
    ]


def _margin_sql(loadings: Sequence[str]) -> str:
    squares = " + ".join(f"pow({loading}, 2)" for loading in loadings)
    squared_sums = " + ".join(f"pow(sum({loading}), 2)" for loading in loadings)
    return f"coalesce(sum(feature_value * weight - ({squares}) / 2) + ({squared_sums}) / 2, 0)"


def _with_terms(features: DataFrame, terms: DataFrame) -> DataFrame:
    weights = feature_terms(terms).select("feature_index", "weight", "factors")
    return lookup_join(features, weights, ["feature_index"], "left")


def score_features(
    features: DataFrame, terms: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compute ``y_prob`` for each example, identified by ``key_cols``, from long-format features.

    Unknown indexes are ignored. The terms are joined to the features, so scoring works with a model of any size.
    """
    intercept, loadings = _intercept_and_loadings(terms)
    return summarise(
        _with_terms(features, terms),
        key_cols,
        y_prob=f"1 / (1 + exp(-({intercept}D + {_margin_sql(loadings)})))",
    )


def compute_partial_scores(
    features: DataFrame, terms: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the features of one side of an example, such as its user, into a ``margin`` and summed ``loads``.

    An example's full margin is the sum of both sides' margins plus the dot product of their ``loads``.
    """
    intercept, loadings = _intercept_and_loadings(terms)
    loading_sums = ", ".join(f"coalesce(sum({loading}), 0)" for loading in loadings)
    weighted = _with_terms(features, terms)
    return summarise(
        weighted,
        key_cols,
        margin=f"{intercept / 2}D + {_margin_sql(loadings)}",
        loads=f"array({loading_sums})",
    )


def with_contributions(
    features: DataFrame, terms: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each known, non-zero feature with its name and its ``contribution`` to the example's margin.

    The contribution is the feature's linear term plus half of each of its pairwise interactions.
    The number of rows per example is bounded by the number of model terms.
    """
    _, loadings = _intercept_and_loadings(terms)
    window_spec = f"PARTITION BY {', '.join(key_cols)}"
    interactions = " + ".join(
        f"{loading} * (sum({loading}) OVER ({window_spec}) - {loading})"
        for loading in loadings
    )
    matched = lookup_join(
        features.filter("feature_value <> 0"), feature_terms(terms), ["feature_index"]
    )
    return matched.withColumn(
        "contribution", F.expr(f"feature_value * weight + ({interactions}) / 2")
    ).drop("weight", "factors")


def compute_interactions(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute statistics for each pair of known features that co-occur in labelled sparse rows without zeros.

    Pairs are generated within each row and partially aggregated before the shuffle, so each task emits
    at most one row per pair of model features.
    """
    truncated = truncate_features(df, max_feature_index(terms)).select(
        "label", F.arrays_zip(*SPARSE_COLUMNS).alias("entries")
    )
    cooccurrences = truncated.select(
        "*", F.posexplode("entries").alias("place", "b")
    ).selectExpr("label", "b", "explode(slice(entries, 1, place)) AS a")
    pairs = summarise(
        cooccurrences,
        [F.expr(f"bigint({side}.feature_indexes) AS index_{side}") for side in "ab"],
        row_count="count(*)",
        positive_rate="avg(label)",
        mean_product="avg(a.feature_values * b.feature_values)",
    )
    for side in "ab":
        factors = terms.selectExpr(
            f"feature_index AS index_{side}", f"factors AS factors_{side}"
        )
        pairs = lookup_join(pairs, factors, [f"index_{side}"], even_keys=True)
    strength = F.expr(
        "aggregate(zip_with(factors_a, factors_b, (a, b) -> a * b), 0D, (sum, part) -> sum + part)"
    )
    return pairs.withColumn("strength", strength).selectExpr(
        "index_a",
        "index_b",
        "row_count",
        "positive_rate",
        "strength",
        "strength * mean_product AS mean_effect",
    )


def continue_training(
    df: DataFrame,
    terms: DataFrame,
    iterations: int,
    step_size: float,
    reg_param: float,
    max_parameters: int = MAX_PARAMETERS,
) -> DataFrame:
    """Run full-batch gradient descent on the mean log loss of labelled sparse rows, starting from ``terms``.

    Spark ML doesn't support warm starts. The L2 penalty excludes the intercept.
    """
    parameters = _parameter_matrix(terms, max_parameters)
    training_df = materialize(
        truncate_features(df, len(parameters) - 1).select("label", *SPARSE_COLUMNS),
        "labelled",
    )
    row_count = training_df.count()
    for _ in range(iterations if row_count else 0):
        gradient = _loss_gradient(training_df, parameters) / row_count
        gradient[1:] += reg_param * parameters[1:]
        parameters = parameters - step_size * gradient
    updated_terms = [
        (index, term[0], term[1:]) for index, term in enumerate(parameters.tolist())
    ]
    return create_small_df(terms.sparkSession, updated_terms, TERMS_SCHEMA)


def _parameter_matrix(terms: DataFrame, max_parameters: int) -> np.ndarray:
    """Collect the terms into a matrix whose row i holds the weight of feature i followed by its factors."""
    parameter_count = terms.selectExpr("sum(1 + size(factors))").first()[0]
    if parameter_count > max_parameters:
        raise ValueError(
            f"The model has {parameter_count} parameters; --max-parameters allows {max_parameters}."
        )
    sorted_terms = sorted(terms.select("feature_index", "weight", "factors").collect())
    return np.array([[term.weight, *term.factors] for term in sorted_terms])


def _loss_gradient(df: DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Sum the log loss gradient for each parameter, first within each partition and then across partitions."""
    broadcast_parameters = df.sparkSession.sparkContext.broadcast(parameters)

    # Nested so that it is pickled by value and the executors don't need this library installed.
    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_parameters.value
        gradient_sum = np.zeros_like(model)
        for batch in batches:
            row_indexes = batch["feature_indexes"].value_parent_indices().to_numpy()
            feature_indexes = batch["feature_indexes"].flatten().to_numpy()
            feature_values = batch["feature_values"].flatten().to_numpy()
            loadings = model[feature_indexes, 1:].T * feature_values
            loading_sums = np.array(
                [
                    np.bincount(row_indexes, loading, batch.num_rows)
                    for loading in loadings
                ]
            )
            per_feature_terms = (
                model[feature_indexes, 0] * feature_values
                - (loadings**2).sum(axis=0) / 2
            )
            margin = (
                model[0, 0]
                + np.bincount(row_indexes, per_feature_terms, batch.num_rows)
                + (loading_sums**2).sum(axis=0) / 2
            )
            error = np.exp(-np.logaddexp(0, -margin)) - batch["label"].to_numpy()
            weighted_error = error[row_indexes] * feature_values
            gradient_sum[0, 0] += error.sum()
            gradient_sum[:, 0] += np.bincount(
                feature_indexes, weighted_error, len(model)
            )
            for factor, (loading, loading_sum) in enumerate(
                zip(loadings, loading_sums), 1
            ):
                gradient_sum[:, factor] += np.bincount(
                    feature_indexes,
                    weighted_error * (loading_sum[row_indexes] - loading),
                    len(model),
                )
        nonzero_indexes = np.flatnonzero(gradient_sum)
        yield pa.record_batch(
            {"cell": nonzero_indexes, "slope": gradient_sum.ravel()[nonzero_indexes]}
        )

    partition_gradients = df.mapInArrow(
        compute_partition_gradient, "cell bigint, slope double"
    )
    summed_gradients = summarise(
        partition_gradients, ["cell"], slope="sum(slope)"
    ).toArrow()
    broadcast_parameters.destroy()
    gradient = np.zeros_like(parameters)
    gradient.flat[summed_gradients["cell"].to_numpy()] = summed_gradients[
        "slope"
    ].to_numpy()
    return gradient
