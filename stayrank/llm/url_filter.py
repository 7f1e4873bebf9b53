"""Allow or block URLs using rules, falling back to a model trained on labelled URLs when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Inference needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.randomness import SEED, random_key
from stayrank.llm.columns import null_to_empty, unique_column_name
from stayrank.operators.ordering import repartition_deterministically
from stayrank.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModelSettings:
    """Model hyperparameters. Training uses at most ``max_examples`` URLs per class, sampled by a seeded hash."""

    gram_lengths: tuple[int, ...] = (3, 4, 5)
    features: int = 2**18
    regularisation: float = 1e-4
    max_iterations: int = 30
    max_examples: int = 5000
    seed: int = SEED


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lower-casing A-Z. Empty if absent."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlModel:
    """A fitted ``regression``, or a ``constant`` fallback probability if training had fewer than two classes."""

    settings: UrlModelSettings
    regression: LogisticRegressionModel | None
    constant: float = 0.0

    @classmethod
    def fit(
        cls, labelled: DataFrame, settings: UrlModelSettings = UrlModelSettings()
    ) -> "UrlModel":
        """Train on ``url`` and the boolean label ``blocked``, using balanced class weights.

        Rows with nulls and duplicate rows are dropped. A model trained on no examples allows every URL.
        """
        deduplicated = (
            labelled.select("url", F.col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        sort_keys = [random_key("url examples", settings.seed, "url"), "url"]
        allowed, blocked = (
            deduplicated.filter(f"label = {label}")
            .orderBy(*sort_keys)
            .limit(settings.max_examples)
            for label in (0, 1)
        )
        examples = materialize(allowed.union(blocked), "url-examples")
        class_counts = dict(examples.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return cls(settings, None, constant=max(class_counts, default=0.0))

        weight = F.when(
            F.col("label") == 1, class_counts[0] / class_counts[1]
        ).otherwise(1.0)
        examples = repartition_deterministically(
            examples, ["url", "label"], sum(class_counts.values()) / _EXAMPLES_PER_TASK
        )
        examples = _with_features(
            _with_url_parts(examples), "features", settings
        ).withColumn("weight", weight)
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=settings.regularisation,
            maxIter=settings.max_iterations,
            standardization=False,
        )
        return cls(settings, estimator.fit(examples))

    def with_block_chance(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability ``block_chance``. Requires ``host`` and ``path`` columns."""
        if self.regression is None:
            return df.withColumn("block_chance", F.lit(self.constant))
        features_col = unique_column_name(df, "features")
        prob_col = unique_column_name(df, "chances")
        model = (
            self.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(prob_col)
        )
        model = model.setPredictionCol("").setRawPredictionCol("")
        scored = model.transform(_with_features(df, features_col, self.settings))
        return scored.withColumn(
            "block_chance", vector_to_array(F.col(prob_col))[1]
        ).drop(features_col, prob_col)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``block_chance``, ``rule`` and ``verdict`` columns.

    The longest matching rule takes precedence, with ties broken by list order. If none matches, ``rule`` is null and
    the URL is blocked if its probability exceeds ``threshold``. A URL that is null or lacks ``://`` has an empty host
    and path and is classified by the model. URLs are not truncated and rows are not deduplicated. Other columns are
    preserved unless an output column has the same name.
    """
    null_rule = F.lit(None).cast("string")
    model_verdict = F.when(F.col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    conditions = [
        (rule, rule.fits(F.col("host"), F.col("path"))) for rule in sorted_rules
    ]
    return model.with_block_chance(_with_url_parts(pages)).withColumns(
        {
            "rule": F.coalesce(
                *[F.when(matches, str(rule)) for rule, matches in conditions], null_rule
            ),
            "verdict": F.coalesce(
                *[F.when(matches, rule.verdict) for rule, matches in conditions],
                model_verdict,
            ),
        }
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({"host": extract_host("url"), "path": extract_path("url")})


def _with_features(
    df: DataFrame, output_col: str, settings: UrlModelSettings
) -> DataFrame:
    """Add an L2-normalised binary n-gram vector. Host and path n-grams are prefixed so they hash separately."""

    def extract_ngrams(url_part: str, n: int) -> Column:
        padded = F.concat(F.lit("^"), url_part, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(url_part[0]), ngram))

    ngrams_col = unique_column_name(df, "grams")
    hashed_col = unique_column_name(df, "present")
    all_ngrams = F.concat(
        *[
            extract_ngrams(url_part, n)
            for url_part in ("host", "path")
            for n in settings.gram_lengths
        ]
    )
    hasher = HashingTF(
        inputCol=ngrams_col,
        outputCol=hashed_col,
        numFeatures=settings.features,
        binary=True,
    )
    hashed = hasher.transform(df.withColumn(ngrams_col, all_ngrams))
    return (
        Normalizer(inputCol=hashed_col, outputCol=output_col)
        .transform(hashed)
        .drop(ngrams_col, hashed_col)
    )
