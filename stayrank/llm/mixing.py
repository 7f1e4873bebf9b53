"""Resample a corpus's sources to target weights using capped water-filling.

A word budget is allocated to sources in proportion to their weights. Any allocation above ``max_epochs`` times the
source's size is capped, and the excess is redistributed to the other sources until none exceeds its cap. Each
document is then repeated once per full epoch of its source. The remaining partial epoch is filled by sampling
documents in a seeded random order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.randomness import SEED, random_key
from stayrank.llm.columns import split_words
from stayrank.operators.frames import summarise
from stayrank.operators.ordering import Fold, with_dense_ids, with_preceding_aggregates
from stayrank.operators.skew import lookup_join
from stayrank.sources.scratch import materialize

_REPEATS_SQL = "epochs + IF(draw <= last_draw, 1, 0)"


@dataclass(frozen=True)
class MixRules:
    """Mixing settings. The word budget is ``budget_share`` times the corpus size, limited by the per-source caps."""

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = SEED


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources_df = materialize(documents.select("source").distinct(), "sources")
    indexed_df = with_dense_ids(
        sources_df, [F.asc_nulls_last("source")], "number", start=0
    )
    weights = F.lit([float(weight) for weight in pattern])
    return indexed_df.select(
        "source", weights[F.col("number") % len(pattern)].alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size`` (in words), ``source_size``, ``target`` (for the source), ``taken``,
    ``repeats`` and ``source``.

    Each source's sampled word count is within half a document of its target, and no document is repeated more than
    ``max_epochs`` times. The result is deterministic for a given seed, regardless of input partitioning.

    A null source is treated like any other. Sources that are missing from ``weights`` or have no words contribute
    nothing. Null text has size 0. Duplicate rows each count but are sampled together as if they were one document.
    Other columns are ignored.
    """
    sizes_df = _compute_document_sizes(documents, rules)
    plan_df = lookup_join(
        sizes_df, _compute_quotas(sizes_df, weights, rules), ["pool"]
    ).selectExpr("*", f"{_REPEATS_SQL} AS repeats")
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "repeats",
        "pool.source",
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Repeat each row the number of times given by ``plan_mix``, preserving all columns."""
    quotas_df = _compute_quotas(
        _compute_document_sizes(documents, rules), weights, rules
    )
    keyed_df = documents.select(
        F.struct("*").alias("document"), _source_key(), _sampling_key(rules)
    )
    repeated_df = lookup_join(keyed_df, quotas_df, ["pool"]).selectExpr(
        "document", f"explode(array_repeat(0, int({_REPEATS_SQL})))"
    )
    return repeated_df.select("document.*")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("pool")


def _sampling_key(rules: MixRules) -> Column:
    return random_key("mix", rules.seed, "doc_id", "text").alias("draw")


def _compute_document_sizes(documents: DataFrame, rules: MixRules) -> DataFrame:
    word_count = F.size(split_words("text")).cast("bigint").alias("size")
    return materialize(
        documents.select("doc_id", _source_key(), _sampling_key(rules), word_count),
        "sizes",
    )


def _compute_quotas(
    sizes_df: DataFrame, weights: DataFrame, rules: MixRules
) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and ``last_draw``, the partial epoch's sampling key cutoff."""
    sources_df = summarise(sizes_df, ["pool"], source_size="sum(size)")
    sources_df = sources_df.join(
        summarise(weights, [_source_key()], weight="double(max(weight))"),
        "pool",
        "left",
    ).selectExpr(
        "pool",
        "source_size",
        "greatest(weight, 0d) AS weight",
        f"double(source_size) * {rules.max_epochs} AS cap",
    )
    sources_df = materialize(sources_df, "source-sizes")
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources_df, rules.budget_share)
    )
    targets_df = sources_df.withColumn("target", target).selectExpr(
        "pool",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )

    key_sizes_df = summarise(sizes_df, ["pool", "draw"], size="sum(size)")
    cumulative_df = with_preceding_aggregates(
        key_sizes_df, ["pool"], ["draw"], before=Fold.sum("size")
    )
    sampled_df = lookup_join(cumulative_df, targets_df, ["pool"]).filter(
        "before + size / 2 < target - epochs * source_size"
    )
    return materialize(
        targets_df.join(
            summarise(sampled_df, ["pool"], last_draw="max(draw)"), "pool", "left"
        ),
        "quotas",
    )


def _solve_words_per_weight(sources_df: DataFrame, budget_share: float) -> float:
    """Solve for the words per unit weight of uncapped sources. Each pass caps those the last pass over-allocated."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        exceeds_cap = F.col("weight") * words_per_weight > F.col("cap")
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(exceeds_cap),
            F.sum(F.when(exceeds_cap, F.col("cap")).otherwise(0)),
            F.sum(F.when(~exceeds_cap, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (budget_share * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped
