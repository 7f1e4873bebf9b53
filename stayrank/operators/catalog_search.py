"""Retrieve each user's top-k listings from the full catalogue with a stored model, without a user-listing cross join.

Listings with identical model features form a *group*, in which only the k lowest ids can reach the top k. Work per
user is therefore bounded by the model's vocabulary, regardless of catalogue size. Users and groups are reduced to
short vectors and cogrouped in blocks. Each block is scored with one matrix product and emits only its top k per user.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.similarity import SCORE_SCALE
from stayrank.operators.features import with_feature_index
from stayrank.operators.frames import summarise
from stayrank.operators.ordering import top_k
from stayrank.operators.recommendations import LIST_COLUMNS, LIST_LENGTH, top_listings
from stayrank.operators.skew import repartition_evenly
from stayrank.operators.stored_model import feature_terms, compute_partial_scores
from stayrank.operators.vectors import (
    SPARSE_COLUMNS,
    explode_features,
    build_sparse_rows,
)
from stayrank.sources.scratch import materialize

USERS_PER_BLOCK = 1024
KINDS_PER_BLOCK = 4096


def rank_catalog_top_k(
    user_features: DataFrame,
    listing_features: DataFrame,
    terms: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` listings per user from named long-format features keyed by ``user_id`` and ``listing_id``."""
    vocabulary = feature_terms(terms)
    users = materialize(
        compute_partial_scores(
            with_feature_index(user_features, vocabulary), terms, ["user_id"]
        ),
        "user-halves",
    )
    listings = build_sparse_rows(
        with_feature_index(listing_features, vocabulary), ["listing_id"]
    )
    candidates = top_k(listings, SPARSE_COLUMNS, ["listing_id"], k)
    groups = summarise(
        candidates, SPARSE_COLUMNS, listing_ids="sort_array(collect_list(listing_id))"
    )
    groups = materialize(
        compute_partial_scores(explode_features(groups), terms, ["listing_ids"]),
        "listing-halves",
    )

    # Nested so that it is pickled by value and executors don't need this library installed.
    def score_block(user_block: pa.Table, group_block: pa.Table) -> pa.Table:
        group_block = group_block.take(
            pc.sort_indices(pc.list_element(group_block["listing_ids"], 0))
        )
        margins = (
            user_block["margin"].to_numpy()[:, None] + group_block["margin"].to_numpy()
        )
        if margins.size:
            margins += (
                np.stack(user_block["loads"].to_numpy())
                @ np.stack(group_block["loads"].to_numpy()).T
            )
        probs = np.exp(-np.logaddexp(0, -margins))
        # Order by rounded score descending, breaking ties by the group's lowest listing id.
        sort_keys = np.arange(len(group_block)) - np.floor(
            probs * SCORE_SCALE + 0.5
        ) * len(group_block)
        top_indices = (
            np.argpartition(sort_keys, k)[:, :k]
            if len(group_block) > k
            else np.argsort(sort_keys)
        )
        user_idx = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
        group_idx = top_indices.ravel()
        columns = (
            user_block["user_id"].take(user_idx),
            group_block["listing_ids"].take(group_idx),
            probs[user_idx, group_idx],
        )
        return pa.table(columns, ["user_id", "listing_ids", "y_prob"])

    block_counts = {
        "user_id": max(math.ceil(users.count() / USERS_PER_BLOCK), 1),
        "listing_ids": max(math.ceil(groups.count() / KINDS_PER_BLOCK), 1),
    }

    def group_by_block(df: DataFrame, key: str, other_key: str):
        df = df.withColumn(
            f"{key}_block", F.pmod(F.hash(key), F.lit(block_counts[key]))
        )
        df = df.withColumn(
            f"{other_key}_block",
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_key] - 1))),
        )
        block_keys = [f"{name}_block" for name in block_counts]
        return repartition_evenly(df, *block_keys).groupBy(*block_keys)

    cogrouped = group_by_block(users, "user_id", "listing_ids").cogroup(
        group_by_block(groups, "listing_ids", "user_id")
    )
    scored = cogrouped.applyInArrow(
        score_block, "user_id bigint, listing_ids array<bigint>, y_prob double"
    )
    scores = scored.select(
        "user_id", F.explode("listing_ids").alias("listing_id"), "y_prob"
    )
    return top_listings(scores, k=k, ignore_noise=True).select(*LIST_COLUMNS)
