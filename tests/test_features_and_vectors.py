"""Test the feature and vector jobs, whose persisted output must match the results they return."""

import pytest

from stayrank.operators.frames import create_small_df
from stayrank.operators.vectors import with_ml_vector
from stayrank.sources.tables import FEATURE_LOG, MODEL_TERMS
from tests.odd_tables import make_edge_case_rows
from tests.support import write_table


def test_ml_vector_omits_zeros_and_out_of_range_indexes(spark):
    rows = [(1, [1, 2, 4, 5], [0.5, 0.0, -2.0, 9.0]), (2, [], [])]
    sparse_df = create_small_df(
        spark,
        rows,
        "row_id int, feature_indexes array<int>, feature_values array<double>",
    )
    vectors = dict(with_ml_vector(sparse_df, 4).collect())
    assert (vectors[1].size, list(vectors[1].indices), list(vectors[1].values)) == (
        4,
        [0, 3],
        [0.5, -2.0],
    )
    assert vectors[2].toArray().tolist() == [0, 0, 0, 0]
