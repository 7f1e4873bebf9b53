"""Model tests: training is evaluated on held-out rows, and warm starts are checked against numerical gradients."""

import itertools
import math

import numpy as np
import pytest

from stayrank.operators import catalog_search
from stayrank.plans import (
    scores,
    scores_sql,
    stored_model,
    stored_model_sql,
    vectors_sql,
)
from stayrank.sources.tables import FEATURE_LOG, LIBSVM_ROWS, MODEL_TERMS
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_matches_sql,
    to_dense_matrix,
    grouped,
    reference_fm_margins,
    query_rows,
    write_table,
)


def read_valid_rows(data_dir, data_set):
    columns = "row_id, user_id, listing_id, label, feature_indexes, feature_values"
    valid_rows_sql = (
        f"FROM ({vectors_sql.PARSED_LIBSVM}) WHERE is_valid AND data_set = '{data_set}'"
    )
    return query_rows(data_dir, f"SELECT {columns} {valid_rows_sql}")


def reference_pr_auc(rows):
    points, predicted_pos, true_pos = [], 0, 0
    for _, tied_rows in sorted(grouped(rows, "y_prob").items(), reverse=True):
        predicted_pos = predicted_pos + len(tied_rows)
        true_pos = true_pos + sum(row.label for row in tied_rows)
        points.append((true_pos, true_pos / predicted_pos))
    points.insert(0, (0, points[0][1]))
    return (
        sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in itertools.pairwise(points))
        / true_pos
    )


def test_full_catalog_search_is_exact_with_small_blocks(
    cluster_like, sample_dir, monkeypatch
):
    monkeypatch.setattr(catalog_search, "USERS_PER_BLOCK", 40)
    monkeypatch.setattr(catalog_search, "KINDS_PER_BLOCK", 12)
    recommendations_df = stored_model.recommend_whole_catalog_job(
        cluster_like, sample_dir
    )
    assert_matches_sql(
        recommendations_df, sample_dir, stored_model_sql.FULL_CATALOG_RECOMMENDATIONS
    )


def test_warm_start_matches_numerical_gradient_descent(spark, odd_dir, tmp_path):
    rows = read_valid_rows(odd_dir, "training")
    model = np.array(
        [[term[4], *term[5]] for term in sorted(make_edge_case_rows(MODEL_TERMS))]
    )
    features = to_dense_matrix(rows, range(1, len(model)))
    labels = np.array([row[3] for row in rows])

    def loss(params):
        margin = reference_fm_margins(
            features, params[0, 0], params[1:, 0], params[1:, 1:]
        )
        return (
            np.mean(np.log(1 + np.exp(margin)) - labels * margin)
            + 0.05 / 2 * (params[1:] ** 2).sum()
        )

    perturbations = np.eye(model.size).reshape(-1, *model.shape) * 1e-5
    for _ in range(10):
        gradient = [
            (loss(model + delta) - loss(model - delta)) / 2e-5
            for delta in perturbations
        ]
        model = model - 0.2 * np.reshape(gradient, model.shape)

    updated = sorted(
        stored_model.fm_warm_start(spark, odd_dir, str(tmp_path)).collect()
    )
    np.testing.assert_allclose(
        [[row.weight, *row.factors] for row in updated], model, atol=1e-8
    )
    reloaded = sorted(
        MODEL_TERMS.read(spark, str(tmp_path / "models/warm_start")).collect()
    )
    assert [row[:4] for row in reloaded] == [
        term[:4] for term in sorted(make_edge_case_rows(MODEL_TERMS))
    ]


def test_warm_start_with_empty_input_leaves_model_unchanged(spark, tmp_path):
    write_table(tmp_path, MODEL_TERMS, make_edge_case_rows(MODEL_TERMS))
    updated = stored_model.fm_warm_start(
        spark, write_table(tmp_path, LIBSVM_ROWS, [])
    ).collect()
    assert sorted(updated) == [
        (term[0], *term[4:]) for term in sorted(make_edge_case_rows(MODEL_TERMS))
    ]


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_approximate_pr_auc_is_close_to_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimated = sorted(scores.pr_auc_approx(spark, data_dir).collect())
    exact = sorted(query_rows(data_dir, scores_sql.PRECISION_RECALL_AREAS))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row.approx_auc for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.01
    )
