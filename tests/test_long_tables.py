"""Tests that long-format tables (one value per example and feature) read back correctly without Parquet statistics."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stayrank.sources.workspace import Workspace


def read_statistics_flags(table_dir):
    footers = [pq.read_metadata(path) for path in Path(table_dir).glob("*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return {
        row_group.column(i).is_stats_set
        for row_group in row_groups
        for i in range(row_group.num_columns)
    }


def test_filter_counts_match_with_and_without_statistics(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id", "IF(id < 25000, NULL, string(id % 7)) AS text"
    )
    stats_df = workspace.write(df, "usual")
    no_stats_df = workspace.without_statistics().write(df, "bare")
    assert (
        read_statistics_flags(tmp_path / "usual"),
        read_statistics_flags(tmp_path / "bare"),
    ) == ({True}, {False})
    for condition in ("text IS NULL", "text IS NOT NULL", "text = '3'", "id > 49990"):
        assert (
            no_stats_df.filter(condition).count()
            == stats_df.filter(condition).count()
            > 0
        )
