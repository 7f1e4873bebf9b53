"""Tests for the end-to-end recommender, its failure recovery, and the CLI."""

import shutil

import numpy as np
import pytest

from stayrank import cli
from stayrank.sources.tables import BOOKINGS


def test_cli_writes_report_under_job_name(spark, tiny_dir, tmp_path):
    assert (
        cli.main(
            [
                "top_recommendations",
                "--data",
                tiny_dir,
                "--output",
                str(tmp_path),
                "--k",
                "2",
            ]
        )
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "reports/top_recommendations"))
    assert {row.rec_rank for row in report_df.collect()} == {1, 2}


def test_cli_infers_option_types_from_defaults():
    arguments = "listing_similarity_job --data d --k 3 --single-file --weights 1 2 3 4 5".split()
    options = cli.build_parser(cli.available_jobs()).parse_args(arguments)
    assert (options.k, options.single_file, options.weights) == (
        3,
        True,
        [1.0, 2.0, 3.0, 4.0, 5.0],
    )
