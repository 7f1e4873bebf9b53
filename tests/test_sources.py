"""Tests for reading inputs and writing results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stayrank.operators.frames import create_small_df
from stayrank.plans.catalog import listing_metadata_job
from stayrank.session import map_concurrently
from stayrank.sources.csv import read_csv, write_csv
from stayrank.sources.filesystem import exists
from stayrank.sources.scratch import materialize, scratch_path, scratch_scope
from stayrank.sources.tables import LISTINGS
from stayrank.sources.versioned import UpsertTable
from stayrank.sources.workspace import Workspace
from tests.support import assert_same_rows

# Synthetic strings that CSV dialects often fail to round-trip.
EDGE_CASE_TEXTS = [None, "", "null", " ", " a ", '"', '""', 'a,"b"', "\\", '\\"']
EDGE_CASE_TEXTS += [
    "#note",
    "\t",
    "\x00",
    "\ufeffa",
    "e\u0301",
    "\U0001f3e0",
    "x" * 100_000,
]
LINE_BREAKS = ["a\nb", "a\r\nb", "\r", "\n"]


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS + LINE_BREAKS],
    ids=["single lines", "line breaks"],
)
def test_csv_round_trip_preserves_strings(spark, tmp_path, texts):
    schema = "first string, number int, last string"
    rows = [(text, number, text) for number, text in enumerate(texts)]
    write_csv(create_small_df(spark, rows, schema), str(tmp_path / "texts"))
    reloaded_df = read_csv(
        spark, str(tmp_path / "texts"), schema, multi_line=texts is not EDGE_CASE_TEXTS
    )
    assert_same_rows(reloaded_df.collect(), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_catalog_can_be_read_from_csv(spark, tmp_path, line_end):
    header = "listing_id,host_is_superhost,neighbourhood_group_cleansed,accommodates,price,review_scores_rating"
    lines = [header, '1,0,"Quay, Old",12,50.99,4.9', "2,,,,,", ""]
    (tmp_path / "listings.csv").write_bytes(line_end.join(lines).encode())
    expected = [(1, 0, "Quay, Old", 12, 50.99, 4.9), (2, None, None, None, None, None)]
    assert_same_rows(LISTINGS.read(spark, str(tmp_path)).collect(), expected)
    facets = (
        listing_metadata_job(spark, str(tmp_path)).filter("listing_id = 1").collect()
    )
    assert {row.metadata_value for row in facets} == {
        "0",
        "Quay, Old",
        "+10",
        "0-50",
        "4.9-5.0",
    }


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    (tmp_path / "listings.csv").write_text(
        "".join(f'{i},1,"Quay, Old",2,80,4\n' for i in range(2001))
    )
    listings_df = LISTINGS.read(session, str(tmp_path))
    assert listings_df.filter("price = 80").count() == 2000
    assert listings_df.rdd.getNumPartitions() > 1


def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    lines = [f"{i},1,Hill,2,80,4" for i in range(1000)]
    # Inject a synthetic malformed line.
    lines[10] = '10,1,"Hill,2,80,4'
    (tmp_path / "listings.csv").write_text("\n".join(["header", *lines]))
    listings_df = LISTINGS.read(session, str(tmp_path))
    valid_rows = [(i, 1, "Hill", 2, 80.0, 4.0) for i in range(1000) if i != 10]
    assert_same_rows(
        listings_df.collect(), [*valid_rows, (10, 1, "Hill,2,80,4", None, None, None)]
    )
    assert listings_df.rdd.getNumPartitions() > 1


def make_session_stub(master, conf):
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "pages").startswith(
        "hdfs:///shared/stayrank-app-1/pages-"
    )
    assert scratch_path(session, "pages") != scratch_path(session, "pages")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_session_stub("yarn", {}), "pages")


def test_materialized_df_is_backed_by_files(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.inputFiles()
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2, 3, 4]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped = materialize(spark.range(1), "outside").inputFiles()
    with scratch_scope(spark):
        scoped = map_concurrently(
            spark,
            lambda size: materialize(spark.range(size), "inside").inputFiles()[0],
            [1, 2],
        )
        output_files = Workspace(spark).write(spark.range(1), "result").inputFiles()
    assert not any(exists(spark, path) for path in scoped)
    assert all(exists(spark, path) for path in unscoped + output_files)


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key int, value int")


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = Workspace(spark, str(tmp_path)).append_table("table", "key int, value int")
    assert table.read().collect() == []
    table.write(make_key_value_df(spark, (1, 1)), 1)
    table.write(make_key_value_df(spark, (2, 2)), 2)
    table.write(make_key_value_df(spark, (2, 2)), 2)
    assert_same_rows(table.read().collect(), [(1, 1), (2, 2)])
    assert_same_rows(table.read(before=2).collect(), [(1, 1)])


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = Workspace(spark, str(tmp_path)).append_table("table", "key int, value int")
    table.write(make_key_value_df(spark, (1, 1)))
    table.write(make_key_value_df(spark, (2, 2)))
    Path(table.path, "batch=1", "_SUCCESS").unlink()
    assert_same_rows(table.read().collect(), [(1, 1)])
    table.write(make_key_value_df(spark, (3, 3)))
    assert_same_rows(table.read().collect(), [(1, 1), (3, 3)])


def test_upserts_replace_all_rows_for_key_across_snapshots(spark, tmp_path):
    table = Workspace(spark, str(tmp_path)).upsert_table(
        "table", "key int, value int", ["key"]
    )
    table.snapshot_every = 3
    expected = {}
    for changes in [{1: [1, 2, 3], 2: [4]}, {1: [5]}, {}, {3: [6, 7]}, {2: [8, 9]}]:
        table.write(
            make_key_value_df(
                spark,
                *[(key, value) for key, values in changes.items() for value in values],
            )
        )
        expected |= changes
        assert_same_rows(
            table.read().collect(),
            [(key, value) for key in expected for value in expected[key]],
        )
    assert {Path(path).parents[1].name for path in table.read().inputFiles()} == {
        "batch=0",
        "batch=3",
        "batch=4",
    }
    assert_same_rows(
        spark.read.parquet(f"{table.path}/batch=3").drop("bucket").collect(),
        [(1, 5), (3, 6), (3, 7)],
    )
    assert_same_rows(
        table.read_matching(
            make_key_value_df(spark, (2, 0), (2, 1)), before=4
        ).collect(),
        [(2, 4)],
    )
    assert_same_rows(
        UpsertTable(spark, table.path, ["key"]).read().collect(), table.read().collect()
    )


def test_single_key_lookup_reads_only_its_bucket(spark, tmp_path):
    table = Workspace(spark, str(tmp_path)).upsert_table(
        "table", "key int, value int", ["key"]
    )
    for value in (0, 1):
        table.write(make_key_value_df(spark, *[(key, value) for key in range(200)]))
    matched_df = table.read_matching(spark.range(7, 8).toDF("key"))
    assert matched_df.collect() == [(7, 1)]
    assert len({Path(path).parent.name for path in matched_df.inputFiles()}) == 1
    assert (
        len({Path(path).parent.name for path in table.read().inputFiles()})
        == table.buckets
    )
