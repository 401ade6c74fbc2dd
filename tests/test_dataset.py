from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, sha2

from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import ConcurrentCommitError, Dataset, Table
from shelfsync.storage import (
    Location,
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_folder,
)
from tests.support import collect_rows

NOTES = Table("notes", "id bigint, text string", key=["id"])
OTHERS = Table("others", "id bigint, text string")
PARTITIONED_NOTES = Table(
    "shelves", "id bigint, text string", key=["text", "id"], partition_by="text"
)


def make_notes_df(spark, *records):
    return spark.createDataFrame(list(records), NOTES.schema)


def test_new_dataset_is_empty_and_read_creates_no_files(dataset):
    assert dataset.read(NOTES).dtypes == [("id", "bigint"), ("text", "string")]
    assert dataset.read(NOTES).isEmpty()
    assert not dataset.root.exists()


def test_writes_are_visible_only_after_commit_and_old_versions_are_retained(
    spark, dataset
):
    with dataset.commit() as commit:
        commit.replace(NOTES, make_notes_df(spark, (1, "old")))
    with dataset.commit() as commit:
        commit.replace(NOTES, make_notes_df(spark, (2, "new")))
        commit.append(OTHERS, make_notes_df(spark, (3, "too")))
        assert collect_rows(commit.read(NOTES)) == [(2, "new")]
        assert collect_rows(dataset.read(NOTES)) == [(1, "old")]
        assert dataset.snapshot().tables() == ["notes"]
    assert collect_rows(dataset.read(NOTES)) + collect_rows(dataset.read(OTHERS)) == [
        (2, "new"),
        (3, "too"),
    ]
    assert collect_rows(dataset.snapshot(1).read(NOTES)) == [(1, "old")]


def test_failed_write_aborts_commit(spark, dataset):
    with pytest.raises(Exception, match="disk full"), dataset.commit() as commit:
        commit.replace(NOTES, make_notes_df(spark, (1, "written")))
        commit.replace(
            OTHERS,
            spark.range(1).withColumn("text", raise_error("disk full").cast("string")),
        )
    assert dataset.snapshot().version == 0
    assert dataset.read(NOTES).isEmpty()


@pytest.mark.parametrize("sees_winner_in_time", [True, False])
def test_second_conflicting_commit_fails(
    spark, dataset, monkeypatch, sees_winner_in_time
):
    with pytest.raises(
        ConcurrentCommitError
    ), monkeypatch.context() as patch, dataset.commit() as slow_commit:
        slow_commit.replace(NOTES, make_notes_df(spark, (1, "slow")))
        with Dataset(spark, dataset.root.uri).commit() as fast_commit:
            fast_commit.replace(NOTES, make_notes_df(spark, (1, "fast")))
        if not sees_winner_in_time:
            patch.setattr(Location, "exists", lambda _: False)
    assert collect_rows(dataset.read(NOTES)) == [(1, "fast")]


def test_commits_conflict_only_on_tables_they_read_or_write(spark, dataset):
    def write_others(row_id):
        with dataset.commit() as fast_commit:
            fast_commit.replace(OTHERS, make_notes_df(spark, (row_id, "fast")))

    with dataset.commit() as slow_commit:
        slow_commit.replace(NOTES, make_notes_df(spark, (0, "slow")))
        write_others(1)
        write_others(2)
    assert slow_commit.version == 3
    assert collect_rows(dataset.read(NOTES)) + collect_rows(dataset.read(OTHERS)) == [
        (0, "slow"),
        (2, "fast"),
    ]

    with pytest.raises(
        ConcurrentCommitError, match="others"
    ), dataset.commit() as stale_commit:
        stale_commit.replace(NOTES, stale_commit.read(OTHERS))
        write_others(3)


def test_partition_overwrite_preserves_files_of_other_partitions(spark, dataset):
    with dataset.commit() as commit:
        commit.replace(
            PARTITIONED_NOTES, make_notes_df(spark, (1, "a"), (2, "b"), (3, "c"))
        )
    original_files = dataset.read(PARTITIONED_NOTES, ["b"]).inputFiles()
    with dataset.commit() as commit:
        commit.replace(
            PARTITIONED_NOTES, make_notes_df(spark, (4, "a")), partitions=["a", "c"]
        )
    assert collect_rows(dataset.read(PARTITIONED_NOTES)) == [(2, "b"), (4, "a")]
    assert dataset.read(PARTITIONED_NOTES, ["b"]).inputFiles() == original_files


def test_only_large_upserts_rewrite_table(spark, dataset):
    bulk_df = spark.range(20_000).withColumn(
        "text", sha2(col("id").cast("string"), 256)
    )
    with dataset.commit() as commit:
        commit.replace(NOTES, bulk_df)
    original_files = set(dataset.read(NOTES).inputFiles())
    with dataset.commit() as commit:
        commit.upsert(
            NOTES,
            make_notes_df(spark, (-1, "new"), (0, "first"), (1, "one"), (1, "two")),
        )
        commit.upsert(
            NOTES,
            make_notes_df(spark, (0, "second")),
            clear=make_notes_df(spark, (0, ""), (2, ""), (-1, "")),
        )
    expected = [(0, "second"), (1, "one"), (1, "two")]
    assert collect_rows(dataset.read(NOTES).filter("id < 3")) == expected
    assert original_files < set(dataset.read(NOTES).inputFiles())

    with dataset.commit() as commit:
        commit.upsert(NOTES, bulk_df.filter("id >= 3"))
    assert collect_rows(dataset.read(NOTES).filter("id < 3")) == expected
    assert dataset.read(NOTES).count() == 20_000
    assert not original_files & set(dataset.read(NOTES).inputFiles())


def test_small_appends_are_compacted(spark, dataset):
    with dataset.commit() as commit:
        for row_id in range(20):
            commit.append(OTHERS, spark.range(row_id, row_id + 1, 1, 1))
    assert collect_rows(dataset.read(OTHERS), "id") == [
        (row_id,) for row_id in range(20)
    ]
    assert len(dataset.read(OTHERS).inputFiles()) < 10


def test_unused_folders_excludes_folders_of_retained_versions(spark, dataset):
    files = []
    for df in (make_notes_df(spark, (1, "a")), make_notes_df(spark, (2, "b"))):
        with dataset.commit() as commit:
            commit.replace(PARTITIONED_NOTES, df)
            commit.append(OTHERS, df)
        files += dataset.read(PARTITIONED_NOTES).inputFiles()
    (unused_folder,) = dataset.unused_folders()
    assert [unused_folder in file for file in files] == [True, False]
    assert dataset.unused_folders(kept_versions=5) == []


def test_commit_fails_if_any_concurrent_write_fails(spark, dataset):
    failing_df = spark.range(1).withColumn(
        "text", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"), dataset.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.append(NOTES, make_notes_df(spark, (1, "a"))),
            lambda: commit.append(OTHERS, failing_df),
        )
    assert dataset.snapshot().tables() == []


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, dataset):
    with dataset.commit() as commit:
        commit.append(OTHERS, make_notes_df(spark, (1, "a")))
        commit.append(
            OTHERS, make_notes_df(spark, (2, "b")).withColumn("extra", lit(7))
        )
    assert collect_rows(dataset.read(OTHERS)) == [(1, "a", None), (2, "b", 7)]
    with pytest.raises(TypeError, match="others.extra"), dataset.commit() as commit:
        commit.append(
            OTHERS, make_notes_df(spark, (3, "c")).withColumn("extra", lit("seven"))
        )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        Path(get_shared_folder(spark)).name in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def files_exist(df):
        return all(Location(spark, file).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = [materialize(outer_df), *materialize_all(outer_df, outer_df)]
        assert all(map(files_exist, scoped_dfs))
    assert files_exist(outer_df) and not any(map(files_exist, scoped_dfs))


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
