"""Tests for the versioned table store and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallystar.storage import store as stores
from tallystar.storage.files import mounted_path
from tallystar.storage.scratch import CHECKPOINT_DIR_KEY, Scratch, create_scratch_folder
from tallystar.storage.store import ConcurrentCommitError, TableStore


def ids(df):
    return sorted(row.id for row in df.collect())


def test_draft_is_invisible_to_readers_until_committed(spark, store):
    store.keep("a", spark.range(2))
    draft = store.draft()
    draft.replace_all({"a": spark.range(3), "b": spark.range(1)})

    assert ids(draft.read("a")) == [0, 1, 2]
    assert ids(store.read("a")) == [0, 1]
    assert "b" not in store.latest()

    draft.commit()
    assert (ids(store.read("a")), ids(store.read("b"))) == ([0, 1, 2], [0])


def test_snapshot_remains_readable_after_overwrite(spark, store):
    store.keep("a", spark.range(2))
    snapshot = store.latest()
    store.keep("a", store.read("a").select((F.col("id") + 10).alias("id")))
    assert (ids(snapshot.read("a")), ids(store.read("a"))) == ([0, 1], [10, 11])


def test_conflicting_commit_is_rejected(spark, store):
    first, second = store.draft(), store.draft()
    first.commit({"winner": "first"})
    with pytest.raises(ConcurrentCommitError):
        second.commit({"winner": "second"})
    assert store.latest().notes == {"winner": "first"}


def test_exactly_one_concurrent_commit_succeeds(spark, store):
    barrier = Barrier(2)

    def try_commit(writer_id):
        draft = TableStore(spark, store.root).draft()
        barrier.wait()
        try:
            return draft.commit({"winner": writer_id}).notes
        except ConcurrentCommitError:
            return None

    with ThreadPoolExecutor(2) as pool:
        for _ in range(100):
            assert list(filter(None, pool.map(try_commit, "ab"))) == [
                store.latest().notes
            ]
    assert len(list(Path(store.root, "versions").iterdir())) == 100


def test_compaction_reduces_folder_count_and_preserves_partition_rows(
    monkeypatch, spark, store
):
    monkeypatch.setattr(stores, "FOLDERS_PER_TIER", 2)
    draft = store.draft()
    for n in range(5):
        draft.append("a", spark.range(2 * n, 2 * n + 2), F.col("id") % 2)
        draft.compact("a")
    assert len(draft.tables["a"]["folders"]) == 4
    assert ids(draft.read("a")) == list(range(10))
    assert ids(draft.read("a", {"1"})) == [1, 3, 5, 7, 9]


def test_versions_and_notes_accumulate_beyond_ten_commits(store):
    for n in range(12):
        store.draft().commit({f"note_{n}": n})
    assert (store.latest().version, len(store.latest().notes)) == (12, 12)


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, store):
    partition_expr = F.floor(F.col("id") / 10)
    store.keep("a", spark.range(0, 30, 5), partition_expr)
    draft = store.draft()
    original_files = draft.read("a", {"0"}).inputFiles()

    draft.replace_periods("a", spark.range(11, 13), partition_expr, {"1", "2"})
    assert ids(draft.read("a")) == [0, 5, 11, 12]
    assert draft.read("a", {"0"}).inputFiles() == original_files
    with pytest.raises(ValueError, match="other periods"):
        draft.replace_periods("a", spark.range(9, 11), partition_expr, {"1"})


def test_append_rejects_schema_mismatch(spark, store):
    draft = store.draft()
    draft.append("a", spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        draft.append("a", spark.range(1).toDF("other"))


def test_superseded_folders_exclude_retained_versions(spark, store):
    store.keep("steady", spark.range(1))
    first_df, second_df, _ = (store.keep("a", spark.range(1)) for _ in range(3))
    store.draft().replace("unfinished", spark.range(1))

    def get_folder(df):
        return str(Path(mounted_path(df.inputFiles()[0])).parent)

    assert store.superseded_folders() == sorted(
        [get_folder(first_df), get_folder(second_df)]
    )
    assert store.superseded_folders(keep_versions=2) == [get_folder(first_df)]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="no table called sales"):
        store.read("sales")


def test_store_accepts_uri_with_spaces(spark, tmp_path):
    TableStore(spark, f"file://{tmp_path}/my mart/").keep("a", spark.range(1))
    assert ids(TableStore(spark, f"{tmp_path}/my mart").read("a")) == [0]


def test_scratch_writes_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    sibling_dir = Path(mounted_path(create_scratch_folder(spark, "test")))
    with Scratch(spark) as scratch:
        scratch_file = Path(
            mounted_path(scratch.materialize(spark.range(3)).inputFiles()[0])
        )
        assert (
            scratch_file.is_relative_to(mounted_path(checkpoint_dir))
            and scratch_file.exists()
        )
    assert sibling_dir.exists() and not scratch_file.exists()


def test_cluster_without_checkpoint_dir_has_no_local_fallback():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(cluster_session, "test")
