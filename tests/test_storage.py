from types import SimpleNamespace

import pytest

from clickloom.jobs.maintenance import merge_metric_updates, reload_score_log
from clickloom.schemas import METRIC_STORE, METRIC_UPDATES, SCORE_LOG, Schema
from clickloom.sources.batches import KeyedTable, SnapshotTable
from clickloom.sources.score_log import (
    DatabaseScoreLog,
    FolderScoreLog,
    open_score_log,
    with_log_ids,
)
from clickloom.sources.storage import (
    Location,
    ManagedFolder,
    replace_table,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from tests.support import timestamp_at, collect_sorted_rows, table

PAIRS = Schema(key="string", value="int")


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_replace_table_overwrites_only_previous_version_of_same_table(spark, tmp_path):
    location = str(tmp_path / "pairs")
    for value in (1, 2):
        replace_table(table(spark, PAIRS, [("a", value)]), location)
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), location)
    with pytest.raises(FileExistsError):
        replace_table(table(spark, PAIRS, []), str(tmp_path))
    with pytest.raises(FileExistsError):
        SnapshotTable(spark, location, PAIRS)
    assert collect_sorted_rows(spark.read.parquet(location)) == [("a", 2)]


def test_keyed_table_reads_latest_rows_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "t"), PAIRS, ["key"], full_every=2)
    changes = [[("a", 0), ("b", 0), (None, 0)], [("a", None)], [("c", 2)], [("b", 3)]]
    for batch_id in (0, 1, 2, 2, 3):
        keyed_table.upsert(table(spark, PAIRS, changes[batch_id]), batch_id)
    assert dict(collect_sorted_rows(keyed_table.read())) == {
        "a": None,
        "b": 3,
        "c": 2,
        None: 0,
    }
    assert dict(collect_sorted_rows(keyed_table.read(before=1))) == {
        "a": 0,
        "b": 0,
        None: 0,
    }
    assert spark.read.parquet(str(tmp_path / "t" / "batch=2")).count() == 4


def test_keyed_table_reads_previous_values_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), PAIRS, ["key"], full_every=2)
    for batch_id, rows in enumerate(
        [[("a", 0), ("b", 0), (None, 0)], [("a", None)], [("c", 2)], [("b", 3)]]
    ):
        keyed_table.upsert(table(spark, PAIRS, rows), batch_id)
    current = dict(collect_sorted_rows(keyed_table.read()))
    for before_batch_id in range(5):
        previous = dict(collect_sorted_rows(keyed_table.read(before_batch_id)))
        expected = {(key, value, previous.get(key)) for key, value in current.items()}
        assert (
            set(collect_sorted_rows(keyed_table.read_with_earlier(before_batch_id)))
            == expected
        )


def test_snapshot_table_skips_incomplete_write_and_expires_only_own_versions(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path), PAIRS).write(table(spark, PAIRS, [("a", 0)]))
    (tmp_path / "version=1").mkdir()
    reopened_table = SnapshotTable(spark, str(tmp_path), PAIRS)
    assert collect_sorted_rows(reopened_table.read()) == [("a", 0)]
    for value in range(1, 8):
        reopened_table.write(table(spark, PAIRS, [("a", value)]))
    assert collect_sorted_rows(reopened_table.read()) == [("a", 7)]
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == list("0134567")


class FakeDatabaseLog(DatabaseScoreLog):
    """A DatabaseScoreLog backed by a Parquet directory instead of a database."""

    def _load(self, **options):
        df = self.spark.read.parquet(self.options["url"])
        return df.selectExpr("min(id)", "max(id)") if "dbtable" in options else df

    def _save(self, df, mode):
        df.write.parquet(self.options["url"], mode)


@pytest.mark.parametrize("in_database", [False, True])
def test_reload_drops_stale_rows_and_deduplicates_valid_rows(
    spark, tmp_path, in_database
):
    location = str(tmp_path / "log")
    log = (
        FakeDatabaseLog(spark, location, str(tmp_path / "wide"))
        if in_database
        else FolderScoreLog(spark, location)
    )
    log.reset()
    log.append(
        table(spark, SCORE_LOG, [{"id": 99}, {"id": 98, "session_id": "s" * 101}])
    )
    session_ids = [None, "", "s" * 100, "s" * 101]
    df = table(
        spark,
        SCORE_LOG,
        [
            {"id": n, "session_id": session_id}
            for n, session_id in enumerate(session_ids)
        ],
    )
    result = reload_score_log([df.where("id = 1"), df, df], log)
    assert collect_sorted_rows(
        spark.read.parquet(location), "id", "session_id"
    ) == list(enumerate(session_ids[:3]))
    assert result.report == {"too_wide": 1}


def test_reset_writes_empty_log_with_schema(spark, tmp_path):
    open_score_log(spark, str(tmp_path / "missing")).reset()
    stored_df = spark.read.parquet(str(tmp_path / "missing"))
    assert stored_df.isEmpty() and stored_df.dtypes == list(SCORE_LOG.items())


def test_reset_truncates_log_for_external_readers_and_backs_up_rows(spark, tmp_path):
    location = str(tmp_path / "log")
    table(spark, SCORE_LOG, [{"id": 1}]).write.parquet(location)
    FolderScoreLog(spark, location).reset()
    assert spark.read.parquet(
        *map(str, (tmp_path / "log").rglob("*.parquet"))
    ).isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{location}.aside/emptied/*/log"), "id"
    ) == [(1,)]


def test_reset_rejects_paths_that_are_not_score_logs(spark, tmp_path):
    table(spark, PAIRS, [("a", 1)]).write.parquet(str(tmp_path / "pairs"))
    (tmp_path / "notes.txt").write_text("keep")
    paths_before = set(tmp_path.rglob("*"))
    for location in (tmp_path / "pairs", tmp_path / "notes.txt", tmp_path):
        with pytest.raises(FileExistsError, match="other than a score log"):
            FolderScoreLog(spark, str(location)).reset()
    assert set(tmp_path.rglob("*")) == paths_before


def test_retry_reuses_reserved_ids_after_another_consumer_writes(
    spark, tmp_path, monkeypatch
):
    def write_batch(consumer: str) -> None:
        df = with_log_ids(table(spark, SCORE_LOG, [{"session_id": consumer}]), "0")
        FolderScoreLog(spark, f"{tmp_path}/log").append_new(
            df, Location(spark, f"{tmp_path}/{consumer}"), batch=0
        )

    table(spark, SCORE_LOG, [{"id": 2**62, "session_id": "old"}]).write.parquet(
        f"{tmp_path}/log"
    )
    with monkeypatch.context() as skip_write_patch:
        skip_write_patch.setattr(FolderScoreLog, "_write", lambda log, df: None)
        write_batch("a")
    for consumer in "baab":
        write_batch(consumer)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/log"), f"id - {2**62}", "session_id"
    ) == list(enumerate(["old", *"ab"]))


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer_dir = scratch_folder(spark, "outer")
    with scratch_scope():
        inner_dir = scratch_folder(spark, "inner")
    assert (
        Location(spark, outer_dir).exists() and not Location(spark, inner_dir).exists()
    )


def test_score_log_reads_plain_parquet_table(spark, tiny):
    location = f"{tiny}/score_log.parquet"
    assert (
        open_score_log(spark, location).read().count()
        == spark.read.parquet(location).count()
    )


def test_log_ids_are_unique_ordered_by_flush_and_independent_of_partitioning(spark):
    df = spark.range(6_000).selectExpr(
        "string(id div 3) AS session_id", "id % 3 AS flush"
    )
    first, second = (
        collect_sorted_rows(
            with_log_ids(df.repartition(n), "flush"), "id", "flush", "session_id"
        )
        for n in (1, 7)
    )
    assert first == second and len({row[0] for row in first}) == 6_000
    flushes = [flush for _, flush, _ in sorted(first)]
    assert flushes == sorted(flushes)


def test_merge_metric_updates_is_idempotent(spark, tmp_path):
    store_path = str(tmp_path / "store")
    invalid_path = str(tmp_path / "invalid")
    SnapshotTable(spark, store_path, METRIC_STORE).write(
        table(spark, METRIC_STORE, [(5, "newer", "old", timestamp_at(9))])
    )
    update_rows = [
        (1, "newer", "x", timestamp_at(1)),
        (2, "fresh", "z", timestamp_at(1)),
        (3, "fresh", "y", timestamp_at(1)),
        (4, "fresh", None, timestamp_at(2)),
    ]
    updates_df = table(spark, METRIC_UPDATES, update_rows)
    for outcome in ("inserted", "updated"):
        merged_df = merge_metric_updates(updates_df, store_path, invalid_path).rows
        assert collect_sorted_rows(merged_df) == [
            ("fresh", 6, "y", timestamp_at(1), outcome),
            ("newer", 5, "old", timestamp_at(9), "kept"),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(invalid_path), "update_id", "reason"
    ) == [(4, "no_value")]
