"""Tests for table publishing, upserts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_same_rows
from tillwright.errors import InputError, TillwrightError
from tillwright.storage.files import Location
from tillwright.storage.publication import Publication
from tillwright.storage.scratch import materialize, create_scratch_folder, scratch_scope
from tillwright.storage.upserts import UpsertTable


def test_draft_is_not_visible_until_committed(spark, output_dir):
    publication = Publication(spark, output_dir)
    draft = publication.draft()
    draft.write("numbers", spark.range(3))
    with pytest.raises(InputError):
        publication.current().read("numbers")
    draft.commit(batch=4)
    assert publication.current().read("numbers").count() == 3
    assert publication.current().notes == {"batch": 4}


def test_publish_replaces_all_tables_and_keeps_old_release_readable(spark, output_dir):
    publication = Publication(spark, output_dir)
    old_release = publication.publish(
        {"kept": spark.range(1), "dropped": spark.range(2)}
    )
    new_release = publication.publish({"kept": spark.range(5)})
    publication.draft().write("kept", spark.range(9))

    assert (
        list(new_release.tables) == ["kept"] and new_release.read("kept").count() == 5
    )
    assert old_release.read("kept").count() == 1
    superseded_folders = [
        *old_release.folders("dropped").values(),
        *old_release.folders("kept").values(),
    ]
    assert publication.unused_folders() == superseded_folders


def test_second_concurrent_commit_fails(spark, output_dir):
    publication = Publication(spark, output_dir)
    first_draft = publication.draft()
    second_draft = publication.draft()
    first_draft.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_draft.commit(writer="second")
    assert publication.current().notes == {"writer": "first"}


def test_discarding_draft_removes_only_its_own_files(spark, output_dir):
    publication = Publication(spark, output_dir)
    publication.publish({"numbers": spark.range(3)})
    Path(output_dir, "numbers", "notes.txt").write_text("somebody else's file")
    paths_before = set(Path(output_dir).rglob("*"))
    draft = publication.draft()
    draft.append("numbers", spark.range(3))
    draft.discard()
    assert set(Path(output_dir).rglob("*")) == paths_before


def test_append_allows_new_and_missing_columns(spark, output_dir):
    draft = Publication(spark, output_dir).draft()
    draft.append("rows", spark.sql("SELECT 1 AS a, 2 AS b"))
    draft.append("rows", spark.sql("SELECT 3 AS c, 4 AS a"))
    assert_same_rows(draft.commit().read("rows"), [(1, 2, None), (4, None, 3)])


def test_append_routed_writes_to_target_tables_and_rejects_unknown_routes(
    spark, output_dir
):
    draft = Publication(spark, output_dir).draft()
    df = spark.range(3).selectExpr("id", "-id AS note")
    route = expr("IF(id = 1, 'a b', 'c')")
    draft.append_routed(df, route, {"a b": [], "c": ["note"], "unused": []})
    assert draft.read("a b").collect() == [(1, -1)] and draft.read("unused").isEmpty()
    assert_same_rows(draft.read("c"), [(0,), (2,)])
    with pytest.raises(ValueError, match="a b"):
        draft.append_routed(df, route, {"c": []})


def test_upserts_keep_latest_row_per_key_across_compactions(spark, output_dir):
    publication = Publication(spark, output_dir, fixed_paths=False)
    table = UpsertTable("rows", "key", max_parts=3)
    expected = {}
    for version, keys in enumerate([[1, 2, None], [2, 3], [None, 2], [4], [1], []]):
        changes = dict.fromkeys(keys, version)
        expected |= changes
        draft = publication.draft()
        table.upsert(
            draft, spark.createDataFrame(changes.items(), "key int, version int")
        )
        release = draft.commit()
        assert len(release.folders("rows")) <= 3
        assert_same_rows(table.read(release), expected.items())


def test_small_batch_reads_and_rewrites_only_affected_key_ranges(spark, output_dir):
    publication = Publication(spark, output_dir, fixed_paths=False)
    table = UpsertTable("rows", "id", max_parts=2, max_range_bytes=40_000)

    def upsert(df, version):
        draft = publication.draft()
        table.upsert(draft, df.withColumn("version", lit(version)))
        return draft.commit()

    folders_before = set(upsert(spark.range(50_000), 0).folders("rows").values())
    batch_df = spark.sql(
        "SELECT bigint(id) FROM VALUES (NULL), (30000), (60000) AS batch (id)"
    )
    for version in (1, 2):
        release = upsert(batch_df, version)
    folders_after = set(release.folders("rows").values())
    assert (
        len(folders_before) == len(folders_after) > 8
        and len(folders_before - folders_after) == 3
    )
    matched_df = table.read_keys(release, batch_df)
    assert len({Path(file).parent for file in matched_df.inputFiles()}) == 3
    assert_same_rows(matched_df, [(None, 2), (30_000, 2), (60_000, 2)])
    assert_same_rows(
        table.read(release).groupBy("version").count(), [(0, 49_999), (2, 3)]
    )


def test_compaction_limits_part_count_of_appended_table(spark, output_dir):
    draft = Publication(spark, output_dir, fixed_paths=False).draft()
    for batch_number in range(1, 13):
        draft.append(
            "rows", spark.range(batch_number, batch_number + 1, numPartitions=1)
        )
        draft.merge_small_parts(fan_in=2)
        assert len(draft.folders("rows")) == batch_number.bit_count()
    assert_same_rows(draft.commit().read("rows"), spark.range(1, 13))


def test_crash_during_post_commit_moves_loses_no_data(spark, output_dir, monkeypatch):
    publication = Publication(spark, output_dir)
    original_move = Location.move_to

    def crash_after_move(source, target):
        original_move(source, target)
        raise RuntimeError("a stop made up for the test")

    first_release = publication.publish({"a": spark.range(1), "b": spark.range(1)})
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Location, "move_to", crash_after_move)
        publication.publish({"a": spark.range(2), "b": spark.range(2)})
    second_release = publication.current()
    assert [
        release.read(name).count()
        for release in (first_release, second_release)
        for name in "ab"
    ] == [1, 1, 2, 2]
    publication.publish({"a": spark.range(3)})
    assert (
        spark.read.parquet(f"{output_dir}/a").count() == 3
        and not Path(output_dir, "b").exists()
    )
    assert [
        release.read(name).count()
        for release in (first_release, second_release)
        for name in "ab"
    ] == [1, 1, 2, 2]


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1), "outside"))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1), "inside"))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TillwrightError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
