import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerogrid.session import (
    CHECKPOINT_SETTING,
    create_local_dataframe,
    get_shared_folder,
    work_folder,
)
from aerogrid.sources import published
from aerogrid.sources.parquet import Layout
from aerogrid.sources.published import PublishedTable, list_partition_folders
from aerogrid.sources.tables import read_rows
from tests.compare import collect_sorted_rows
from tests.faults import simulate_new_run

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_dataframe(spark, pairs, SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens the same table, simulating a new job run on each call."""
    path = str(tmp_path / "a table")

    def reopen(**layout_options):
        simulate_new_run()
        return PublishedTable(spark, path, Layout(SCHEMA, **layout_options))

    return reopen


def to_local_path(folder):
    return Path(folder.removeprefix("file:"))


def test_staged_and_failed_writes_are_invisible_to_readers(open_table, rows):
    table = open_table()
    assert collect_sorted_rows(table.read()) == []
    table.replace(rows(("old", 1)))
    table.stage(rows(("staged", 2)))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            rows(("failed", 3)).withColumn("value", F.raise_error("lost").cast("int"))
        )
    assert collect_sorted_rows(open_table().read()) == [("old", 1)]


def test_replace_retains_previous_version_for_readers_and_deletes_older(
    open_table, rows
):
    table = open_table()
    table.replace(rows(("first", 1)))
    first_df, (first_folder,) = table.read(), list_partition_folders(
        table.current().parts
    )
    table.replace(rows(("second", 2)))
    assert collect_sorted_rows(first_df) == [("first", 1)]
    table.replace(rows(("third", 3)))
    assert not to_local_path(first_folder).exists()


def test_folders_from_other_runs_are_listed_but_never_deleted(
    spark, open_table, rows, tmp_path
):
    source = str(tmp_path / "source")
    rows(("adopted", 0)).write.parquet(source)
    open_table().create(adopting=source)
    assert collect_sorted_rows(open_table().read()) == [("adopted", 0)]
    (orphan_folder,) = list_partition_folders(open_table().stage(rows(("stopped", 1))))
    table = open_table()
    for value in range(3):
        table.replace(rows(("new", value)))
    assert table.unused_folders() == [orphan_folder]
    assert collect_sorted_rows(read_rows(spark, source, SCHEMA)) == [("adopted", 0)]
    assert collect_sorted_rows(read_rows(spark, table.path, SCHEMA)) == [("new", 2)]


def test_copied_table_reads_its_own_files(spark, open_table, rows, tmp_path):
    table = open_table(part_by="key")
    table.replace(rows(("a:b", 1)))
    copied_df = read_rows(
        spark,
        str(shutil.copytree(to_local_path(table.path), tmp_path / "copy")),
        SCHEMA,
    )
    assert collect_sorted_rows(copied_df) == [("a:b", 1)]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_creating_table_over_plain_parquet_fails(spark, open_table, rows):
    table = open_table()
    rows(("plain", 1)).write.parquet(table.path)
    with pytest.raises(FileExistsError, match="plain Parquet"):
        table.append(rows(("new", 2)))
    assert collect_sorted_rows(read_rows(spark, table.path, SCHEMA)) == [("plain", 1)]


def test_partitions_are_read_and_overwritten_independently(open_table, rows):
    edge_case_keys = ["", "a/b=c %41", "[x]*", "007"]
    table = open_table(part_by="key")
    table.replace(rows(*((key, 1) for key in [*edge_case_keys, "gone"])))
    table.append(rows(("007", 2)))
    table.replace_parts(rows(("", 3)), emptied=["gone"], notes={"done": 1})
    assert collect_sorted_rows(table.read()) == [
        ("", 3),
        ("007", 1),
        ("007", 2),
        ("[x]*", 1),
        ("a/b=c %41", 1),
    ]
    assert collect_sorted_rows(
        table.read_overlapping(rows(("a/b=c %41", 9), ("new", 9)))
    ) == [("a/b=c %41", 1)]
    assert table.current().notes == {"done": 1}


def test_repeated_appends_are_compacted(open_table, rows, monkeypatch):
    monkeypatch.setattr(published, "MAX_FOLDERS_PER_PART", 2)
    table = open_table(part_by="key")
    new_rows = [("rare", 0), *(("busy", i) for i in range(5))]
    for row in new_rows:
        table.append(rows(row))
    assert collect_sorted_rows(table.read()) == sorted(new_rows)
    assert len(list_partition_folders(table.current().parts)) == 2


def test_conflicting_append_fails_without_data_loss(open_table, rows, monkeypatch):
    slow_writer = open_table()
    original_stage = slow_writer.stage

    def stage_after_concurrent_append(batch):
        open_table().append(rows(("fast", 1)))
        return original_stage(batch)

    monkeypatch.setattr(slow_writer, "stage", stage_after_concurrent_append)
    with pytest.raises(FileExistsError):
        slow_writer.append(rows(("slow", 2)))
    assert collect_sorted_rows(slow_writer.read()) == [("fast", 1)]


def test_shared_folder_contains_work_folders_and_is_required_on_cluster(spark):
    assert work_folder(spark, "job").startswith(spark.conf.get(CHECKPOINT_SETTING))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
