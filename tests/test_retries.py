"""Test that results stay correct when tasks fail midway and are retried, as after executor loss."""

from pyspark.sql import functions as F
from aerogrid.operators.ranking import assign_ids
from aerogrid.plans import ingest
from aerogrid.session import CHECKPOINT_SETTING, materialize
from aerogrid.sources.files import save_files
from tests.builders import message_row, snapshot_row, create_dataframe
from tests.compare import collect_sorted_rows
from tests.faults import fail_first_task_attempt


def test_materialize_checkpoints_to_shared_folder_instead_of_caching(spark):
    materialized_df = materialize(
        fail_first_task_attempt(spark.range(1000)).withColumn("drawn", F.expr("uuid()"))
    )
    assert spark.conf.get(CHECKPOINT_SETTING) in spark.sparkContext.getCheckpointDir()
    assert not materialized_df.is_cached
    assert collect_sorted_rows(
        fail_first_task_attempt(materialized_df)
    ) == collect_sorted_rows(materialized_df)
    assert collect_sorted_rows(materialized_df, "id") == collect_sorted_rows(
        spark.range(1000)
    )


def test_ids_stay_consecutive_after_retry(spark):
    keys = fail_first_task_attempt(
        spark.range(5000).select(F.xxhash64("id").alias("key"))
    )
    rows_with_ids = collect_sorted_rows(
        fail_first_task_attempt(assign_ids(keys, "key"))
    )
    assert [row_id for _, row_id in rows_with_ids] == list(range(1, 5001))


def test_retry_does_not_duplicate_snapshot_cells(spark, tmp_path):
    messages = [message_row(str(i % 3), message_id=i) for i in range(60)]
    messages_df = fail_first_task_attempt(
        create_dataframe(spark, "grid_messages", messages)
    )
    sizes = ingest.compute_snapshot_sizes(
        ingest.transform_messages(messages_df, str(tmp_path))
    )
    assert collect_sorted_rows(sizes, "run_id", "row_count") == [
        (run_id, 80) for run_id in "012"
    ]


def test_save_files_is_idempotent_on_retry(spark, tmp_path):
    name = F.col("id").cast("string")
    files = spark.range(20).select(
        name.alias("file_name"), name.cast("binary").alias("content")
    )
    assert fail_first_task_attempt(save_files(files, str(tmp_path))).count() == 20
    written = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert written == {str(i): str(i) for i in range(20)}
