"""Tests for checkpoint storage and temporary Spark config overrides."""

from pathlib import Path
from urllib.parse import urlparse

from gridloom.session import with_setting
from gridloom.storage import LoopCheckpoint, materialize


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    stored_files = get_input_files(materialize(spark.range(3)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert stored_files and all(
        path.is_relative_to(urlparse(checkpoint_dir).path) for path in stored_files
    )


def test_loop_checkpoint_retains_only_latest_table(spark):
    checkpoint = LoopCheckpoint()
    first_df, _ = checkpoint.advance(spark.range(3), "count(*)")
    first_files = get_input_files(first_df)
    second_df, total = checkpoint.advance(
        first_df.selectExpr("id + 10 AS id"), "sum(id)"
    )
    assert (second_df.count(), total) == (3, 33)
    assert not any(path.exists() for path in first_files)


def test_overlapping_overrides_restore_original_setting(configured):
    key = "spark.sql.shuffle.partitions"
    spark = configured({key: "5"})
    first_override = with_setting(spark, key, 7)
    second_override = with_setting(spark, key, 7)
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == "5"
