from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from shelfwash.workspace import (
    materialize,
    new_run_folder,
    scratch_scope,
    get_shared_folder,
    replace_materialized,
)


def create_mock_session(master: str, checkpoint_dir: str | None) -> MagicMock:
    spark = MagicMock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_runs_get_unique_folders_under_configured_checkpoint_dir():
    spark = create_mock_session("yarn", "hdfs:///shared")
    first_folder = new_run_folder(spark, "load")
    second_folder = new_run_folder(spark, "load")
    assert first_folder != second_folder
    assert first_folder.startswith("hdfs:///shared/load_")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_mock_session("yarn", None))


def test_local_session_falls_back_to_temp_dir():
    spark = create_mock_session("local[2]", None)
    get_shared_folder(spark)
    [checkpoint_dir] = spark.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def exists(df) -> bool:
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_replace_materialized_deletes_previous_table(spark):
    previous_df = materialize(spark.range(3))
    current_df = replace_materialized(previous_df, previous_df.filter("id > 0"))
    assert current_df.count() == 2 and not exists(previous_df)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
        assert inner_df.count() == 3
    assert exists(outer_df) and not exists(inner_df)
