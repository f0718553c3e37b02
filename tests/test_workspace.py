"""Tests for writing intermediate results to shared storage and restoring session settings."""

from types import SimpleNamespace

import pytest

from casetide.session import temporary_settings
from casetide.sources import folders
from casetide.workspace import materialize, new_folder, scratch_tables, shared_folder


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir = new_folder(spark, "step")
    second_dir = new_folder(spark, "step")
    assert first_dir != second_dir and first_dir.startswith(f"{checkpoint_dir}/")

    existing_checkpoints = set(folders.glob_paths(spark, f"{checkpoint_dir}/*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(folders.glob_paths(spark, f"{checkpoint_dir}/*/rdd-*"))
        - existing_checkpoints
    )
    assert materialized_df.count() == 3


def test_scratch_tables_are_deleted_on_context_exit(spark):
    pattern = f"{shared_folder(spark)}/casetide/trial-*"
    with scratch_tables(spark, "trial") as write_table:
        materialized_df = materialize(write_table(spark.range(9).groupBy("id").count()))
        assert folders.glob_paths(spark, pattern)
    assert not folders.glob_paths(spark, pattern) and materialized_df.count() == 9


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    settings = {"spark.sql.shuffle.partitions": "77", "spark.sql.ansi.enabled": "false"}
    with pytest.raises(KeyError), temporary_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
        raise KeyError
    assert spark.conf.getAll == original_conf
