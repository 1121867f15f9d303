from types import SimpleNamespace

import pytest

from boletim.errors import SettingError
from boletim.session import (
    CHECKPOINT_SETTING,
    SHUFFLE_SETTING,
    cluster_defaults,
    run_concurrently,
    default_task_count,
    materialize,
    scratch_root,
    short_lived_steps,
)
from boletim.sources import storage


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_cleanup_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(5))
    with short_lived_steps(spark):
        (files,) = run_concurrently(
            spark, lambda df: materialize(df).inputFiles(), [outer_df]
        )
        assert all(map(storage.exists, files))
    assert not any(map(storage.exists, files)) and outer_df.count() == 5


def test_cluster_defaults_are_modifiable_spark_configs(spark):
    assert all(map(spark.conf.isModifiable, cluster_defaults(cores=1000)))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_low_parallelism_at_cluster_startup_does_not_reduce_task_count(spark, settings):
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    cluster_session = SimpleNamespace(sparkContext=context, conf=spark.conf)
    with settings({SHUFFLE_SETTING: "300"}):
        assert (default_task_count(spark), default_task_count(cluster_session)) == (
            4,
            300,
        )
    with settings(cluster_defaults(cores=2)):
        assert default_task_count(cluster_session) == 2000


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
