from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from starledger.session import preferred_setting, run_concurrently, clone_session
from starledger.sources import files, scratch
from tests.support import Crash, settings

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_preferred_setting_applies_until_last_context_exits(spark):
    with preferred_setting(spark, CONFIG_KEY, "5"):
        with preferred_setting(spark, CONFIG_KEY, "5"):
            pass
        assert spark.conf.get(CONFIG_KEY) == "5"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_explicit_config_overrides_preferred_setting(spark):
    with settings(spark, {CONFIG_KEY: "7"}):
        with preferred_setting(spark, CONFIG_KEY, "5"):
            assert spark.conf.get(CONFIG_KEY) == "7"
        assert spark.conf.get(CONFIG_KEY) == "7"


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    successful_action = Mock()
    with pytest.raises(Crash):
        run_concurrently(spark, Mock(side_effect=Crash), successful_action)
    successful_action.assert_called_once()


def test_scratch_data_is_written_to_shared_root_and_cleaned_up(spark):
    with scratch.materialized(spark.range(5), "numbers") as df:
        assert df.count() == 5
        paths = [files.qualify_path(spark, path) for path in df.inputFiles()]
    assert paths
    assert all(
        path.startswith(files.qualify_path(spark, scratch.shared_root(spark)))
        for path in paths
    )
    assert not any(files.exists(spark, path) for path in paths)


def test_cached_stage_is_unpersisted_on_failure(spark):
    df = spark.range(5)
    with pytest.raises(Crash), scratch.cache_stage(df, "numbers"):
        assert df.storageLevel.useMemory
        raise Crash
    assert not df.storageLevel.useMemory


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///scratch"
    assert scratch.shared_root(cluster_session) == "hdfs:///scratch"


def test_cloned_session_inherits_config_and_isolates_changes(spark):
    session_options = {CONFIG_KEY: "5", "spark.executor.memory": "3g"}
    parent_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, session_options
    )
    cloned_session = clone_session(parent_session)
    assert cloned_session.conf.get(CONFIG_KEY) == "5"
    cloned_session.conf.set(CONFIG_KEY, "7")
    assert parent_session.conf.get(CONFIG_KEY) == "5"
