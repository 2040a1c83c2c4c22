from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from loadbay.parallel import run_concurrently
from loadbay.scratch import materialize, scratch_path, temporary_work
from loadbay.warehouse import job


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def is_materialized(df):
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_scratch_path_uses_shared_checkpoint_dir():
    assert scratch_path(make_cluster_session("hdfs:///shared/"), "rows").startswith(
        "hdfs:///shared/"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_cluster_session(None), "rows")


def test_job_cleans_up_scratch_data(warehouse):
    assert not is_materialized(
        job(lambda warehouse: materialize(warehouse.spark.range(1)))(warehouse)
    )


def test_temporary_work_cleans_up_only_its_own_scratch_data(spark):
    outer_df = materialize(spark.range(1))
    with temporary_work(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert is_materialized(inner_df)
    assert is_materialized(outer_df) and not is_materialized(inner_df)
