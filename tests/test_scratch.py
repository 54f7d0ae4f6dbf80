"""Tests that intermediate tables are staged in the shared folder and cleanup deletes nothing else."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pytest

from sheetfold.scratch import get_shared_folder, stage, working_area


def get_input_folder(df):
    return Path(unquote(urlparse(df.inputFiles()[0]).path)).parent


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    assert get_input_folder(stage(spark.range(3))).is_relative_to(
        get_shared_folder(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session(master))


def test_working_area_deletes_only_its_own_tables(spark):
    outside_df = stage(spark.range(3))
    with working_area(spark):
        outer_folder = get_input_folder(stage(spark.range(3)))
        with working_area(spark):
            inner_folder = get_input_folder(stage(spark.range(3)))
        assert outer_folder.exists() and not inner_folder.exists()
    assert not outer_folder.exists()
    assert outside_df.count() == 3


def test_working_area_is_preserved_on_error(spark):
    with pytest.raises(InterruptedError), working_area(spark):
        folder = get_input_folder(stage(spark.range(3)))
        raise InterruptedError
    assert folder.exists()
