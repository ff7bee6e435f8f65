"""Test that temporary data is stored in the shared folder and each job cleans up only its own files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spendlake.scaling.concurrency import run_concurrently
from spendlake.workspace import CHECKPOINT_SETTING, get_shared_folder, temporary_copy


def make_fake_cluster_session(
    conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    """Return a stub YARN session that records setCheckpointDir calls in `checkpoint_dirs`."""
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    assert (
        get_shared_folder(
            make_fake_cluster_session(
                {CHECKPOINT_SETTING: "hdfs:/scratch"}, checkpoint_dirs
            )
        )
        == "hdfs:/scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_cluster_session({}, checkpoint_dirs))
    assert checkpoint_dirs == ["hdfs:/scratch"]


def test_temporary_copy_is_deleted_on_exception(spark):
    with pytest.raises(KeyError), temporary_copy(spark.range(5), "numbers") as temp_df:
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert temp_df.count() == 5 and temp_dir.exists()
        raise KeyError()
    assert not temp_dir.exists() and temp_dir.parent.exists()


def test_concurrent_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("owner"), spark.range(3).count
    ) == ["nightly", 3]
    sc.setLocalProperty("owner", None)
