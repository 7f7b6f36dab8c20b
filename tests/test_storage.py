"""Tests that outputs are published atomically and scratch data is written only to a shared directory."""

from pathlib import Path
from threading import Thread
from types import SimpleNamespace

import pytest

from keepline.errors import MissingInputError
from keepline.session import run_concurrently
from keepline.sources.scratch import new_scratch_path, scratch_scope, shared_folder
from keepline.sources.storage import (
    is_built_from,
    publish_table,
    publishing,
    read_table,
)


def _simulate_write_failure(spark, path):
    with pytest.raises(OSError), publishing(spark, path) as output_dir:
        spark.range(99).write.parquet(output_dir)
        raise OSError("made-up outage")


def test_readers_see_the_last_complete_run(spark, tmp_path):
    path = str(tmp_path / "some-table")
    _simulate_write_failure(spark, path)
    with pytest.raises(
        MissingInputError,
        match="Cannot find the numbers at .*Run the counting stage first",
    ):
        read_table(spark, path, "the numbers", made_by="counting")

    publish_table(spark.range(3), path, source="first input")
    _simulate_write_failure(spark, path)
    assert read_table(spark, path).count() == 3
    assert is_built_from(spark, path, "first input")

    publish_table(read_table(spark, path).filter("id > 0"), path)
    assert read_table(spark, path).count() == 2
    assert not is_built_from(spark, path, "first input")


def test_publishing_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    publish_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")


def test_scratch_scope_removes_only_its_own_directories(spark):
    scratch_dirs = {}

    def create_scratch_dir(name):
        scratch_dirs[name] = Path(new_scratch_path(spark, name))
        scratch_dirs[name].mkdir()

    def get_existing_names():
        return {name for name, path in scratch_dirs.items() if path.exists()}

    create_scratch_dir("earlier")
    with scratch_scope(spark):
        create_scratch_dir("outer")
        with pytest.raises(OSError), scratch_scope(spark):
            run_concurrently(spark, [lambda: create_scratch_dir("inner")])
            unrelated_thread = Thread(target=create_scratch_dir, args=["unrelated"])
            unrelated_thread.start()
            unrelated_thread.join()
            raise OSError("made-up outage")
        assert get_existing_names() == {"earlier", "outer", "unrelated"}
    assert get_existing_names() == {"earlier", "unrelated"}


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "k8s://somewhere"]
)
def test_cluster_does_not_fall_back_to_local_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="Set spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
