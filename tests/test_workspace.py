"""Where jobs write: below the session's shared folder, in a fresh folder per run."""

from __future__ import annotations

from shopframe.workspace import new_run_dir, shared_root


def test_root_comes_from_the_session(spark):
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_each_run_gets_its_own_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_root(spark) + "/shopframe/job/")
