"""The job registry and the command line."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from shopframe.jobs import JOBS

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_job_takes_spark_and_a_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params == ["spark", "data_dir"], name
    assert len(JOBS) == 96


def test_command_line_writes_a_result(sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "shopframe", "total_records", sf001, "--output", out],
        cwd=REPO, env=env, capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_library_stands_alone():
    code = (
        "import importlib, pkgutil, sys, shopframe\n"
        "for m in pkgutil.walk_packages(shopframe.__path__, 'shopframe.'):\n"
        "    importlib.import_module(m.name)\n"
        "assert '_checks' not in sys.modules and '__spark_entry__' not in sys.modules\n"
    )
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run([sys.executable, "-c", code], cwd=REPO, env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
