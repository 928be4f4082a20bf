"""Memory of Python workers, which outlive their tasks and serve the next ones, of whatever kind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it


def release_memory() -> None:
    """Give memory that Arrow and the C library keep for later use back to the system."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def tidy(function: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``function``, a task's work on Arrow batches, leaving no unused memory behind in its worker."""

    @wraps(function)
    def run(*args, **kwargs):
        try:
            yield from function(*args, **kwargs)
        finally:
            release_memory()

    return run


@contextmanager
def small_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs that run within it hand Python rows in batches of about ``size`` bytes; a larger row comes alone."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
