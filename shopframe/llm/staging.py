"""Intermediate tables in the shared work folder.

A stage boundary written here cuts the lineage: later steps read files that
every executor sees, so a lost executor costs only its running tasks.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from shopframe.workspace import new_run_dir

#: Whether files that a job's shuffles leave on the executors' disks go as soon as it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folders that ``stage`` made for tables still in use.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(df: DataFrame, job: str, folder: str | None = None, held_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared work area (or to ``folder``) and reread it.

    Tables with rows of megabytes need ``held_bytes``, about how much of the table a task holds in memory. By itself
    Parquet gathers a hundred rows, however large, before it first looks at their size.
    """
    spark = df.sparkSession
    path = folder or new_run_dir(spark, job)
    options = {"parquet.block.size": held_bytes, "parquet.page.size.row.check.min": 1} if held_bytes else {}
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")  # what was shuffled for the table isn't needed once it is written
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    if not folder:
        _made[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of staged tables that nothing reads any more; other tables, and given folders, stay."""
    for table in tables:
        if path := _made.pop(table, None):
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
