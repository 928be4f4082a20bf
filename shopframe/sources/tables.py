"""Reading the store tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a store table with its declared schema.

    The schema is declared rather than inferred, so types never drift and no
    inference pass runs over the files.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
