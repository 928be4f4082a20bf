"""A table stored by year that rows can be added to.

The table's current state is a small pointer file naming one folder for each
year, rows without a date having one of their own. Adding rows writes new
folders for the years they fall in, old rows included, and then publishes the
next pointer. So all other years keep their files, a year never consists of
many small ones, and an addition that stops half-way has changed nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopframe.operators.batches import _fs, read_marker, write_marker
from shopframe.sources.layout import YEAR_COLUMN, write_by_year

#: Spark's name for the folder of rows without a partition value.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class YearVersion:
    """``years``: the folder of each year. ``steps``: the version that each addition so far left."""

    number: int
    years: dict[str, str]
    steps: dict[str, int]


class YearStore:
    """Rows of ``schema`` in ``folder``, by the year of ``date_column``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, date_column: str):
        self.spark, self.folder, self.schema, self.date_column = spark, folder.rstrip("/"), schema, date_column

    def _pointer(self, number: int) -> str:
        return f"{self.folder}/version-{number:08d}.json"

    def version(self, number: int) -> YearVersion:
        """A version by its number; version 0 has no rows."""
        if number == 0:
            return YearVersion(0, {}, {})
        return YearVersion(**json.loads(read_marker(self.spark, self._pointer(number))))

    def current(self) -> YearVersion:
        """The last version; one without rows if nothing was added yet."""
        fs, pattern = _fs(self.spark, f"{self.folder}/version-*.json")
        numbers = [int(f.getPath().getName()[8:-5]) for f in fs.globStatus(pattern) or []]
        return self.version(max(numbers, default=0))

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self, version: YearVersion | None = None) -> DataFrame:
        """All rows of a version, by default the current one."""
        return self._rows(list((version or self.current()).years.values()))

    def read_range(self, lo: dt.date, hi: dt.date) -> DataFrame:
        """The current rows dated ``lo`` to ``hi``; other years' files aren't opened."""
        years = self.current().years
        inside = [folder for year, folder in years.items() if year != NO_DATE and lo.year <= int(year) <= hi.year]
        return self._rows(inside).where(F.col(self.date_column).between(lo, hi))

    def add(self, rows: DataFrame, step: str) -> YearVersion:
        """Add ``rows`` once for each ``step`` and return the version that it left.

        Repeated after a stop it starts over; repeated after its end it changes nothing.
        """
        base = self.current()
        if step in base.steps:
            return self.version(base.steps[step])
        rows = rows.select(self.schema.fieldNames())
        touched = {
            NO_DATE if row[0] is None else str(row[0])
            for row in rows.select(F.year(self.date_column)).distinct().collect()  # a row for each year
        }
        written = f"{self.folder}/rows-{uuid.uuid4().hex[:12]}"
        if touched:
            stored = self._rows([folder for year, folder in base.years.items() if year in touched])
            write_by_year(stored.unionByName(rows), self.date_column, written)
        years = base.years | {year: f"{written}/{YEAR_COLUMN}={year}" for year in touched}
        number = base.number + 1
        if read_marker(self.spark, self._pointer(number)) is not None:
            raise RuntimeError(f"version {number} of {self.folder} was published by another job; run this one again")
        left = YearVersion(number, years, base.steps | {step: number})
        write_marker(self.spark, self._pointer(number), json.dumps(asdict(left)))
        return left
