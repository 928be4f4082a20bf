"""Versions of the order database, so that each job starts from the tables the last one left.

A store is a folder with one small pointer file for each version. A pointer
names the folders that hold each table's rows, and the steps that led to them.
Jobs write new folders first and publish the next pointer last: until then
every reader sees the version before, and a job that stops half-way has
changed nothing. Folders that a pointer names are never written to again.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators.batches import _fs, read_marker, write_marker
from shopframe.sources.schemas import SCHEMAS
from shopframe.sources.tables import table_path

#: The tables that a store holds.
ORDER_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
#: Folders of added rows that a table may have before they are merged into one.
MOST_ADDED = 8


@dataclass(frozen=True)
class Version:
    """``tables``: the folders of each table. ``steps``: what each step so far wrote, and the version it left."""

    number: int
    tables: dict[str, list[str]]
    steps: dict[str, dict]


class Store:
    """The order database kept in ``folder``; a new store starts from the tables in ``start``."""

    def __init__(self, spark: SparkSession, folder: str, start: str | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        if start is not None and not self._numbers():
            self._publish(Version(0, {name: [table_path(start, name)] for name in ORDER_TABLES}, {}))

    def _pointer(self, number: int) -> str:
        return f"{self.folder}/version-{number:08d}.json"

    def _numbers(self) -> list[int]:
        fs, pattern = _fs(self.spark, f"{self.folder}/version-*.json")
        return sorted(int(f.getPath().getName()[8:-5]) for f in fs.globStatus(pattern) or [])

    def _publish(self, version: Version) -> Version:
        if read_marker(self.spark, self._pointer(version.number)) is not None:
            raise RuntimeError(f"version {version.number} of {self.folder} was published by another job; run this one again")
        write_marker(self.spark, self._pointer(version.number), json.dumps(asdict(version)))
        return version

    def version(self, number: int) -> Version:
        return Version(**json.loads(read_marker(self.spark, self._pointer(number))))

    def current(self) -> Version:
        return self.version(self._numbers()[-1])

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Table ``name`` of a version, by default the current one."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(*(version or self.current()).tables[name])

    def state_dir(self, version: Version, step: str) -> str:
        """Where ``step`` keeps its state while it works on ``version``; a stopped step finds it again."""
        return f"{self.folder}/{step}-after-{version.number:08d}"

    def added(self, version: Version, name: str, rows: str) -> list[str]:
        """The folders of table ``name`` once the rows in folder ``rows`` are part of it.

        The table's first folder is never copied. Folders added later are merged when there are many, so that
        frequent small changes don't leave a table in ever more files.
        """
        first, *later = version.tables[name]
        if len(later) < MOST_ADDED:
            return [first, *later, rows]
        merged = f"{rows}-merged"
        self.spark.read.schema(SCHEMAS[name]).parquet(*later, rows).coalesce(MOST_ADDED).write.parquet(merged)
        return [first, merged]

    def publish(self, base: Version, tables: dict[str, list[str]], step: str, **written: str) -> Version:
        """Make ``base`` with these tables replaced the next version, and record what ``step`` wrote."""
        number = base.number + 1
        steps = base.steps | {step: {"version": number, **written}}
        return self._publish(Version(number, base.tables | tables, steps))
