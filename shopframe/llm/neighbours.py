"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are cut into buckets by a few random projections in each of several
tables. A query visits buckets in the order of their chance to hold a
neighbour, until the summed chance reaches a target, and all that it meets is
ranked by the exact inner product. It does so in waves. Each visits several
times as many buckets as the one before and reports only rows that are nearer
than the neighbours known so far, so what is reported doesn't grow with the
number of buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.staging import stage

TABLES = 2
#: Chance that a neighbour lies in the buckets a query visits in one table.
TARGET = 0.8
#: Width of a projection's intervals, in standard deviations; rows aimed at for a bucket.
WIDTH, BUCKET_ROWS = 1.5, 2_000
#: Most projections of a table, which bounds the number of buckets; fuller buckets are split.
PROJECTIONS = 6
#: How many times the buckets of all earlier waves a wave visits, about.
GROWTH = 4
#: Rows and queries that one task compares; fuller buckets are split.
PART_ROWS, PART_QUERIES = 5_000, 2_000
#: Rows that the usual similarity of neighbours is measured on.
SAMPLE = 2_000

_FOUND = "query_id long, vec_id long, score double"


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """The normal distribution function, to four decimals."""
    t = 1 / (1 + 0.2316419 * np.abs(x))
    tail = np.exp(-x * x / 2) / 2.5066282746 * t * (0.31938153 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return np.where(x > 0, 1 - tail, tail)


@dataclass
class Hashing:
    """Projections of all tables, for vectors brought to length 1 by one more component."""

    directions: np.ndarray  # tables, projections, dimensions + 1
    shifts: np.ndarray  # tables, projections
    largest: float  # the largest norm
    similarity: float  # of a query and its neighbours

    def lift(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose inner products rank like those of ``vectors``: rows are filled up, queries scaled."""
        norms = np.linalg.norm(vectors, axis=1)
        if query:
            return np.column_stack([vectors / norms[:, None], np.zeros(len(vectors))])
        scaled = vectors / self.largest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (norms / self.largest) ** 2))])

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The interval of each projection, for each row."""
        projected = self.lift(vectors, query=False) @ self.directions[table].T
        return np.floor(projected / WIDTH + self.shifts[table]).astype(np.int64)

    def visits(self, queries: np.ndarray, table: int, buckets: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """In which wave, from 1, each query visits each of ``buckets``; 0 for never.

        These are the likeliest ones up to the target, and more while they hold fewer than ``least`` rows.
        """
        projected = self.lift(queries, query=True) @ self.directions[table].T
        centre, spread = self.similarity * projected, np.sqrt(1 - self.similarity**2)
        chance = np.ones((len(queries), len(buckets)))
        for k in range(buckets.shape[1]):
            low = (buckets[None, :, k] - self.shifts[table][k]) * WIDTH - centre[:, k, None]
            chance *= _normal_cdf((low + WIDTH) / spread) - _normal_cdf(low / spread)
        order = np.argsort(-chance, axis=1, kind="stable")
        ranked = np.take_along_axis(chance, order, axis=1)
        visited = np.cumsum(ranked, axis=1) - ranked < TARGET * ranked.sum(axis=1, keepdims=True)
        visited |= np.cumsum(sizes[order], axis=1) - sizes[order] < least
        out = np.zeros(chance.shape, np.int64)
        np.put_along_axis(out, order, visited * waves(len(buckets)), axis=1)
        return out


def waves(buckets: int) -> np.ndarray:
    """The wave, from 1, of each bucket in the order of visits."""
    return 1 + np.floor(np.log(np.arange(buckets) * (GROWTH - 1) + 1) / np.log(GROWTH) + 1e-9).astype(np.int64)


def _code(buckets: np.ndarray) -> list[str]:
    return [",".join(map(str, b)) for b in buckets.tolist()]


def fit_hashing(vectors: DataFrame, k: int) -> Hashing:
    """Draw projections for ``vectors`` (``vec_id``, ``vector``), as many as their number calls for."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows, largest = vectors.agg(F.count("*"), F.max(norm)).first()
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    matrix = np.stack(sample["vector"].to_numpy())
    random = np.random.default_rng(0)
    projections = min(PROJECTIONS, max(1, round(np.log(max(rows, 1) / BUCKET_ROWS) / np.log(3))))
    hashing = Hashing(
        random.normal(size=(TABLES, projections, matrix.shape[1] + 1)), random.random((TABLES, projections)), largest, 0
    )
    lifted, asked = hashing.lift(matrix, query=False), hashing.lift(matrix[:200], query=True)
    products = asked @ lifted.T
    products[np.arange(len(asked)), np.arange(len(asked))] = -1
    rank = min(len(sample) - 1, max(1, round(k * len(sample) / rows)))
    near = np.sort(products, axis=1)[:, -rank]
    hashing.similarity = float(np.clip(np.median(near), 0, 0.99))
    return hashing


def _nearest(asked: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows of largest inner product for each query that reach its ``least``, itself left out; ties to the smaller id."""
    rows = rows.sort_values("vec_id")
    ids = rows["vec_id"].to_numpy()
    scores = np.stack(asked["vector"].to_numpy()) @ np.stack(rows["vector"].to_numpy()).T
    scores[asked["query_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
    found = []
    for query, enough, row in zip(asked["query_id"], asked["least"], scores, strict=True):
        least = max(enough, np.partition(row, -k)[-k]) if len(row) > k else enough
        at = np.flatnonzero((row >= least) & (row > -np.inf))
        at = at[np.argsort(-row[at], kind="stable")][:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, among those that its visits meet.

    Both tables have ``vec_id`` (unique) and ``embedding``; a query is never its own neighbour. One row per
    neighbour: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision. Ties go to the smaller id.

    Null or zero vectors, and vectors with a null or non-finite component, take no part. Rows that repeat
    an id count once. Without vectors or queries there are no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        some = F.exists("vector", lambda x: x != 0)
        return df.select("vec_id", vector.alias("vector")).where("vec_id IS NOT NULL").where(finite & some).dropDuplicates(["vec_id"])

    vectors, queries = stage(clean(vectors), "neighbour-vectors"), clean(queries)
    if vectors.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing = fit_hashing(vectors, k)

    def index(batches):
        for rows in batches:
            for table in range(TABLES):
                code = _code(hashing.buckets(np.stack(rows["vector"].to_numpy()), table)) if len(rows) else []
                yield rows.assign(table=table, bucket=code)

    indexed = stage(vectors.mapInPandas(index, "vec_id long, vector array<double>, table int, bucket string"), "neighbour-index")
    sizes = indexed.groupBy("table", "bucket").agg(F.count("*").alias("n_rows"))
    known = sizes.toPandas()  # PROJECTIONS bounds their number
    buckets = {t: np.array([[int(x) for x in b.split(",")] for b in g["bucket"]]) for t, g in known.groupby("table")}
    rows_in = {t: g["n_rows"].to_numpy() for t, g in known.groupby("table")}

    def visit(batches):
        for rows in batches:
            for table in range(TABLES if len(rows) else 0):
                wave = hashing.visits(np.stack(rows["vector"].to_numpy()), table, buckets[table], rows_in[table], k + 1)
                query, bucket = np.nonzero(wave)
                codes = np.array(_code(buckets[table]), object)
                found = rows.iloc[query].rename(columns={"vec_id": "query_id"})
                yield found.assign(table=table, bucket=codes[bucket], wave=wave[query, bucket])

    visits = stage(
        queries.mapInPandas(visit, "query_id long, vector array<double>, table int, bucket string, wave int"), "neighbour-visits"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = spark.createDataFrame([], f"{_FOUND}, rank int")
    for wave in range(1, 1 + (visits.agg(F.max("wave")).first()[0] or 0)):
        enough = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
        asked = visits.where(F.col("wave") == wave).join(enough, "query_id", "left").fillna(float("-inf"), ["least"])
        found = best.select("query_id", "vec_id", "score").union(_met(asked, indexed, sizes, k))
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        best = stage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "neighbour-best")
    return best.select("query_id", "rank", "vec_id", "score")


def _met(visits: DataFrame, indexed: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """The nearest rows in each part of each bucket that the queries visit."""
    asked = visits.groupBy("table", "bucket").agg(F.count("*").alias("n_queries"))
    parts = sizes.join(asked, ["table", "bucket"]).select(
        "table",
        "bucket",
        F.ceil(F.col("n_rows") / PART_ROWS).cast("int").alias("row_parts"),
        F.ceil(F.col("n_queries") / PART_QUERIES).cast("int").alias("query_parts"),
    )

    def dealt(df: DataFrame, key: str, own: str, other: str, *more: str) -> DataFrame:
        """Each row in one of its own side's parts, and once for every part of the other side."""
        return (
            df.join(parts, ["table", "bucket"])
            .withColumn(own[:-1], F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
            .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .select("table", "bucket", "row_part", "query_part", key, "vector", *more)
        )

    keys = ["table", "bucket", "row_part", "query_part"]
    def nearest(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if len(asked) and len(rows):
            return _nearest(asked, rows, k)
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    queries = dealt(visits, "query_id", "query_parts", "row_parts", "least").groupBy(keys)
    return queries.cogroup(dealt(indexed, "vec_id", "row_parts", "query_parts").groupBy(keys)).applyInPandas(nearest, _FOUND)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
