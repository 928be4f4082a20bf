"""Listing analysis: profile the raw scraped listings, clean them, derive
features and summarise the result.

Jobs take ``(spark, data_dir)`` and read ``listings`` with its declared
schema. "Cleaned" always means: prices coerced to numbers, missing cells
filled with zero, whole-row copies dropped, then ``price_difference`` and
``popularity_metric`` added. The ``*_SQL`` constants state the same results in
portable SQL for cross-checking.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import cleaning, profiling
from shopframe.operators.aggregates import value_counts
from shopframe.sources.schemas import LISTINGS
from shopframe.sources.tables import read_table
from shopframe.workspace import new_run_dir

RAW_NUMERIC = ["listing_id", "rating", "ratings_count"]


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_listings(raw_listings(spark, data_dir))


# ------------------------------------------------------------- profiling

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (copies included) and columns of the raw listings."""
    return profiling.shape(raw_listings(spark, data_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(12 AS INTEGER) AS column_count FROM listings"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and count of values of each raw column."""
    return profiling.column_profile(raw_listings(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells (NULL, or NaN rating) per raw column."""
    return profiling.null_counts(raw_listings(spark, data_dir))


def listing_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: position, type, values, missing cells and the table's row count."""
    return profiling.missing_profile(raw_listings(spark, data_dir))


def _missing_sql(c: str) -> str:
    return f"{c} IS NULL OR isnan({c})" if c == "rating" else f"{c} IS NULL"


def _profile_sql() -> str:
    parts = []
    for i, field in enumerate(LISTINGS.fields):
        c = field.name
        parts.append(
            f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
            f"'{field.dataType.simpleString()}' AS data_type, "
            f"count(*) FILTER (WHERE NOT ({_missing_sql(c)})) AS non_null, "
            f"count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, count(*) AS total_rows FROM listings"
        )
    return " UNION ALL ".join(parts)


LISTING_PROFILE_REPORT_SQL = _profile_sql()
COLUMN_PROFILE_SQL = (
    f"SELECT position, column_name, data_type, non_null AS non_null_count FROM ({LISTING_PROFILE_REPORT_SQL})"
)
MISSING_COUNTS_SQL = f"SELECT column_name, missing FROM ({LISTING_PROFILE_REPORT_SQL})"


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the raw numeric columns, exact interpolated quartiles."""
    return profiling.describe(raw_listings(spark, data_dir), RAW_NUMERIC, exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the raw numeric columns, quartiles from a sketch (one pass)."""
    return profiling.describe(raw_listings(spark, data_dir), RAW_NUMERIC, exact=False)


def describe_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the cleaned rating (filled zeros included)."""
    return profiling.describe(cleaned_listings(spark, data_dir), ["rating"], exact=True)


def _describe_sql(source: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "rating" else f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
            f"min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
            f"quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT {v} AS v FROM {source})"
        )
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql("listings", RAW_NUMERIC)


# -------------------------------------------------------------- cleaning

def coerce_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with both prices parsed to DOUBLE (bad text becomes NULL)."""
    return cleaning.coerce_numeric(raw_listings(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced listings with missing cells filled (0, or '0' in text)."""
    return cleaning.fill_missing(coerce_prices(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus whole-row copies among the coerced, filled listings."""
    return cleaning.count_duplicates(fill_missing(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct coerced, filled listing."""
    return cleaning.drop_duplicates(fill_missing(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings with price_difference and popularity_metric."""
    return cleaned_listings(spark, data_dir)


def price_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial minus final price of each cleaned listing."""
    return cleaned_listings(spark, data_dir).select("listing_id", "initial_price", "final_price", "price_difference")


def popularity_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating times number of ratings of each cleaned listing."""
    return cleaned_listings(spark, data_dir).select("listing_id", "rating", "ratings_count", "popularity_metric")


_NUMBER = r"'^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$'"


def _number_sql(c: str) -> str:
    parsed = f"TRY_CAST(trim({c}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_matches({c}, {_NUMBER}) AND NOT isinf({parsed}) THEN {parsed} END"


COERCE_PRICES_SQL = (
    f"SELECT listing_id, title, brand, category, {_number_sql('initial_price')} AS initial_price, "
    f"{_number_sql('final_price')} AS final_price, currency, rating, ratings_count, seller, source, "
    "scraped_at FROM listings"
)
FILL_MISSING_SQL = (
    "SELECT coalesce(listing_id, 0) AS listing_id, coalesce(title, '0') AS title, "
    "coalesce(brand, '0') AS brand, coalesce(category, '0') AS category, "
    "coalesce(initial_price, 0) AS initial_price, coalesce(final_price, 0) AS final_price, "
    "coalesce(currency, '0') AS currency, CASE WHEN rating IS NULL OR isnan(rating) THEN 0 ELSE rating END "
    "AS rating, coalesce(ratings_count, 0) AS ratings_count, coalesce(seller, '0') AS seller, "
    f"coalesce(source, '0') AS source, scraped_at FROM ({COERCE_PRICES_SQL})"
)
DUPLICATE_ROW_COUNT_SQL = (
    f"SELECT (SELECT count(*) FROM ({FILL_MISSING_SQL})) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({FILL_MISSING_SQL}))) AS duplicate_rows"
)
DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT * FROM ({FILL_MISSING_SQL})"
CLEAN_LISTINGS_SQL = (
    "SELECT *, initial_price - final_price AS price_difference, "
    f"CAST(rating * ratings_count AS DOUBLE) AS popularity_metric FROM ({DROP_DUPLICATE_ROWS_SQL})"
)
PRICE_DIFFERENCE_SQL = (
    f"SELECT listing_id, initial_price, final_price, price_difference FROM ({CLEAN_LISTINGS_SQL})"
)
POPULARITY_METRIC_SQL = f"SELECT listing_id, rating, ratings_count, popularity_metric FROM ({CLEAN_LISTINGS_SQL})"


# -------------------------------------------------------------- summaries

def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five cleaned listings by id with their two features."""
    return (
        cleaned_listings(spark, data_dir)
        .select("listing_id", "price_difference", "popularity_metric")
        .orderBy("listing_id", "price_difference", "popularity_metric")
        .limit(5)
    )


FEATURE_PREVIEW_SQL = (
    f"SELECT listing_id, price_difference, popularity_metric FROM ({CLEAN_LISTINGS_SQL}) "
    "ORDER BY listing_id, price_difference, popularity_metric LIMIT 5"
)


def rating_price_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five cleaned listings by id, rating next to final price."""
    return (
        cleaned_listings(spark, data_dir)
        .select("listing_id", "rating", "final_price")
        .orderBy("listing_id", "rating", "final_price")
        .limit(5)
    )


RATING_PRICE_PREVIEW_SQL = (
    f"SELECT listing_id, rating, final_price FROM ({CLEAN_LISTINGS_SQL}) "
    "ORDER BY listing_id, rating, final_price LIMIT 5"
)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent categories of the cleaned listings."""
    return value_counts(cleaned_listings(spark, data_dir), "category", 10)


TOP_CATEGORIES_SQL = (
    f"SELECT category, count(*) AS count FROM ({CLEAN_LISTINGS_SQL}) GROUP BY category "
    "ORDER BY count DESC, category ASC LIMIT 10"
)

DESCRIBE_RATING_SQL = _describe_sql(f"({CLEAN_LISTINGS_SQL})", ["rating"])


def category_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: its size, its ratings and how far prices are cut.

    Spellings that differ in outer spaces or in the case of A to Z are one
    category. Prices are parsed, nothing is filled, whole-row copies count once.
    """
    category = F.translate(F.trim("category"), ascii_uppercase, ascii_lowercase)
    rating = F.when(~F.isnan("rating"), F.col("rating"))
    initial, final = F.col("initial_price"), F.col("final_price")
    discount = F.when((final >= 0) & (final < initial), (initial - final) / initial)
    return (
        cleaning.drop_duplicates(coerce_prices(spark, data_dir))
        .groupBy(category.alias("category"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.coalesce(F.sum("ratings_count"), F.lit(0)).cast("bigint").alias("total_ratings"),
            F.avg(rating).alias("average_rating"),
            F.count(discount).alias("discounted"),
            F.avg(discount).alias("average_discount"),
        )
    )


CATEGORY_MARKET_REPORT_SQL = (
    f"SELECT translate(trim(category, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS category, count(*) AS listings, "
    "CAST(coalesce(sum(ratings_count), 0) AS BIGINT) AS total_ratings, "
    "avg(rating) FILTER (WHERE NOT isnan(rating)) AS average_rating, "
    "count(*) FILTER (WHERE final_price >= 0 AND final_price < initial_price) AS discounted, "
    "avg((initial_price - final_price) / initial_price) FILTER (WHERE final_price >= 0 AND final_price < initial_price) "
    f"AS average_discount FROM (SELECT DISTINCT * FROM ({COERCE_PRICES_SQL})) GROUP BY 1"
)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the cleaned rating with edges and counts."""
    return profiling.histogram(cleaned_listings(spark, data_dir), "rating", 10)


RATING_HISTOGRAM_SQL = (
    f"WITH v AS (SELECT rating AS v FROM ({CLEAN_LISTINGS_SQL})), "
    "s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo, "
    "CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v), "
    "b AS (SELECT CAST(t.bin AS INTEGER) AS bin, s.lo + t.bin * ((s.hi - s.lo) / 10) AS lower, "
    "CASE WHEN t.bin = 9 THEN s.hi ELSE s.lo + (t.bin + 1) * ((s.hi - s.lo) / 10) END AS upper "
    "FROM range(10) t(bin), s WHERE s.lo IS NOT NULL) "
    "SELECT bin, lower, upper, (SELECT count(*) FROM v WHERE v >= lower AND (v < upper OR (bin = 9 AND v = upper))) "
    "AS count FROM b ORDER BY bin"
)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of the cleaned final price."""
    return profiling.box_stats(cleaned_listings(spark, data_dir), "final_price", exact=True)


def price_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the cleaned final price with sketched quartiles."""
    return profiling.box_stats(cleaned_listings(spark, data_dir), "final_price", exact=False)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings whose final price lies beyond the whiskers."""
    return profiling.outliers(cleaned_listings(spark, data_dir), "final_price")


_BOX_CTE = (
    f"WITH v AS (SELECT final_price AS v FROM ({CLEAN_LISTINGS_SQL})), "
    "q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
    "quantile_cont(v, 0.75) AS q3 FROM v), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q) "
)
PRICE_BOX_STATS_SQL = (
    _BOX_CTE
    + "SELECT q1, median, q3, "
    "CASE WHEN (SELECT min(v) FROM v WHERE v >= lo) > q1 THEN q1 ELSE (SELECT min(v) FROM v WHERE v >= lo) END "
    "AS lower_whisker, "
    "CASE WHEN (SELECT max(v) FROM v WHERE v <= hi) < q3 THEN q3 ELSE (SELECT max(v) FROM v WHERE v <= hi) END "
    "AS upper_whisker, (SELECT count(*) FROM v WHERE v < lo OR v > hi) AS outlier_count FROM f"
)
PRICE_OUTLIERS_SQL = (
    f"WITH c AS ({CLEAN_LISTINGS_SQL}), "
    "q AS (SELECT quantile_cont(final_price, 0.25) AS q1, quantile_cont(final_price, 0.75) AS q3 FROM c) "
    "SELECT c.* FROM c, q WHERE c.final_price < q1 - 1.5 * (q3 - q1) OR c.final_price > q3 + 1.5 * (q3 - q1)"
)


# ------------------------------------------------------------ whole job

@dataclass
class ListingAnalysis:
    """What one run of the listing analysis produced."""

    output_dir: str
    cleaned_path: str
    duplicates_removed: int
    profile: DataFrame
    numeric_summary: DataFrame
    rating_summary: DataFrame
    top_categories: DataFrame
    rating_histogram: DataFrame
    price_box: DataFrame


def run_listing_analysis(spark: SparkSession, data_dir: str, output_dir: str) -> ListingAnalysis:
    """Profile the raw listings, clean them, store the cleaned table and summarise it.

    Small reports (one row per column or bin) are written next to the cleaned
    table as Parquet under ``output_dir``, which must not exist yet.
    """
    raw = raw_listings(spark, data_dir)
    profile = profiling.missing_profile(raw)
    numeric_summary = profiling.describe(raw, RAW_NUMERIC, exact=True)
    filled = cleaning.fill_missing(cleaning.coerce_numeric(raw))

    cleaned_path = f"{output_dir}/cleaned_listings"
    cleaning.with_features(cleaning.drop_duplicates(filled)).write.parquet(cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    # Copies removed = rows before minus rows after; both counts come from
    # Parquet row-group metadata, so no second shuffle over every column runs.
    duplicates_removed = raw.count() - cleaned.count()
    removed = spark.range(1).select(F.lit(duplicates_removed).cast("bigint").alias("duplicate_rows"))
    removed.write.parquet(f"{output_dir}/reports/duplicates_removed")

    reports = {
        "profile": lambda: profile,
        "numeric_summary": lambda: numeric_summary,
        "rating_summary": lambda: profiling.describe(cleaned, ["rating"], exact=True),
        "top_categories": lambda: value_counts(cleaned, "category", 10),
        "rating_histogram": lambda: profiling.histogram(cleaned, "rating", 10),
        "price_box": lambda: profiling.box_stats(cleaned, "final_price", exact=True),
    }

    def store(name: str) -> None:
        reports[name]().coalesce(1).write.parquet(f"{output_dir}/reports/{name}")

    # The reports are independent small jobs; submit them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(store, name) for name in reports]:
            done.result()
    stored = {name: spark.read.parquet(f"{output_dir}/reports/{name}") for name in reports}
    return ListingAnalysis(output_dir, cleaned_path, duplicates_removed, **stored)


def listing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole listing analysis in a fresh run folder; returns the stored cleaned table."""
    result = run_listing_analysis(spark, data_dir, new_run_dir(spark, "listing_analysis"))
    return spark.read.parquet(result.cleaned_path)
