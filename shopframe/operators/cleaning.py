"""Cleaning of scraped product listings.

The order matters and follows the listing analysis: coerce the text prices,
fill missing cells, drop whole-row copies, then derive features. Filling
before de-duplication makes rows that differed only in unreadable prices
collapse into one; deriving features last makes a missing final price count
as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StringType

from shopframe.functions.parsing import number_from_text

PRICE_COLUMNS = ("initial_price", "final_price")


def coerce_numeric(df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Turn text columns into DOUBLE; text that is not a plain number becomes NULL."""
    return df.withColumns({c: number_from_text(c) for c in columns})


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill missing cells with zero: 0 in numeric columns (NaN included), '0' in text,
    False in booleans. Dates and timestamps keep their NULLs."""
    filled = {}
    for field in df.schema.fields:
        col, dtype = F.col(field.name), field.dataType
        if isinstance(dtype, (DoubleType, FloatType)):
            filled[field.name] = F.when(col.isNull() | F.isnan(col), F.lit(0).cast(dtype)).otherwise(col)
        elif isinstance(dtype, NumericType):
            filled[field.name] = F.coalesce(col, F.lit(0).cast(dtype))
        elif isinstance(dtype, StringType):
            filled[field.name] = F.coalesce(col, F.lit("0"))
        elif isinstance(dtype, BooleanType):
            filled[field.name] = F.coalesce(col, F.lit(False))
    return df.withColumns(filled)


def count_duplicates(df: DataFrame, name: str = "duplicate_rows") -> DataFrame:
    """One row: surplus whole-row copies (rows minus distinct rows; NULL equals NULL).

    Grouping by every column aggregates partially before the shuffle, so a row
    copied many times costs one partial row per task.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias(name))
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each whole row (NULL equals NULL)."""
    return df.dropDuplicates()


def with_features(df: DataFrame) -> DataFrame:
    """Add price_difference (initial minus final) and popularity_metric (rating times count)."""
    return df.withColumns(
        {
            "price_difference": (F.col("initial_price") - F.col("final_price")).cast(DoubleType()),
            "popularity_metric": (F.col("rating") * F.col("ratings_count")).cast(DoubleType()),
        }
    )


def clean_listings(df: DataFrame) -> DataFrame:
    """Coerce prices, fill missing cells, drop copies, add the two features."""
    return df.transform(coerce_numeric).transform(fill_missing).transform(drop_duplicates).transform(with_features)
