"""Text comparison under a collation.

Jobs compare text byte for byte by default, which keeps Parquet filter
pushdown and hash aggregation. Where case and accents should not matter
(for example ``West`` and ``west``, or composed and decomposed accents),
wrap the column in a collation such as ``UNICODE_CI_AI``; comparisons,
grouping and ordering on it then follow that collation. Collated columns
filter after the scan and group by sorting, so use them only where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CASE_AND_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def collated(c: Column | str, collation: str = CASE_AND_ACCENT_INSENSITIVE) -> Column:
    """``c`` compared, grouped and ordered under ``collation``."""
    return F.collate(F.col(c) if isinstance(c, str) else c, collation)


def with_collation(df: DataFrame, columns, collation: str = CASE_AND_ACCENT_INSENSITIVE) -> DataFrame:
    """``df`` with the given text columns switched to ``collation`` (values unchanged)."""
    return df.withColumns({c: collated(c, collation) for c in columns})
