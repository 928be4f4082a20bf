"""Outer joins between a dimension and a fact table that stay balanced under skew.

A left join that preserves the dimension side (every customer, with or
without orders) can neither broadcast the dimension nor split a hot key on
the fact side: Spark builds on the non-preserved side and only splits skewed
partitions of the preserved side. These joins are therefore written as the
inner join (which can broadcast the dimension, or split hot fact keys under
adaptive execution) plus the dimension rows that match nothing, by an
anti-join against the *distinct* keys of the fact side, which a partial
aggregation has already shrunk to one row per key. Where unmatched fact rows
stay too, a left join from the fact side replaces the inner join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_columns(df: DataFrame, columns: Sequence[str], like: DataFrame) -> DataFrame:
    types = dict(like.dtypes)
    return df.select(
        *[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in columns]
    )


def outer_join(
    dim: DataFrame,
    fact: DataFrame,
    key: str,
    columns: Sequence[str],
    keep_dim: bool,
    keep_fact: bool,
) -> DataFrame:
    """Join ``dim`` and ``fact`` on ``key`` keeping unmatched rows of either side.

    ``columns`` lists the output columns; each comes from whichever side has
    it (``key`` is the dimension's on matched and unmatched dimension rows,
    the fact's on unmatched fact rows). A NULL key matches nothing.
    """
    joined = fact.join(dim, key, "left" if keep_fact else "inner").select(*columns)
    if not keep_dim:
        return joined
    fact_keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
    lonely_dims = dim.join(fact_keys, key, "left_anti")
    return joined.unionByName(_null_columns(lonely_dims, columns, joined))
