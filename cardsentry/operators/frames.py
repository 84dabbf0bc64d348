"""General DataFrame helpers shared by all layers."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cardsentry.functions.times import date_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def except_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Compute SQL ``EXCEPT`` in one aggregation that collapses duplicates before the shuffle."""
    combined = union_all(
        [df.select(other.columns), other.withColumn("is_known", lit(True))]
    )
    match_counts = combined.groupBy(other.columns).agg(count("is_known").alias("known"))
    return match_counts.filter(col("known") == 0).drop("known")


def filter_nights(df: DataFrame, file_dates: Collection[date]) -> DataFrame:
    """Keep rows whose ``file_dt`` is in ``file_dates``."""
    return df.filter(
        col("file_dt").isin([date_literal(file_date) for file_date in file_dates])
    )


def exclude_nights(df: DataFrame, file_dates: Collection[date]) -> DataFrame:
    """Keep rows whose ``file_dt`` is not in ``file_dates``.

    Uses range predicates so Parquet can skip files. Spark does not push down a long ``NOT IN``.
    """
    if not file_dates:
        return df
    range_predicate = (
        f"file_dt not between date'{min(file_dates)}' and date'{max(file_dates)}'"
    )
    gap_predicates = (
        f"file_dt > date'{prev_date}' and file_dt < date'{next_date}'"
        for prev_date, next_date in pairwise(sorted(file_dates))
        if (next_date - prev_date).days > 1
    )
    return df.filter(" or ".join([range_predicate, *gap_predicates]))


def collect_distinct_dates(df: DataFrame, column: str = "file_dt") -> list[date]:
    """Return the sorted distinct non-null dates. Low cardinality makes them safe to collect."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())
