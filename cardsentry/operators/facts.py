"""Incremental load logic for fact tables. ``offered`` holds typed incoming rows with ``file_dt``."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from cardsentry.functions.text import card_key
from cardsentry.functions.times import date_literal
from cardsentry.operators import bloom
from cardsentry.operators.lookup import Lookup, prefilter_by_keys
from cardsentry.schemas import TRANSACTION_COLUMNS
from cardsentry.storage.scratch import materialize

log = logging.getLogger(__name__)

# Placeholder file date for rows already loaded into the fact table.
SENTINEL_FILE_DATE = date.min

# Sample size for estimating the cutoff between old and recent ids. Affects performance only.
OLD_ID_SAMPLE_SIZE = 200


def prefilter_by_ids(fact: DataFrame, offered: DataFrame) -> DataFrame:
    """Prefilter the fact table by incoming ids without shuffling it. May keep false positives.

    With sequential ids, a range predicate lets Parquet skip most of the history, and a Bloom filter
    removes most remaining non-matches. If a filter of all incoming ids is too large to broadcast,
    it covers only the lowest ones: the old resends that extend the range far back into the history.
    """
    trans_id = col("trans_id")
    ids = offered.select("trans_id").dropna()
    capacity = bloom.broadcast_capacity(fact.sparkSession)
    sample_size = min(capacity, OLD_ID_SAMPLE_SIZE)
    sample, (min_id, max_id, id_count) = _sample_ids_with_stats(
        ids, sample_size / capacity if capacity > 0 else 0.0
    )
    in_range = fact.filter(trans_id.between(lit(min_id), lit(max_id)))
    if not 0 < capacity < id_count:
        return prefilter_by_keys(in_range, ids, id_count)
    old_ids = sample.orderBy(trans_id).take(sample_size)
    is_recent = trans_id > (old_ids[-1][0] if old_ids else min_id)
    return prefilter_by_keys(
        in_range, ids.filter(~is_recent), capacity, exempt=is_recent
    )


def _sample_ids_with_stats(ids: DataFrame, fraction: float) -> tuple[DataFrame, tuple]:
    """Return a materialized sample and the min, max and count of all ids, in a single pass."""
    observation = Observation()
    stats = struct(F.min("trans_id"), F.max("trans_id"), count("*"))
    observed = ids.observe(observation, stats.alias("extent"))
    # PySpark ignores the seed keyword unless fraction is also passed by keyword.
    sample = materialize(observed.sample(fraction=fraction, seed=0))
    return sample, observation.get["extent"]


def with_sentinel_file_date(fact: DataFrame) -> DataFrame:
    """Add a sentinel ``file_dt`` that sorts before every real file date."""
    return fact.withColumn("file_dt", date_literal(SENTINEL_FILE_DATE))


def first_deliveries(offered: DataFrame, fact: DataFrame) -> DataFrame:
    """For each id not yet in the fact table, return all rows from its earliest file date."""
    return drop_resends(
        offered, with_sentinel_file_date(prefilter_by_ids(fact, offered))
    )


def drop_resends(offered: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop incoming rows whose id is null or has an earlier file date in either input."""
    return (
        Lookup(find_resent_ids(offered, existing), ["trans_id"])
        .join(offered.filter(col("trans_id").isNotNull()), "left")
        .filter(col("first_dt").isNull() | (col("first_dt") == col("file_dt")))
        .select(offered.columns)
    )


def find_resent_ids(offered: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ids that appear under multiple file dates, with the earliest as ``first_dt``.

    Such ids are rare. Only ids and dates are shuffled, and partial aggregation collapses heavily
    duplicated ids before the shuffle.
    """
    return (
        offered.select("trans_id", "file_dt")
        .union(existing.select("trans_id", "file_dt"))
        .filter(col("trans_id").isNotNull())
        .groupBy("trans_id")
        .agg(F.min("file_dt").alias("first_dt"), F.max("file_dt").alias("last_dt"))
        .filter(col("first_dt") < col("last_dt"))
        .drop("last_dt")
    )


def is_empty(fact: DataFrame) -> bool:
    """Return True if the fact table is empty. Avoids ``isEmpty``, which starts a task per file."""
    return not fact.select("trans_id").take(1)


def has_null_id(fact: DataFrame) -> bool:
    """Return True if the fact table has a null id, which blocks loads under ``NOT IN`` semantics.

    Parquet stores null counts, so this reads file footers instead of scanning the ids.
    """
    has_null = not fact.filter(col("trans_id").isNull()).isEmpty()
    if has_null:
        log.warning(
            "The fact holds a null trans_id; no transaction loads until it is set aside."
        )
    return has_null


def new_in_backlog(offered: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the rows to append from any number of nightly batches, excluding null ids."""
    return offered.limit(0) if has_null_id(fact) else first_deliveries(offered, fact)


def new_in_night(offered: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the rows to append from one nightly batch.

    Equivalent to ``trans_id NOT IN`` the fact table's ids, including SQL null semantics. A native
    ``NOT IN`` would make Spark broadcast every id in the fact table.
    """
    return offered if is_empty(fact) else new_in_backlog(offered, fact)


def filter_same_day_entries(blacklist: DataFrame) -> DataFrame:
    """Keep blacklist entries that match their file date, since files repeat older entries."""
    return blacklist.filter(col("entry_dt") == col("file_dt")).select(
        "passport_num", "entry_dt"
    )


def card_totals(fact: DataFrame) -> DataFrame:
    """Return transaction count, total amount and latest time per card. Nulls form one group."""
    return fact.groupBy(card_key()).agg(
        count("*").alias("transactions"),
        F.sum("amt").alias("total_amt"),
        F.max("trans_date").alias("last_trans_date"),
    )


def deduplicate_by_id(fact: DataFrame) -> DataFrame:
    """Keep the first row per non-null id, ordering by the other columns ascending, nulls last.

    Adds each id's row count as ``copies`` and its distinct row count as ``versions``. Nearly all
    ids are unique, so duplicates are found by counting ids first and only their rows are sorted.
    """
    df = fact.dropna(subset="trans_id").withColumn("card_num", card_key())
    id_counts = df.groupBy("trans_id").count()
    duplicate_ids = Lookup(
        id_counts.filter(col("count") > 1).drop("count"), ["trans_id"]
    )
    value_columns = [name for name in TRANSACTION_COLUMNS if name != "trans_id"]
    sort_keys = [
        expr for name in value_columns for expr in (col(name).isNull(), col(name))
    ]
    deduplicated = (
        duplicate_ids.join(df, "left_semi")
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("trans_id")
        .agg(
            F.min(struct(*sort_keys)).alias("least"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .select(
            "trans_id",
            *(f"least.{name}" for name in value_columns),
            "copies",
            "versions",
        )
    )
    unique = duplicate_ids.join(df, "left_anti").select(
        *TRANSACTION_COLUMNS, lit(1), lit(1)
    )
    return deduplicated.union(unique)
