"""Passport blacklist analysis: contents, coverage gaps and potential evasion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when, zeroifnull

from cardsentry.functions.text import usual_passport_form
from cardsentry.functions.times import date_literal
from cardsentry.operators.bloom import BloomFilter
from cardsentry.operators.frames import union_all
from cardsentry.operators.holders import blacklist_as_of
from cardsentry.operators.joins import skew_join
from cardsentry.storage.scratch import materialize_with_count

PASSPORT_KEY = ["passport_num"]


def register(blacklist: DataFrame, clients: DataFrame, as_of: date) -> DataFrame:
    """Return one row per listed passport with its entry statistics, status on ``as_of`` and holder count."""
    passports = (
        blacklist.dropna(subset=PASSPORT_KEY)
        .groupBy(PASSPORT_KEY)
        .agg(
            F.min("entry_dt").alias("first_entry_dt"),
            F.max("entry_dt").alias("last_entry_dt"),
            F.count("*").alias("entries"),
            (count_if(col("entry_dt") <= date_literal(as_of)) > 0).alias("in_force"),
        )
    )
    return _with_holder_counts(passports, clients)


def find_backdated_entries(
    feed_entries: DataFrame, blacklist: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return entries that only arrived after their entry date, so no nightly load picks them up."""
    file_dt = col("file_dt")
    entry_dt = col("entry_dt")
    entries = (
        union_all([feed_entries, blacklist])
        .dropna(subset=["passport_num", "entry_dt"])
        .groupBy("passport_num", "entry_dt")
        .agg(
            F.min(when(file_dt > entry_dt, file_dt)).alias("first_late_file"),
            F.max(file_dt.isNull() | (file_dt == entry_dt)).alias("is_loaded"),
        )
        .withColumn(
            "otherwise_listed",
            F.max("is_loaded").over(Window.partitionBy(PASSPORT_KEY)),
        )
    )
    backdated = entries.filter(col("first_late_file").isNotNull() & ~col("is_loaded"))
    return _with_holder_counts(backdated.drop("is_loaded"), clients)


def _with_holder_counts(passports: DataFrame, clients: DataFrame) -> DataFrame:
    holder_counts = clients.groupBy(PASSPORT_KEY).agg(
        count_distinct("client_id").alias("holders")
    )
    joined = skew_join(passports, holder_counts, PASSPORT_KEY, "left")
    return joined.withColumn("holders", zeroifnull("holders"))


def find_blacklist_evasions(
    target: DataFrame, source: DataFrame, blacklist: DataFrame, as_of: date
) -> DataFrame:
    """Return clients with a blacklisted passport in the dimension but a clean or null one in the source."""
    blacklisted = blacklist_as_of(blacklist, as_of)
    old_passports = skew_join(target, blacklisted, PASSPORT_KEY).select(
        "client_id",
        col("passport_num").alias("old_passport"),
        col("blacklisted_from").alias("barred_from"),
    )
    new_passports = (
        skew_join(source, blacklisted, PASSPORT_KEY, "left_anti")
        .groupBy("client_id", col("passport_num").alias("new_passport"))
        .agg(F.max("update_dt").alias("changed_at"))
    )
    return skew_join(new_passports, old_passports.distinct(), ["client_id"]).select(
        "client_id", "old_passport", "new_passport", "barred_from", "changed_at"
    )


def find_misformatted_entries(
    blacklist: DataFrame, clients: DataFrame, as_of: date
) -> DataFrame:
    """Return passports blacklisted on ``as_of`` whose ``listed_as`` value is not in canonical format."""
    listed_as = col("listed_as")
    passport = col("passport_num")
    entries = (
        blacklist_as_of(blacklist, as_of)
        .toDF("listed_as", "barred_from")
        .withColumn("passport_num", usual_passport_form(listed_as))
    )
    canonical = entries.filter(listed_as == passport).select(
        passport, lit(True).alias("is_correct")
    )
    misformatted = skew_join(
        entries.filter(listed_as != passport), canonical, PASSPORT_KEY, "left"
    )
    has_canonical_entry = col("is_correct").isNotNull().alias("otherwise_barred")
    result = misformatted.select(
        passport, listed_as, "barred_from", has_canonical_entry
    )
    return _with_holder_counts(result, clients)


def write_bloom_filter(blacklist: DataFrame, as_of: date, folder: str) -> BloomFilter:
    """Write a Bloom filter of the passports blacklisted on ``as_of`` to a new folder, for offices to use."""
    passports, count = materialize_with_count(
        blacklist_as_of(blacklist, as_of).select(PASSPORT_KEY)
    )
    BloomFilter.of(passports, count).write(folder)
    return BloomFilter.read(blacklist.sparkSession, folder)


def prescreen(
    clients: DataFrame, bloom_filter: BloomFilter, blacklist: DataFrame, as_of: date
) -> DataFrame:
    """Return clients whose passport matches the Bloom filter, marked ``confirmed`` if on the full blacklist."""
    candidates = bloom_filter.screen(
        clients.select("client_id", *PASSPORT_KEY).dropna(), PASSPORT_KEY
    ).distinct()
    return skew_join(
        candidates, blacklist_as_of(blacklist, as_of), PASSPORT_KEY, "left"
    ).select(
        "client_id",
        *PASSPORT_KEY,
        col("blacklisted_from").isNotNull().alias("confirmed"),
    )
