"""Quarantine replay: repair and load transactions that were rejected only for formatting errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from cardsentry.functions.parsing import normalise_amount, normalise_time
from cardsentry.functions.times import date_literal
from cardsentry.operators import facts, validation
from cardsentry.operators.frames import union_all
from cardsentry.operators.lookup import Lookup
from cardsentry.schemas import (
    AMOUNT,
    DROP_TRANSACTIONS,
    FACT_TRANSACTIONS,
    TEXT,
    TIMESTAMP,
    Table,
)
from cardsentry.storage.scratch import materialize, scratch_scope
from cardsentry.storage.warehouse import Warehouse, read_parts

REPLAYED_REJECTS = Table(
    "replayed_rejects",
    {
        **DROP_TRANSACTIONS.rejects.columns,
        "replay": "int",
        "outcome": TEXT,
        "mended_date": TIMESTAMP,
        "mended_amt": AMOUNT,
    },
)

# Progress marker: the sequence number of the latest replay.
LATEST_REPLAY = "latest_replay"


def replay_rejected(warehouse: Warehouse) -> DataFrame:
    """Repair quarantined transactions, and append new ones with their file date as the load date.

    Each raw row is recorded with the first matching ``outcome``: "malformed" (still invalid),
    "no_id", "known" (already in the fact table), "blocked" (the fact table has a null id), "resent"
    (same id as an earlier night's repaired row) or "loaded". Returns this replay's audit records.
    Later replays classify the loaded rows as "known". Existing reports are not updated.
    """
    with scratch_scope(warehouse.spark), warehouse.publishing() as update:
        replay_id = update.marks[LATEST_REPLAY] = update.marks.get(LATEST_REPLAY, 0) + 1
        classified = _classify_rejects(
            update.read(DROP_TRANSACTIONS.rejects), update.read(FACT_TRANSACTIONS)
        )
        parts = update.append(
            REPLAYED_REJECTS, classified.withColumn("replay", lit(replay_id))
        )
        records = read_parts(update.spark, REPLAYED_REJECTS, parts)
        recovered = validation.cast_transactions(
            _repair_rows(records.filter("outcome = 'loaded'"))
        )
        update.append(
            FACT_TRANSACTIONS, recovered.withColumnRenamed("file_dt", "load_dt")
        )
    return records


def _repair_rows(df: DataFrame) -> DataFrame:
    timestamp = normalise_time(col("trans_date"))
    amount = normalise_amount(col("amt"))
    return df.withColumns({"trans_date": timestamp, "amt": amount})


def _classify_rejects(rejects: DataFrame, fact: DataFrame) -> DataFrame:
    repaired = _repair_rows(rejects.withColumn("raw", struct("*")))
    malformed = repaired.filter(validation.is_malformed(DROP_TRANSACTIONS))
    valid = validation.well_formed(repaired, DROP_TRANSACTIONS)
    valid = materialize(validation.cast_transactions(valid))
    resent_ids = facts.find_resent_ids(
        valid, facts.with_sentinel_file_date(facts.prefilter_by_ids(fact, valid))
    )
    outcome = (
        when(col("trans_id").isNull(), "no_id")
        .when(col("first_dt") == date_literal(facts.SENTINEL_FILE_DATE), "known")
        .when(lit(facts.has_null_id(fact)), "blocked")
        .when(col("first_dt") < col("file_dt"), "resent")
        .otherwise("loaded")
    )
    repaired_cols = col("trans_date").alias("mended_date"), col("amt").alias(
        "mended_amt"
    )
    joined = Lookup(resent_ids, ["trans_id"]).join(valid, "left")
    return union_all(
        [
            joined.select("raw.*", outcome.alias("outcome"), *repaired_cols),
            malformed.select("raw.*", lit("malformed").alias("outcome")),
        ]
    )
