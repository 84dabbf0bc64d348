"""Incremental correction of stored reports, re-evaluating only the data that changed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from cardsentry.functions.text import card_key
from cardsentry.operators import rules
from cardsentry.operators.frames import collect_distinct_dates, union_all
from cardsentry.operators.holders import (
    HolderTables,
    earliest_blacklist_entries,
    join_holder_chains,
)
from cardsentry.operators.joins import skew_join
from cardsentry.operators.lookup import Lookup
from cardsentry.schemas import FACT_BLACKLIST, FACT_TRANSACTIONS, REP_FRAUD
from cardsentry.storage.scratch import materialize
from cardsentry.storage.warehouse import Snapshot, Update


def correct_reports(
    baseline: Snapshot,
    update: Update,
    nights: Sequence[date],
    changes: DataFrame | None,
) -> None:
    """Incrementally correct the reports for the given nights.

    The reports must be correct as of ``baseline``, and the dimensions must be unchanged.
    ``changes`` holds the fact rows inserted or deleted since then, with a ``change`` of 1 or -1.
    The rest of the fact table is read only if a holder's blacklist date has changed. Only reports
    with removed alerts are rewritten; the others are appended to.
    """
    blacklist_changed = baseline.parts_of(FACT_BLACKLIST) != update.parts_of(
        FACT_BLACKLIST
    )
    if not nights or (changes is None and not blacklist_changed):
        return
    previous_blacklist = earliest_blacklist_entries(baseline.read(FACT_BLACKLIST)).toDF(
        "passport", "was_blacklisted_from"
    )
    chains = join_holder_chains(HolderTables.read_with(update.read))
    chains = materialize(skew_join(chains, previous_blacklist, ["passport"], "left"))
    affected_transactions = [] if changes is None else [changes]
    changed_chains = chains.filter(
        ~col("blacklisted_from").eqNullSafe(col("was_blacklisted_from"))
    )
    if blacklist_changed and not changed_chains.isEmpty():
        transactions = baseline.read(FACT_TRANSACTIONS).select(
            card_key(), "trans_date", "load_dt"
        )
        card_lookup = Lookup(changed_chains.select("card_num").distinct(), ["card_num"])
        affected_transactions.append(
            card_lookup.join(transactions, "left_semi").withColumn("change", lit(0))
        )
    if not affected_transactions:
        return

    deltas = materialize(
        rules.compute_report_deltas(union_all(affected_transactions), chains, nights)
    )
    exploded_deltas = deltas.withColumn(
        "copy", explode(sequence(lit(1), F.abs("change")))
    )
    inserts, deletes = (
        exploded_deltas.filter(F.sign("change") == sign) for sign in (1, -1)
    )
    if rewrite_dates := collect_distinct_dates(deletes, "report_dt"):
        remaining_alerts = update.read_days(REP_FRAUD, rewrite_dates).exceptAll(
            deletes.select(*REP_FRAUD.columns)
        )
        update.replace(REP_FRAUD, remaining_alerts, rewrite_dates)
    update.append(REP_FRAUD, inserts)
