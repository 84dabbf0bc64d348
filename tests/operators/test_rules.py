"""Test boundary conditions of the two fraud rules. Names and passports are fictitious."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, current_date

from cardsentry.operators import rules
from cardsentry.operators.holders import HolderTables, join_holder_chains
from cardsentry.operators.rules import INVALID_PASSPORT, EXPIRED_CONTRACT
from cardsentry.schemas import (
    DIM_ACCOUNTS,
    DIM_CARDS,
    DIM_CLIENTS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
)
from tests.support import feb, make_df, collect_tuples

REPORT_DT = feb(25)
NOON = feb(10, "12:00:00")


@pytest.fixture
def report(spark):
    """Return a factory that builds the fraud report for one card with a configurable holder."""

    def build_report(
        transaction_times=(NOON,),
        valid_to=None,
        passport_valid_to=None,
        listed=(),
        cards=("card   ",),
        client="client",
        patronymic="Оскович",
        dates=(REPORT_DT,),
    ):
        client_row = (
            "client",
            "Тумвелов",
            "Пэлий",
            patronymic,
            "passport",
            passport_valid_to,
        )
        columns = (
            "client_id last_name first_name patronymic passport_num passport_valid_to"
        )
        blacklist_rows = [("passport", day) for day in listed]
        tables = HolderTables(
            make_df(
                spark,
                DIM_CARDS,
                "card_num account_num",
                *((card, "1") for card in cards),
            ),
            make_df(
                spark,
                DIM_ACCOUNTS,
                "account_num valid_to client",
                ("1", valid_to, client),
            ),
            make_df(spark, DIM_CLIENTS, columns, client_row),
            make_df(
                spark,
                FACT_BLACKLIST,
                "passport_num entry_dt",
                (None, feb(1)),
                *blacklist_rows,
            ),
        )
        rows = (("card ", ts, "REJECT") for ts in transaction_times)
        fact_df = make_df(
            spark, FACT_TRANSACTIONS, "card_num trans_date oper_result", *rows
        )
        day = col("trans_date").cast("date")
        return rules.build_reports(
            fact_df, join_holder_chains(tables), dates, known_from=day
        ).toArrow()

    return build_report


def test_contract_expires_at_start_of_valid_to_date(report):
    alerts = report([feb(10, "00:00:00"), feb(10, "00:00:01"), None], valid_to=feb(10))
    full_name = "Тумвелов Пэлий Оскович"
    assert collect_tuples(alerts) == [
        (feb(10, "00:00:01"), "passport", full_name, None, "2", REPORT_DT)
    ]


def test_passport_is_valid_on_expiry_date_and_before_blacklisting(report):
    assert not report(passport_valid_to=REPORT_DT, listed=[feb(26), None])


@pytest.mark.parametrize(
    "holder", [{"passport_valid_to": feb(24)}, {"listed": [REPORT_DT]}]
)
def test_invalid_passport_flags_entire_transaction_history(report, holder):
    alerts = report([NOON, None], **holder)
    assert set(collect_tuples(alerts, "event_dt", "event_type")) == {
        (NOON, "1"),
        (None, "1"),
    }


def test_each_rule_alerts_once_when_multiple_conditions_match(report):
    alerts = report(
        valid_to=feb(1), passport_valid_to=feb(1), listed=[feb(1), feb(1), feb(2)]
    )
    assert sorted(collect_tuples(alerts, "event_type")) == [
        (INVALID_PASSPORT,),
        (EXPIRED_CONTRACT,),
    ]


def test_only_contract_rule_alerts_without_matching_client(report):
    alerts = report(valid_to=feb(1), passport_valid_to=feb(1), client="nobody")
    assert collect_tuples(alerts) == [
        (NOON, None, None, None, EXPIRED_CONTRACT, REPORT_DT)
    ]


def test_full_name_is_null_when_a_name_part_is_null(report):
    alerts = report(valid_to=feb(1), patronymic=None)
    assert collect_tuples(alerts, "passport", "fio") == [("passport", None)]


def test_duplicates_multiply_alerts_but_case_and_leading_space_variants_do_not_match(
    report,
):
    alerts = report(
        [NOON] * 3, valid_to=feb(1), cards=["card", "card ", " card", "CARD", None]
    )
    assert len(alerts) == 6


def test_alert_appears_in_every_report_from_its_effective_date(report):
    alerts = report(
        valid_to=feb(1), listed=[feb(11)], dates=[feb(12), feb(9), feb(10), feb(11)]
    )
    assert sorted(collect_tuples(alerts, "event_type", "report_dt")) == [
        *((INVALID_PASSPORT, feb(day)) for day in (11, 12)),
        *((EXPIRED_CONTRACT, feb(day)) for day in (10, 11, 12)),
    ]


def test_unknown_rule_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown fraud rule"):
        rules.matches_rule("3", current_date())
