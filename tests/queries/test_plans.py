"""Test fact table scan counts, column pruning and query plans with broadcast joins disabled."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from cardsentry import queries
from cardsentry.operators import rules
from cardsentry.operators.holders import join_holder_chains
from cardsentry.queries.dataset import Dataset
from tests.event_log import recording
from tests.support import feb


@pytest.fixture
def own_tables(folder_of, tmp_path):
    """Return a function that symlinks a dataset to a path no concurrent query reads."""

    def link_dataset(name: str) -> str:
        (tmp_path / name).symlink_to(folder_of(name))
        return str(tmp_path / name)

    return link_dataset


def get_fact_scan_columns(df, capsys) -> list[set[str]]:
    """Return the columns read by each fact_transactions scan in the DataFrame's physical plan."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Cartesian|Broadcast|EvalPython", plan)
    read_schemas = re.findall(
        r"fact_transactions\.parquet\]\n(?:.+\n)*?ReadSchema: (.*)", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


@pytest.mark.parametrize("threshold", ["10m", "2k", "-1"])
@pytest.mark.parametrize(
    "name, scans", [("fraud_report", 1), ("nightly_run", 2), ("fraud_city_hop", 1)]
)
def test_jobs_avoid_redundant_fact_scans(
    spark, own_tables, tmp_path, name, scans, threshold
):
    session = spark.newSession()
    input_dir = own_tables("sf0.01")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    with recording(spark, tmp_path / "log") as event_log:
        queries.catalog()[name](session, input_dir).write.format("noop").mode(
            "append"
        ).save()
    fact_path = f"{input_dir}/fact_transactions.parquet"
    # The 0.4 tolerance allows for partial scans that read only the first batch of rows.
    assert (
        1
        <= event_log.rows_scanned(fact_path) / pq.read_metadata(fact_path).num_rows
        < scans + 0.4
    )


def test_week_of_reports_scans_two_fact_columns_once(
    shuffling_spark, folder_of, capsys
):
    dataset = Dataset(shuffling_spark, folder_of("awkward"))
    report_dates = list(map(feb, range(19, 26)))
    reports_df = rules.build_reports(
        dataset.fact(), join_holder_chains(dataset.holders()), report_dates
    )
    assert get_fact_scan_columns(reports_df, capsys) == [{"card_num", "trans_date"}]


@pytest.mark.parametrize(
    "name, needed",
    [
        ("alert_summary", "card_num trans_date amt"),
        ("top_alert_terminals", "card_num trans_date terminal"),
        ("fraud_first_alerts", "card_num trans_date trans_id"),
        ("fraud_city_hop", "card_num trans_date trans_id terminal"),
        ("card_velocity", "card_num trans_date amt"),
        ("load_reconciliation", "trans_id"),
        ("approx_heavy_hitters", "card_num terminal"),
        ("expiry_watchlist", "card_num trans_date"),
        ("fraud_amount_probing", "card_num trans_date trans_id amt oper_result"),
    ],
)
def test_unused_fact_columns_are_pruned(
    shuffling_spark, own_tables, tmp_path, capsys, name, needed
):
    input_dir = own_tables("awkward")
    with recording(shuffling_spark, tmp_path / "log") as event_log:
        result_df = queries.catalog()[name](shuffling_spark, input_dir)
    eager_scans = event_log.scans(f"{input_dir}/fact_transactions.parquet")
    columns = [
        re.findall(r"(\w+):", scan["metadata"]["ReadSchema"]) for scan in eager_scans
    ]
    assert set().union(*columns, *get_fact_scan_columns(result_df, capsys)) == set(
        needed.split()
    )
