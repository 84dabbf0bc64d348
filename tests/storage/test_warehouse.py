"""Test warehouse reads, atomic publishing and snapshot isolation."""

from __future__ import annotations

import re
import shutil

import pytest
from pyspark.sql.functions import col

from cardsentry.schemas import (
    DIM_CARDS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    REP_FRAUD,
    WAREHOUSE_TABLES,
    Table,
)
from cardsentry.storage.warehouse import ConcurrentUpdateError, Warehouse
from tests.support import feb, get_final_plan, make_df, collect_tuples


def entries(spark, *rows):
    return make_df(spark, FACT_BLACKLIST, "passport_num entry_dt", *rows)


def passports(source) -> list[str]:
    return sorted(
        number
        for (number,) in collect_tuples(source.read(FACT_BLACKLIST), "passport_num")
    )


@pytest.fixture
def loaded(spark, warehouse):
    with warehouse.publishing() as update:
        update.append(
            FACT_BLACKLIST, entries(spark, ("a", feb(1)), ("b", feb(2)), ("c", None))
        )
    return warehouse


def test_set_up_declares_all_tables_and_preserves_data(loaded):
    loaded.set_up()
    loaded.set_up()
    snapshot = loaded.snapshot()
    assert (snapshot.version, passports(snapshot)) == (2, ["a", "b", "c"])
    for table in WAREHOUSE_TABLES:
        assert (
            snapshot.columns[table.name]
            == table.columns
            == dict(snapshot.read(table).dtypes)
        )


def test_publish_is_atomic_and_old_snapshots_stay_readable(spark, loaded):
    old_snapshot = loaded.snapshot()
    update = loaded.update()
    update.replace(
        FACT_BLACKLIST, update.read(FACT_BLACKLIST).filter("passport_num = 'a'")
    )
    update.append(DIM_CARDS, make_df(spark, DIM_CARDS, "card_num", ("1",)))
    assert (passports(loaded), loaded.read(DIM_CARDS).count()) == (["a", "b", "c"], 0)
    update.publish()
    assert (passports(loaded), loaded.read(DIM_CARDS).count()) == (["a"], 1)
    assert passports(old_snapshot) == ["a", "b", "c"]


def test_failed_job_publishes_nothing(loaded):
    with pytest.raises(OSError), loaded.publishing() as update:
        update.discard(FACT_BLACKLIST)
        raise OSError("disk full")
    assert passports(loaded) == ["a", "b", "c"]


def test_second_concurrent_update_is_rejected(spark, loaded):
    first_update = loaded.update()
    second_update = Warehouse(spark, loaded.root).update()
    first_update.discard(FACT_BLACKLIST, [feb(1)])
    first_update.publish()
    with pytest.raises(ConcurrentUpdateError):
        second_update.publish()
    assert passports(loaded) == ["b", "c"]


def test_partition_overwrite_preserves_other_partitions_and_history(spark, loaded):
    update = loaded.update()
    update.append_history(
        FACT_BLACKLIST, entries(spark, ("old", feb(1))), col("entry_dt")
    )
    update.replace(FACT_BLACKLIST, entries(spark, ("new", feb(3))), [feb(1), feb(3)])
    assert passports(update) == ["b", "c", "new", "old"]
    assert len(update.read_days(FACT_BLACKLIST, [feb(2)]).inputFiles()) == 1


def test_publish_defers_partitions_after_cutoff_date(spark, loaded):
    update = loaded.update()
    update.append(FACT_BLACKLIST, entries(spark, ("now", feb(1)), ("later", feb(4))))
    update.publish(through=feb(1))
    assert passports(loaded) == ["a", "b", "c", "now"]
    update.publish()
    assert passports(loaded) == ["a", "b", "c", "later", "now"]


def test_folder_is_unused_once_no_retained_version_references_its_partitions(
    spark, loaded
):
    original_dir = loaded.snapshot().parts_of(FACT_BLACKLIST)[0].path.rpartition("/")[0]
    for days, expected_unused in (([feb(1)], []), ([feb(2), None], [original_dir])):
        with loaded.publishing() as update:
            update.replace(FACT_BLACKLIST, entries(spark, ("new", days[0])), days)
        assert loaded.unused_folders(keep_versions=1) == expected_unused
    assert loaded.unused_folders(keep_versions=2) == []


def test_declare_rejects_incompatible_schema(loaded):
    with pytest.raises(ValueError, match="is stored as"):
        loaded.update().declare(Table(FACT_BLACKLIST.name, {"passport_num": "bigint"}))


def test_added_column_is_null_in_existing_rows(loaded):
    evolved_table = FACT_BLACKLIST.with_columns(reason="string")
    loaded.update().declare(evolved_table)
    assert collect_tuples(loaded.read(evolved_table), "reason") == [(None,)] * 3


@pytest.mark.parametrize("table", [REP_FRAUD, FACT_TRANSACTIONS])
def test_date_filter_prunes_partitions(spark, warehouse, table):
    day_column = table.day_column
    for days in ([feb(1), feb(2)], [feb(2), feb(3), None]):
        with warehouse.publishing() as update:
            update.append(table, make_df(spark, table, day_column, *zip(days)))
    warehouse.snapshot().create_views()
    filtered_df = spark.sql(
        f"select * from {table.name} where {day_column} = '2024-02-02'"
    )
    assert collect_tuples(filtered_df, day_column) == [(feb(2),)] * 2
    assert re.search(
        r"PartitionFilters: \[[^]]*part_day#\d+ = 2024-02-02",
        get_final_plan(filtered_df),
    )


def test_copied_warehouse_reads_its_own_files(spark, loaded, tmp_path):
    copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy [2]"))
    )
    assert passports(copy) == ["a", "b", "c"]
    assert all("/copy" in path for path in copy.read(FACT_BLACKLIST).inputFiles())
