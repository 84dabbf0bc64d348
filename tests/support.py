"""Helpers for building small test tables and comparing results as multisets of rows."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from cardsentry import schemas
from cardsentry.schemas import Table

INPUT_TABLES = (*schemas.FEEDS, *schemas.HISTORY_TABLES, schemas.INBOX_FILES)
ARROW_TYPES = {
    schemas.TEXT: pa.string(),
    schemas.DATE: pa.date32(),
    schemas.TIMESTAMP: pa.timestamp("us"),
    schemas.COUNT: pa.int64(),
    schemas.AMOUNT: pa.decimal128(8, 3),
    "binary": pa.binary(),
}


def feb(day: int, clock: str | None = None) -> date | datetime:
    """Return a date in February 2024, or a datetime if ``clock`` specifies a time of day."""
    return (
        datetime.fromisoformat(f"2024-02-{day:02} {clock}")
        if clock
        else date(2024, 2, day)
    )


def to_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the given table's schema; missing fields are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the whitespace-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(
    spark: SparkSession, table: Table, columns: str = "", *rows: tuple
) -> DataFrame:
    """Create a DataFrame with the table's schema, populating ``columns`` from ``rows``."""
    return spark.createDataFrame(
        to_arrow(table, rows_to_dicts(columns, *rows)), table.ddl
    )


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    dtype=schemas.TEXT,
) -> dict:
    """Apply a column function to each value and return a mapping from input to result."""
    df = make_df(
        spark,
        Table("values", {"value": dtype}),
        "value",
        *((value,) for value in values),
    )
    return dict(
        collect_tuples(df.select("value", column_fn(df["value"]).alias("result")))
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Iterable[Mapping]]
) -> str:
    """Write all input tables as Parquet; tables absent from ``rows_by_table`` are empty."""
    output_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = to_arrow(table, rows_by_table.get(table.name, []))
        columns = [name for name in table.columns if name != "load_dt"]
        pq.write_table(
            arrow_table.select(columns), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def write_files(output_dir: Path, contents: Mapping[str, bytes]) -> str:
    """Write files by relative path, with increasing mtimes to simulate their arrival order."""
    output_dir.mkdir(exist_ok=True)
    for index, (path, content) in enumerate(contents.items()):
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)
        os.utime(output_dir / path, (1e9 + index, 1e9 + index))
    return str(output_dir)


def read_files(root_dir: Path) -> dict[str, bytes]:
    files = (path for path in root_dir.rglob("*") if path.is_file())
    return {str(path.relative_to(root_dir)): path.read_bytes() for path in files}


def create_embedded_database(**tables: DataFrame) -> str:
    """Load the tables into a new in-memory Derby database and return its JDBC URL."""
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    for name, df in tables.items():
        # Spark quotes column names, so uppercase them to match unquoted identifiers.
        df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(url, name)
    return url


def read_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{input_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def to_multiset(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> Counter:
    """Count row occurrences, rounding floats to nine places as their sums are order-dependent."""
    rows = (
        collect_tuples(result, *columns)
        if isinstance(result, (DataFrame, pa.Table))
        else result
    )
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_costs[j] + (source_char != target_char)
            costs.append(
                min(substitution_cost, previous_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]
