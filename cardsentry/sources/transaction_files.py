"""Parse transaction drops: UTF-8 text with one header line and seven semicolon-delimited fields.

Lines are split with column expressions because Spark's CSV reader skips whitespace-only lines,
cannot distinguish too few fields from too many, and fails the job on a line with very many fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    url_decode,
    when,
    xxhash64,
)

from cardsentry.functions.file_names import file_date, is_drop_file
from cardsentry.schemas import DROP_TRANSACTIONS, TRANSACTION_COLUMNS
from cardsentry.session import task_count

TOO_MANY_FIELDS = "too many fields"

# A double-quoted field may contain semicolons and escaped ("") quotes. Other quotes are literal.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"({QUOTED_FIELD_PATTERN}|[^;]*);"


def split_content_lines(files_df: DataFrame) -> DataFrame:
    """Explode each transaction file's ``content`` into one row per data line.

    File sizes are skewed, so the lines are repartitioned across all tasks before parsing.
    """
    text = make_valid_utf8(col("content").cast("string"))
    return (
        files_df.filter(is_drop_file(col("path"), DROP_TRANSACTIONS))
        .withColumn("file_dt", file_date(col("path")))
        .select(
            "path", "file_dt", posexplode(split(text, "\n")).alias("position", "line")
        )
        .filter(col("position") > 0)
        .repartition(task_count(files_df.sparkSession), "path", "position")
        .drop("position")
    )


def read_file_lines(reader: DataFrameReader, input_paths: list[str]) -> DataFrame:
    """Read data lines from a file system, where a large file is split across many tasks.

    The header is the first line of a file's first split. Each task detects it during the scan by
    passing one hash per line to a UDF, so the lines are never shuffled and never leave the JVM.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = pa.nulls(1, pa.int64())
        for values in batches:
            with_previous = pa.concat_arrays([previous, values])
            yield pc.not_equal(values, with_previous[:-1]).fill_null(True)
            previous = with_previous[-1:]

    url = col("_metadata.file_path")
    split_start = col("_metadata.file_block_start")
    is_first_in_split = differs_from_previous.asNondeterministic()(
        xxhash64(url, split_start)
    )
    path = url_decode(replace(col("url"), lit("+"), lit("%2B")))
    return (
        reader.text(input_paths, lineSep="\n")
        .select(
            url.alias("url"),
            (is_first_in_split & (split_start == 0)).alias("is_header"),
            make_valid_utf8("value").alias("line"),
        )
        .filter(~col("is_header"))
        .select(path.alias("path"), file_date(col("url")).alias("file_dt"), "line")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into seven raw string columns, setting ``problem`` if it has extra fields.

    The raw ``line`` is retained only for those malformed rows. Empty lines are skipped; empty and
    missing fields become null.
    """
    line, fields = col("line"), col("fields")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    columns = {
        name: nullif(get(fields, position), lit(""))
        for position, name in enumerate(TRANSACTION_COLUMNS)
    }
    tokens = when(line.contains('"'), _split_and_unquote(line)).otherwise(
        split(line, ";")
    )
    return (
        lines_df.withColumn("line", line_without_cr)
        .filter(line != "")
        .withColumn("fields", tokens)
        .withColumns(
            {**columns, "problem": when(size(fields) > len(columns), TOO_MANY_FIELDS)}
        )
        .withColumn("line", when(col("problem").isNotNull(), line))
        .drop("fields")
    )


def _split_and_unquote(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(line, lit(";")), lit(FIELD_PATTERN)), unquote
    )
