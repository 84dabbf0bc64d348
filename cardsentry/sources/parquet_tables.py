"""Readers for a folder that stores each table as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import Table
from cardsentry.storage import paths
from cardsentry.storage.warehouse import Origin, Part, read_parts


@dataclass(frozen=True)
class ParquetTables:
    """A Parquet source for bank table exports, landed drops or legacy warehouse tables."""

    spark: SparkSession
    folder: str

    def parts_of(self, table: Table) -> list[Part]:
        """Return the table's location as parts that a warehouse can attach without copying."""
        path = paths.qualify_path(self.spark, f"{self.folder}/{table.name}.parquet")
        return [Part(path, origin=Origin.ATTACHED)]

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, avoiding a schema inference job."""
        return read_parts(self.spark, table, self.parts_of(table))


def is_streamable_path(folder: str) -> bool:
    """Return False if the path has glob characters, which make Spark's stream read files twice."""
    return paths.escape_glob(folder) == folder


def watch(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame of the table's rows from Parquet files arriving in a folder."""
    if not is_streamable_path(folder):
        raise ValueError(f"cannot watch {folder}: its path has glob characters")
    reader = spark.readStream.schema(table.ddl).options(
        **stream_options(files_per_batch)
    )
    return reader.parquet(folder)


def stream_options(files_per_batch: int) -> dict[str, str]:
    """Return the options for a file stream source.

    Overrides ``maxFileAge``, since by default Spark ignores files a week older than the newest.
    """
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
