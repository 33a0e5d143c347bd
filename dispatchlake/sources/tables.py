"""Keyed tables (calls, frequencies, rejects): read and replace by format and path, or in a table store."""

from __future__ import annotations

import os

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class StoredTable:
    """A table that settings name instead of a path.

    With ``name`` it is a table of the session's catalog, of format ``fmt``. Without, ``fmt``
    is a table connector (a database connector, JDBC) that finds its table in ``options``.
    """

    fmt: str
    name: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options)
        return reader.table(self.name) if self.name else reader.load()

    def replace(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").format(self.fmt).options(**self.options)
        writer.saveAsTable(self.name) if self.name else writer.save()


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table: str | StoredTable, fmt: str = "parquet") -> DataFrame:
    """The table at a path in format ``fmt``, or the one that a table store keeps."""
    return table.read(spark) if isinstance(table, StoredTable) else spark.read.format(fmt).load(table)


def overwrite_table(df: DataFrame, table: str | StoredTable, fmt: str = "parquet") -> None:
    """Replace the whole table with ``df`` (earlier rows never survive)."""
    if isinstance(table, StoredTable):
        table.replace(df)
    else:
        df.write.mode("overwrite").format(fmt).save(table)
