"""Read the order tables from a folder of Parquet files, or from CSV files.

Each Parquet table is `<base>/<name>.parquet`, read with its declared schema
so Parquet column pruning and filter pushdown apply and no schema is
inferred. CSV files are read with the same declared schemas (see
`OrderTables.from_csv`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketry.schemas import TABLE_SCHEMAS
from basketry.sources.csv_records import read_csv_records


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one order table from CSV with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return read_csv_records(spark, path, TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class OrderTables:
    """The seven marketplace tables one order fact is built from."""

    order_headers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "OrderTables":
        return cls(**{name: read_table(spark, base_dir, name)
                      for name in cls.__dataclass_fields__})

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: dict[str, str]) -> "OrderTables":
        """Read each table from its own path; all seven must be given."""
        missing = [n for n in cls.__dataclass_fields__ if not paths.get(n)]
        if missing:
            raise ValueError(f"missing input paths: {', '.join(missing)}")
        return cls(**{n: spark.read.schema(TABLE_SCHEMAS[n]).parquet(paths[n])
                      for n in cls.__dataclass_fields__})

    @classmethod
    def from_csv(cls, spark: SparkSession, paths: dict[str, str]) -> "OrderTables":
        """Read the seven tables from CSV files (a file, folder or glob each).

        Each file has one header line, which is skipped; columns are bound
        by position to the declared schema and converted to its types, and
        a value that does not convert fails the read. Quoted fields may hold
        commas, doubled quotes and line breaks (review comments do). Many tasks
        share the reading of a large file.
        """
        missing = [n for n in cls.__dataclass_fields__ if not paths.get(n)]
        if missing:
            raise ValueError(f"missing input paths: {', '.join(missing)}")
        return cls(**{n: read_csv_table(spark, paths[n], n)
                      for n in cls.__dataclass_fields__})

    def distinct(self) -> "OrderTables":
        """The same tables with exactly repeated rows removed."""
        return OrderTables(**{n: getattr(self, n).dropDuplicates()
                              for n in self.__dataclass_fields__})
