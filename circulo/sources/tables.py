"""Reading library tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from circulo.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one library table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table written by one of the jobs, with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Library:
    """The five stored tables of one library state."""

    members: DataFrame
    catalogue: DataFrame
    loans: DataFrame
    overdue_fines: DataFrame
    repayments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Library":
        return cls(*(read_table(spark, data_dir, n) for n in
                     ("members", "catalogue", "loans", "overdue_fines", "repayments")))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "members": self.members,
            "catalogue": self.catalogue,
            "loans": self.loans,
            "overdue_fines": self.overdue_fines,
            "repayments": self.repayments,
        }
