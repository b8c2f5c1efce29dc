"""Read warehouse tables stored as Parquet (one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class Warehouse:
    """Named access to the tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
