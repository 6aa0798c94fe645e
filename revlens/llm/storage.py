"""Intermediate tables in the shared folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.workspace import new_run_folder


class RunTables:
    """Writes the intermediate tables of one run under a fresh folder of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_folder(spark, name)
        self.count = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` once and return them as read from there."""
        self.count += 1
        path = f"{self.folder}/{self.count:03d}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
