"""A collection of tables under one root folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import WAREHOUSE_TABLES, TableSpec
from playmart.storage.files import Folder
from playmart.storage.scratch import scratch_folder
from playmart.storage.table import KeyedTable, Table


class Warehouse:
    """The tables under one root location. `warehouse[spec]` opens a table, whether or not it exists yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._open: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage for the lifetime of the Spark application."""
        return cls(spark, scratch_folder(spark))

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._open:
            table_cls = KeyedTable if spec.upsert_key else Table
            self._open[spec.name] = table_cls(
                self.spark, f"{self.location}/{spec.name}", spec
            )
        return self._open[spec.name]

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self[spec].replace(df)
        return self[spec].read()

    def read(
        self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
    ) -> dict[str, DataFrame]:
        """Read the current version of each table, keyed by table name."""
        return {spec.name: self[spec].read() for spec in specs}

    def create_views(self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES) -> None:
        """Register the current version of each table as a temporary view of the same name."""
        for name, df in self.read(specs).items():
            df.createOrReplaceTempView(name)

    def unused_folders(self, specs: Iterable[TableSpec] | None = None) -> list[str]:
        """List the folders that are safe to delete while no job is using the warehouse.

        Covers all tables by default, including dropped ones. Folders that a downstream table still needs for its
        next incremental load are excluded.
        """
        table_names = [
            path.removesuffix("/commits")
            for path in Folder(self.spark, self.location).glob("*/commits")
        ]
        tables = {
            name: Table(self.spark, f"{self.location}/{name}", TableSpec(name, ()))
            for name in table_names
        }
        checkpoints = [table.head().progress for table in tables.values()]
        selected = (
            table_names
            if specs is None
            else [spec.name for spec in specs if spec.name in tables]
        )
        unused = (
            tables[name].unused_folders(
                progress.get(name, 0) for progress in checkpoints
            )
            for name in selected
        )
        return [folder for folders in unused for folder in folders]

    def free(self, specs: Iterable[TableSpec] | None = None) -> None:
        """Vacuum the unused folders written by this application. Folders from earlier runs are not deleted."""
        root = Folder(self.spark, self.location)
        for folder in self.unused_folders(specs):
            root.remove_own(folder.removeprefix(root.locate("")))
