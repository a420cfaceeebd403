"""Recreate the warehouse tables and describe their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.operators.frames import create_small_dataframe
from playmart.schema import WAREHOUSE_TABLES
from playmart.star.reports import table_counts
from playmart.storage.warehouse import Warehouse


def rebuild(warehouse: Warehouse) -> None:
    """Drop the seven warehouse tables if they exist and recreate them empty. Other tables are unaffected."""
    for spec in WAREHOUSE_TABLES:
        warehouse[spec].drop()
    for spec in WAREHOUSE_TABLES:
        warehouse[spec].create()


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored column of the seven warehouse tables, with its table's row count."""
    columns_df = create_small_dataframe(
        warehouse.spark,
        (
            (spec.name, ordinal, field.name, field.type, field.required)
            for spec in WAREHOUSE_TABLES
            for ordinal, field in enumerate(warehouse[spec].stored_fields(), start=1)
        ),
        "table_name string, ordinal int, column_name string, column_type string, required boolean",
    )
    return columns_df.join(table_counts(warehouse.read()).drop("rank"), "table_name")
