"""Per-symbol CSV export of the keyed table, and catalog jobs: listing, reading and creating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.schemas import API_NAMES, API_SCHEMA
from tickwright.sinks.csv_export import export_by_key, read_export
from tickwright.sinks.tables import TableSpace
from tickwright.sources.tables import read_table
from tickwright.storage import job_folder

KEYED_TABLE = "stored_prices"


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the keyed price table as one CSV per symbol in date order, and read the files back."""
    stored = read_table(spark, folder, "stored_prices")
    path = f"{job_folder(spark, 'csv_export')}/export"
    export_by_key(stored, stored.select("stock_id"), "stock_id", ["date"], API_NAMES, path)
    return read_export(spark, path, API_SCHEMA, "file_stock_id")


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store the keyed price table under a name, find it in the table listing, and read it back."""
    space = TableSpace(spark, f"{job_folder(spark, 'table_scan')}/tables")
    space.replace(KEYED_TABLE, read_table(spark, folder, "stored_prices"), API_SCHEMA)
    if KEYED_TABLE not in space.tables():
        raise RuntimeError(f"{KEYED_TABLE} is not listed in {space.name}")
    return space.read(KEYED_TABLE)


def create_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Create-if-absent leaves an existing table's rows alone and creates a missing one empty."""
    space = TableSpace(spark, f"{job_folder(spark, 'create_if_absent')}/tables")
    space.replace(KEYED_TABLE, read_table(spark, folder, "stored_prices"), API_SCHEMA)
    space.create_if_absent(KEYED_TABLE, API_SCHEMA)
    space.create_if_absent(KEYED_TABLE, API_SCHEMA)
    space.create_if_absent("new_prices", API_SCHEMA)
    created = space.read("new_prices")
    if created.columns != API_NAMES or created.limit(1).count():
        raise RuntimeError("new table does not have the declared columns and zero rows")
    return space.read(KEYED_TABLE)
