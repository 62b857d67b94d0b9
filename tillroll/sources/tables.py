"""Loading the seven point-of-sale tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import TABLE_SCHEMAS


# The input tables in the order of SalesTables' fields.
TABLE_ORDER = ("sales_header", "sales_detail", "fiscal_calendar", "stores", "item_detail", "subdepartment", "department")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema.

    Declaring the schema skips inference and fails loudly if a column
    changes type; Catalyst still prunes the columns a query does not use.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SalesTables:
    """The sales facts and the dimensions they point to."""

    header: DataFrame
    detail: DataFrame
    calendar: DataFrame
    stores: DataFrame
    items: DataFrame
    subdepartments: DataFrame
    departments: DataFrame

    def with_facts(self, header: DataFrame, detail: DataFrame) -> "SalesTables":
        """The same dimensions over other header and detail rows (a load slice, a stream batch)."""
        return SalesTables(header, detail, self.calendar, self.stores, self.items,
                           self.subdepartments, self.departments)


def read_sales_tables(spark: SparkSession, root: str) -> SalesTables:
    """Load all seven tables from a folder of parquet files."""
    return SalesTables(
        header=read_table(spark, root, "sales_header"),
        detail=read_table(spark, root, "sales_detail"),
        calendar=read_table(spark, root, "fiscal_calendar"),
        stores=read_table(spark, root, "stores"),
        items=read_table(spark, root, "item_detail"),
        subdepartments=read_table(spark, root, "subdepartment"),
        departments=read_table(spark, root, "department"),
    )


def read_named_tables(spark: SparkSession, names: Mapping[str, str]) -> SalesTables:
    """Load all seven tables from the session's catalog.

    ``names`` gives the catalog name of each input table (``sales_header``, ``stores``, ...).
    A table partitioned by ``date_id`` is read only for the dates that a job needs.
    """
    def load(name: str) -> DataFrame:
        return spark.table(names[name]).select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name]])

    return SalesTables(*map(load, TABLE_ORDER))


def register_tables(spark: SparkSession, root: str, database: str) -> dict[str, str]:
    """Give the Parquet tables of a folder catalog names in ``database``; returns the name of each.

    The data stay where they are. Names that exist already are left as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {name: f"{database}.{name}" for name in TABLE_ORDER}
    for name, full_name in names.items():
        if not spark.catalog.tableExists(full_name):
            spark.catalog.createTable(full_name, path=f"{root.rstrip('/')}/{name}.parquet", source="parquet", schema=TABLE_SCHEMAS[name])
    return names
