"""Typed reads of the input tables, Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costbridge import schemas

# How jobs write the tables they keep: feed rows take less room so than by default.
COMPACT = {"compression": "zstd"}

# Declared schema of each input table, by table name.
TABLE_SCHEMAS = {
    "shipments": schemas.SHIPMENTS,
    "actual_costs": schemas.COSTS,
    "weekly_plan": schemas.PLAN,
    "late_costs": schemas.COSTS,
    "lane_distances": schemas.LANE_DISTANCES,
    "billed_amounts": schemas.BILLED_AMOUNTS,
    "exchange_rates": schemas.EXCHANGE_RATES,
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, schema: StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read ``path`` under the declared ``schema``; never infer types.

    CSV files carry one header line that is skipped; a value that does not
    parse under the schema fails the read (``FAILFAST``) rather than loading
    as null. Parquet is read with the same schema, so a column with another
    type fails too, and the scan keeps column pruning and filter pushdown.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.option("header", True).option("mode", "FAILFAST")
                .option("enforceSchema", False).csv(path))
    return reader.format(fmt).load(path)


def read_input(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name, fmt), TABLE_SCHEMAS[name], fmt)
