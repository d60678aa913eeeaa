"""Reading the panel tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelframe import schemas
from panelframe.session import new_work_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one panel table with its declared schema.

    Declaring the schema avoids a footer pass for schema inference and keeps
    column types fixed whatever the files say; filters and column selections
    placed on the result reach the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def check_declared_types(spark: SparkSession, path: str, schema) -> None:
    """Fail when a stored column is missing or has another type than declared."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise ValueError(f"{path}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise TypeError(
                f"{path}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder under the work root and read from there, for results used several times."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Panel:
    """The raw panel tables as DataFrames; nothing is read until an action."""

    continents: DataFrame
    countries: DataFrame
    continent_map: DataFrame
    per_capita: DataFrame
    claimed_leaders: DataFrame


def load_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Lazily scan the five panel tables under ``data_dir``."""
    return Panel(**{name: read_table(spark, data_dir, name) for name in schemas.TABLES})
