"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, folder or glob; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value STRING``) of a text file, folder or glob."""
    return spark.read.text(path)


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
