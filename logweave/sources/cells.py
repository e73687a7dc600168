"""A kept table of profile cells ``(row_key, family, qualifier, value)``, one folder per qualifier.

Each day's profiles have their own qualifier, so writing a day reads and rewrites that day alone, however
many other days the table keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.profiles import merge_cells
from logweave.sources.sinks import latest_version, numbered_folders, publish_snapshot

CELL_SCHEMA = "row_key string, family string, qualifier string, value string"


def write_cells(folder: str, day: str, cells: DataFrame) -> None:
    """Put the cells of one day (a number such as 20261101) into the table; cells of other users stay."""
    publish_snapshot(cells.sparkSession, f"{folder}/day={day}", cells, merge_cells)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All cells of the table."""
    days = [latest_version(spark, f"{folder}/day={day}") for day in numbered_folders(spark, folder, "day")]
    paths = [path for path in days if path]
    return spark.read.schema(CELL_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CELL_SCHEMA)
