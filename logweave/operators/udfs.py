"""User functions callable from SQL.

Scalar functions are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``): Spark inlines
them, so they stay inside generated code.  Aggregates are grouped-aggregate pandas UDFs; such a
UDF sees every input row of a group in one Python worker, so the helpers here feed them partial
states or distinct values computed by built-in aggregates first, which keeps a hot group from
arriving whole at one task.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a temporary SQL scalar function, e.g. ``params='x STRING'``, ``body='upper(x)'``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_name_prefix(spark: SparkSession, name: str = "name_tag", prefix: str = "name:") -> str:
    """``name_tag(x)`` = ``prefix`` + x; a NULL input is written as ``null`` (JVM concatenation)."""
    literal = prefix.replace("'", "''")
    register_sql_function(spark, name, "x STRING", "STRING", f"concat('{literal}', coalesce(x, 'null'))")
    return name


def _mean_from_parts(sums: pd.Series, counts: pd.Series) -> float:
    total = sum((Decimal(str(v)) for v in sums.dropna()), Decimal(0))
    n = int(counts.fillna(0).sum())
    return None if n == 0 else float(total / n)


def _concat_distinct(values: pd.Series) -> str:
    return ",".join(sorted(set(values.dropna())))


def register_aggregates(spark: SparkSession, mean_name: str = "mean_from_parts",
                        concat_name: str = "concat_distinct") -> tuple[str, str]:
    """Register the two aggregates: a mean merged from ``(sum, count)`` parts, and a sorted
    comma-joined list of distinct values."""
    spark.udf.register(mean_name, F.pandas_udf(_mean_from_parts, "double"))
    spark.udf.register(concat_name, F.pandas_udf(_concat_distinct, "string"))
    return mean_name, concat_name


def mean_parts(df: DataFrame, by: str, value: str) -> DataFrame:
    """Partial ``(sum, count)`` states of ``value`` per ``by`` and input partition.

    The sum is a decimal so it cannot overflow; a group contributes at most one state per input
    partition, whatever its number of rows.
    """
    return (df.groupBy(by, F.spark_partition_id().alias("_part"))
            .agg(F.sum(F.col(value).cast("decimal(38,0)")).alias("part_sum"),
                 F.count(value).alias("part_count")))


def mean_via_udaf(spark: SparkSession, df: DataFrame, by: str, value: str, name: str) -> DataFrame:
    """Mean of ``value`` per ``by`` through the SQL-registered aggregate ``mean_from_parts``."""
    mean_name, _ = register_aggregates(spark)
    parts = mean_parts(df, by, value)
    return spark.sql(f"SELECT `{by}`, {mean_name}(part_sum, part_count) AS `{name}` FROM {{parts}} GROUP BY `{by}`",
                     parts=parts)


def concat_distinct_via_udaf(spark: SparkSession, df: DataFrame, by: str, value: Column | str,
                             name: str) -> DataFrame:
    """Sorted distinct values of ``value`` per ``by`` through the SQL-registered aggregate."""
    _, concat_name = register_aggregates(spark)
    v = F.col(value) if isinstance(value, str) else value
    distinct = df.select(F.col(by), v.alias("_v")).distinct()
    return spark.sql(f"SELECT `{by}`, {concat_name}(_v) AS `{name}` FROM {{d}} GROUP BY `{by}`", d=distinct)
