"""Chained SQL steps over named tables.

Each step is a Spark SQL statement. Its result is registered as a temporary
view under the step's name, so later steps can query it; the result of the
last step is returned. Spark plans the whole chain as one query, so views
cost nothing until an action runs.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def default_steps() -> list[tuple[str, str]]:
    """The packaged steps, in file-name order; a step's name drops the numeric prefix."""
    folder = resources.files("ledgermarts.plans.sql_steps")
    files = sorted(f for f in folder.iterdir() if f.name.endswith(".sql"))
    return [(f.name[:-4].split("_", 1)[1], f.read_text(encoding="utf-8")) for f in files]


def run_sql_steps(
    spark: SparkSession, tables: dict[str, DataFrame], steps: list[tuple[str, str]]
) -> DataFrame:
    """Register ``tables`` as views, run ``steps`` in order and return the last result."""
    if not steps:
        raise ValueError("no SQL steps given")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = None
    for name, text in steps:
        result = spark.sql(text)
        result.createOrReplaceTempView(name)
    return result


def register_views(spark: SparkSession, tables: dict[str, DataFrame], marts: dict[str, DataFrame]) -> list[str]:
    """Register staged tables and (lazy) marts as temporary views for SQL users; returns the names."""
    for name, df in {**tables, **marts}.items():
        df.createOrReplaceTempView(name)
    return sorted({**tables, **marts})
