"""Intermediate tables of one run, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermarts.session import new_run_dir


class RunTables:
    """Parquet tables under one fresh folder of the session's shared storage.

    ``put`` writes a DataFrame and reads it back: lineage ends there, so a lost
    executor costs a re-read instead of a recomputation, and Spark knows the
    table's true size when it picks join strategies. ``drop`` removes a table
    that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._written: dict[int, str] = {}
        self._next = 0

    def put(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{self._next:03d}-{name}"
        self._next += 1
        df.write.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(back)] = path
        return back

    def drop(self, table: DataFrame) -> None:
        path = self._written.pop(id(table), None)
        if path:
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
