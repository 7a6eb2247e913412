"""Idempotent merge of keyed updates into a day-partitioned Parquet table.

A micro-batch of an update-mode aggregation carries the complete current
values of the keys it touched. Merging keeps the stored rows of the touched
days whose keys are not in the batch and adds the batch rows; only those day
partitions are rewritten (dynamic partition overwrite). The merged days are
first written to a staging folder of their batch. Overwriting removes a day's
old rows before the new ones arrive, so a batch replayed after a stop in
between must not merge again: it publishes its completed stage instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermarts.session import is_complete, path_exists, remove_own
from ledgermarts.sources.sinks import write_partitioned


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def merge_into_days(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    staging: str,
    batch_id: int,
    keys: list[str],
    day: str,
    schema: StructType,
    drop_keys: DataFrame | None = None,
) -> None:
    """Replace the rows of ``keys`` in the touched ``day`` partitions of ``target``.

    ``batch_id`` identifies the micro-batch being merged; merging the same
    batch again gives the same table.

    ``updates`` holds the new rows (already in ``schema``). ``drop_keys``, when
    given, lists further keys of the batch whose stored rows must go without
    replacement; by default the keys of ``updates`` are replaced.
    """
    stage = f"{staging}/{target.rstrip('/').rsplit('/', 1)[-1]}-{batch_id}"
    staged_before = is_complete(spark, stage)
    if not staged_before and not _stage(spark, updates, target, stage, keys, day, schema, drop_keys):
        return
    (
        spark.read.schema(schema)
        .parquet(stage)
        .select(*schema.names)
        .repartition(day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(target)
    )
    if not staged_before:
        remove_own(spark, stage)


def _stage(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    stage: str,
    keys: list[str],
    day: str,
    schema: StructType,
    drop_keys: DataFrame | None,
) -> bool:
    """Write the touched days as they will be to ``stage``; False if the batch touches none."""
    # Written once and read back, so that the running sums behind the updates aren't computed for each use.
    arrived = f"{stage}-updates"
    updates.select(*schema.names).repartition(day).write.mode("overwrite").parquet(arrived)
    updates = spark.read.schema(updates.select(*schema.names).schema).parquet(arrived)
    try:
        touched = (drop_keys if drop_keys is not None else updates).select(*dict.fromkeys(keys + [day]))
        days = updates.select(day) if drop_keys is None else touched.select(day).union(updates.select(day))
        day_list = [r[0] for r in days.distinct().collect()]
        if not day_list:
            return False
        stored = _stored(spark, target, schema).filter(F.col(day).isin(day_list))
        match = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(touched[k]) for k in keys])
        kept = stored.join(touched, match, "left_anti")
        kept.unionByName(updates).repartition(day).write.mode("overwrite").parquet(stage)
        return True
    finally:
        remove_own(spark, arrived)


def add_to_days(
    spark: SparkSession,
    added: DataFrame,
    sums: str,
    target: str,
    batch_id: int,
    day: str,
    total: Callable[[DataFrame], DataFrame],
) -> None:
    """Store what a micro-batch adds to the running sums and derive the touched days of ``target`` again.

    ``added`` has the batch's own sums and their ``day``. They are kept under ``sums`` by day and
    batch, and are the stream's whole state: it lies in storage, not in executors' memory. ``total``
    turns the stored sums of some days, one row per key and batch, into these days' rows.

    A batch that runs again replaces its own sums, and target rows come from stored sums alone, so
    a stop at any point leaves nothing counted twice.
    """
    write_partitioned(added.withColumn("batch", F.lit(batch_id).cast("long")), sums, [day, "batch"], dynamic=True)
    stored = spark.read.schema(added.schema.add("batch", "long")).parquet(sums)
    days = [r[0] for r in stored.filter(F.col("batch") == batch_id).select(day).distinct().collect()]
    if days:
        write_partitioned(total(stored.filter(F.col(day).isin(days)).drop("batch")), target, [day], dynamic=True)
