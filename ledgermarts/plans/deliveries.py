"""Registers that arrive again and again as whole files: their current state and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermarts.plans import feeds, marts


def as_feed(export_lines: DataFrame) -> DataFrame:
    """Exported lines under the column names of feed lines."""
    return export_lines.withColumnRenamed("export_file", "feed_file")


def delivered_entries(lines: DataFrame, spec: feeds.FeedSpec, key: str) -> DataFrame:
    """Typed register rows with a known ``key`` and ``place``, which orders them by delivery."""
    landed = lines.filter(F.col("feed_file").startswith(spec.prefix)).groupBy("feed_file").agg(F.max("landed_at").alias("landed_at"))
    rows = feeds.load_feed(lines, spec).filter(F.col(key).isNotNull()).join(landed, "feed_file")
    return rows.select(*spec.schema.names, F.struct("landed_at", "feed_file", "line_no").alias("place"))


def latest_entries(lines: DataFrame, spec: feeds.FeedSpec, key: str) -> DataFrame:
    """The last delivered row of each ``key``, its NULLs included."""
    last = delivered_entries(lines, spec, key).groupBy(key).agg(F.max_by(F.struct(*spec.schema.names), "place").alias("row"))
    return last.select("row.*")


def client_register_history(lines: DataFrame) -> DataFrame:
    """Each version of a client's details with the time it held; the last has no end."""
    spec = feeds.FEEDS["clients"]
    details = [c for c in spec.schema.names if c != "ClientId"]
    entries = (
        delivered_entries(lines, spec, "ClientId")
        .groupBy("ClientId", F.col("place.landed_at").alias("valid_from"))
        .agg(F.max_by(F.struct(*details), "place").alias("details"))
    )
    in_order = Window.partitionBy("ClientId").orderBy("valid_from")
    before = F.lag("details").over(in_order)
    versions = entries.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("details"))).filter("starts")
    return versions.select(
        "ClientId", *[F.col(f"details.{c}").alias(c) for c in details], "valid_from", F.lead("valid_from").over(in_order).alias("valid_to")
    )


def marts_from_files(
    spark: SparkSession, lines: DataFrame, tables: list[feeds.ManifestTable], mask_lists: DataFrame, out_dir: str
) -> dict[str, str]:
    """Load the manifest's tables from delivered lines, then build and store the marts under ``out_dir``.

    All postings and rates count. Of a register's repeated deliveries, each
    id's last row counts. Everything is overwritten whole, so a rerun leaves
    the same tables and marts.
    """
    feeds.ingest_manifest(spark, lines, tables)
    registers = {}
    for name, key in (("Account", "AccountID"), ("Client", "ClientId")):
        table = next(t for t in tables if t.name == name)
        spec = feeds.FeedSpec(table.prefix, table.schema, table.date_format, table.sep)
        path = f"{out_dir}/current_{name.lower()}"
        latest_entries(lines, spec, key).write.mode("overwrite").parquet(path)
        registers[name] = spark.read.schema(table.schema).parquet(path)
    postings, rates = (feeds.read_staged(spark, tables, name) for name in ("Operation", "Rate"))
    return marts.build_marts(spark, postings, rates, registers["Account"], registers["Client"], mask_lists, out_dir)
