"""Streaming jobs over a landing folder of Parquet files.

Postings (or raw feed lines) land as Parquet files in a folder; each job
reads that folder as a stream, oldest files first. Progress lives in the
job's checkpoint folder, so a stopped job restarts where it left off and a
replayed micro-batch rewrites the same output.

* ``start_feed_ingest``: parses operation feed lines into typed postings,
  appended through the exactly-once file sink partitioned by DateOp, with bad
  lines going to a quarantine sink.
* ``start_payment_amt`` and ``start_corporate_payments``: running daily sums
  per account and day. A posting may arrive any number of days late and must
  still update its own day, so no sum is ever final. Each batch stores the sums
  of its own postings next to the output table and derives the touched day
  partitions from all stored sums.
* ``start_hourly_arrivals``: tumbling one-hour windows of arrival time per
  currency, kept the same way. Late files count too.
* ``start_posting_log``: keeps all postings by arrival day through the exactly-once
  file sink. Bursts are found in that log: a late posting may join two of them, so
  there is no time after which a burst is final and could leave a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgermarts import schemas
from ledgermarts.functions.money import to_money
from ledgermarts.operators.measures import (
    MEASURES,
    account_flags,
    inline_mask_flags,
    legs,
    mart_cell,
    with_counterparty_flags,
)
from ledgermarts.operators.rates import asof_rate_join
from ledgermarts.plans.bursts import payment_bursts
from ledgermarts.plans.feeds import FEEDS
from ledgermarts.plans.marts import daily_measure_sums
from ledgermarts.sources.delimited import line_faults, parse_lines
from ledgermarts.session import ensure_checkpoint_dir
from ledgermarts.streaming.merge import add_to_days

FEED_LINES = StructType(
    [
        StructField("feed_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

PAYMENT_AMT = StructType(
    [StructField("AccountID", LongType()), StructField("DateOp", DateType()), StructField("PmtAmt", schemas.MONEY)]
)

HOURLY_ARRIVALS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("Currency", StringType()),
        StructField("postings", LongType()),
        StructField("amount_sum", DecimalType(25, 2)),
        StructField("arrival_day", DateType()),
    ]
)


def _source(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Parse landed operation feed lines; append rows by DateOp and quarantine bad lines."""
    spec = FEEDS["operations"]
    lines = _source(spark, landing, FEED_LINES, files_per_batch)
    parsed = parse_lines(lines, spec.prefix, spec.schema, spec.date_format, spec.sep)
    faults = line_faults(lines, spec.prefix, spec.schema, spec.date_format, spec.sep).filter(
        F.col("reason").isNotNull()
    )
    rows_q = (
        _writer(parsed, f"{out_dir}/_checkpoints/rows", available_now)
        .format("parquet")
        .partitionBy("DateOp")
        .outputMode("append")
        .start(f"{out_dir}/rows")
    )
    bad_q = (
        _writer(faults, f"{out_dir}/_checkpoints/quarantine", available_now)
        .format("parquet")
        .outputMode("append")
        .start(f"{out_dir}/quarantine")
    )
    return [rows_q, bad_q]


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by the ingest stream, in the parsed column order."""
    cols = ["feed_file", "line_no"] + schemas.OPERATIONS.names
    return spark.read.parquet(f"{out_dir}/rows").select(*cols)


def _converted_stream(spark: SparkSession, landing: str, rates: DataFrame, files_per_batch) -> DataFrame:
    postings = _source(spark, landing, schemas.OPERATIONS_RECEIVED, files_per_batch).select(
        *schemas.OPERATIONS.names
    )
    return asof_rate_join(postings, rates).withColumn("value", F.col("Amount") * F.col("Rate"))


def start_payment_amt(
    spark: SparkSession,
    landing: str,
    rates: DataFrame,
    out_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep daily outgoing money per payer account current as postings arrive."""
    converted = _converted_stream(spark, landing, rates, files_per_batch).select(F.col("AccountDB").alias("AccountID"), "DateOp", "value")

    def total(sums: DataFrame) -> DataFrame:
        return sums.groupBy("AccountID", "DateOp").agg(to_money(F.sum("raw")).alias("PmtAmt"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("AccountID", "DateOp").agg(F.sum("value").alias("raw"))
        add_to_days(batch.sparkSession, added, f"{out_dir}/payment_sums", f"{out_dir}/payment_amt", batch_id, "DateOp", total)

    return _writer(converted, f"{out_dir}/_checkpoints/payment_amt", available_now).foreachBatch(merge).start()


def start_corporate_payments(
    spark: SparkSession,
    landing: str,
    rates: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    list1: list[str],
    list2: list[str],
    out_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the daily payments mart current; late postings restate their own day."""
    conv = _converted_stream(spark, landing, rates, files_per_batch)
    flagged = inline_mask_flags(conv, list1, list2).select(
        "AccountDB", "AccountCR", "DateOp", "value", "in_list1", "in_list2"
    )
    # Register lookups are fixed for the life of the stream: build them once
    # instead of deduplicating the registers again in every micro-batch.
    ensure_checkpoint_dir(spark)
    flags = account_flags(accounts, clients).checkpoint(eager=True)
    leg_rows = with_counterparty_flags(legs(flagged), flags)
    owners = flags.select(F.col("AccountID").alias("owner_acc"), "ClientId")

    def total(sums: DataFrame) -> DataFrame:
        raw = [F.sum(f"{m.name}_raw").alias(f"{m.name}_raw") for m in MEASURES]
        paid = sums.groupBy("AccountID", "CutoffDate").agg(F.max("has_out").alias("has_out"), *raw).filter("has_out = 1")
        return paid.join(owners, paid["AccountID"] == owners["owner_acc"], "left").select(
            "AccountID", "ClientId", *[mart_cell(m) for m in MEASURES], "CutoffDate"
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        added = daily_measure_sums(batch).withColumnRenamed("DateOp", "CutoffDate")
        add_to_days(batch.sparkSession, added, f"{out_dir}/daily_sums", f"{out_dir}/corporate_payments", batch_id, "CutoffDate", total)

    return _writer(leg_rows, f"{out_dir}/_checkpoints/corporate_payments", available_now).foreachBatch(merge).start()


def start_posting_log(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep every posting that lands, once, by the day it was received."""
    postings = _source(spark, landing, schemas.OPERATIONS_RECEIVED, files_per_batch)
    arrival = F.date_from_unix_date(F.floor(F.unix_seconds("ReceivedAt") / 86400).cast("int"))
    return (
        _writer(postings.withColumn("arrival_day", arrival), f"{out_dir}/_checkpoints/postings", available_now)
        .format("parquet")
        .partitionBy("arrival_day")
        .outputMode("append")
        .start(f"{out_dir}/postings")
    )


def read_bursts(spark: SparkSession, out_dir: str, rates: DataFrame, gap_minutes: int = 30, min_postings: int = 3) -> DataFrame:
    """Bursts among all postings that the log has committed."""
    postings = spark.read.parquet(f"{out_dir}/postings").select(*schemas.OPERATIONS_RECEIVED.names)
    return payment_bursts(postings, rates, gap_minutes, min_postings)


def start_hourly_arrivals(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Postings and original-currency amounts per arrival hour and currency."""
    postings = _source(spark, landing, schemas.OPERATIONS_RECEIVED, files_per_batch)

    def total(sums: DataFrame) -> DataFrame:
        return sums.groupBy("window_start", "Currency", "arrival_day").agg(F.sum("postings").alias("postings"), F.sum("amount_sum").cast(DecimalType(25, 2)).alias("amount_sum"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(F.window("ReceivedAt", "1 hour").alias("w"), "Currency").agg(F.count(F.lit(1)).alias("postings"), F.sum("Amount").alias("amount_sum"))
        day = F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86400).cast("int"))
        added = hours.select(F.col("w.start").alias("window_start"), "Currency", "postings", "amount_sum", day.alias("arrival_day"))
        add_to_days(batch.sparkSession, added, f"{out_dir}/hourly_sums", f"{out_dir}/hourly_arrivals", batch_id, "arrival_day", total)

    return _writer(postings, f"{out_dir}/_checkpoints/hourly_arrivals", available_now).foreachBatch(merge).start()


def read_table(spark: SparkSession, path: str, schema: StructType, columns: list[str]) -> DataFrame:
    """Read a merged output table with its schema, keeping ``columns``."""
    return spark.read.schema(schema).parquet(path).select(*columns)
