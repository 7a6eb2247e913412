"""Stored marts that late postings are added to, and that readers always see together.

The store keeps the unrounded measure sums of every account and day next to the three marts.
An update computes sums only for the postings that arrived since the last one, adds
them to the stored sums of their days and derives these days' mart rows again. Earlier
postings are not read for it.

Every update writes its days into folders of its own and changes nothing that was
there before. A small list, written last, says which update holds each day's current rows. A
reader goes by one such list for all marts, so payments and totals always belong
together, also while an update runs or after one stopped midway.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, DateType, DecimalType, StringType, StructField, StructType

from ledgermarts import schemas
from ledgermarts.operators.measures import MEASURES, enriched_legs
from ledgermarts.plans.marts import corporate_account, corporate_info, daily_measure_sums, payments_from_sums
from ledgermarts.session import folder_names, is_complete
from ledgermarts.sources.sinks import write_partitioned

#: Sums of converted amounts before rounding.
RAW_SUM = DecimalType(38, 4)

DAILY_SUMS = StructType(
    [StructField("AccountID", LongType()), StructField("has_out", IntegerType())]
    + [StructField(f"{m.name}_raw", RAW_SUM) for m in MEASURES]
    + [StructField("CutoffDate", DateType())]
)

#: Schema of each stored table and the column its files are sorted by.
TABLES = {
    "daily_sums": (DAILY_SUMS, "AccountID"),
    "corporate_payments": (schemas.CORPORATE_PAYMENTS, "AccountID"),
    "corporate_account": (schemas.CORPORATE_ACCOUNT, "AccountID"),
    "corporate_info": (schemas.CORPORATE_INFO, "ClientId"),
}


@dataclass(frozen=True)
class Edition:
    """What readers see at one time: the update that holds each day, and up to when postings are included."""

    name: str
    received_until: str
    updates: dict

    def rows_of(self, update: Column, day: Column) -> Column:
        """Whether a stored row belongs to this edition; also decides which folders are read."""
        held: dict[str, list] = {}
        for held_day, name in self.updates.items():
            held.setdefault(name, []).append(held_day)
        return reduce(lambda a, b: a | b, [(update == name) & day.isin(days) for name, days in held.items()], F.lit(False))


def current_edition(spark: SparkSession, root: str) -> Edition | None:
    """The latest finished edition under ``root``; None before the first."""
    for name in reversed(folder_names(spark, f"{root}/editions")):
        if is_complete(spark, f"{root}/editions/{name}"):
            rows = spark.read.parquet(f"{root}/editions/{name}").collect()  # one row a day
            return Edition(name, rows[0].received_until, {r.day: r.written_by for r in rows if r.written_by})
    return None


def read_published(spark: SparkSession, root: str, table: str, edition: Edition | None) -> DataFrame:
    """One table of ``TABLES`` as ``edition`` has it. Read all marts with the same edition."""
    schema, _ = TABLES[table]
    if edition is None or not edition.updates:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields, StructField("update", StringType())])).parquet(f"{root}/{table}")
    return stored.filter(edition.rows_of(F.col("update"), F.col("CutoffDate"))).select(*schema.names)


def _added(earlier: DataFrame, late: DataFrame) -> DataFrame:
    """Sums of both tables by account and day; a measure without postings stays NULL."""
    sums = [F.sum(f"{m.name}_raw").cast(RAW_SUM).alias(f"{m.name}_raw") for m in MEASURES]
    both = earlier.unionByName(late).groupBy("AccountID", "CutoffDate").agg(F.max("has_out").alias("has_out"), *sums)
    return both.select(*DAILY_SUMS.names)


def update_marts(
    spark: SparkSession, postings: DataFrame, rates: DataFrame, accounts: DataFrame, clients: DataFrame, masks: DataFrame, root: str, received_until: str
) -> tuple[Edition, list]:
    """Add all postings received before ``received_until`` that the store lacks; returns the new edition and its changed days.

    ``received_until`` is a UTC time such as ``2024-06-01 00:00:00+00:00``. The first update builds
    everything. Postings are told apart by ``ReceivedAt``: running again adds nothing
    twice, and an update that stopped midway is simply done again, its remains unread.
    Rates, registers and masks must be those of the earlier updates; after a change to them start
    a new store. One update runs at a time.

    The days of the late postings are rewritten from stored sums, other days stay untouched.
    """
    before = current_edition(spark, root)
    arrived = F.col("ReceivedAt") < F.lit(received_until).cast("timestamp")
    if before:
        arrived = arrived & (F.col("ReceivedAt") >= F.lit(before.received_until).cast("timestamp"))
    number = int(before.name.split("-")[0]) + 1 if before else 1
    name = f"{number:08d}-{uuid.uuid4().hex[:8]}"

    def store(table: str, rows: DataFrame, folder: str | None = None) -> DataFrame:
        schema, key = TABLES[table]
        path = f"{root}/{folder or table}/update={name}"
        write_partitioned(rows, path, ["CutoffDate"], mode="errorifexists", sort_by=[key])
        return spark.read.schema(schema).parquet(path).select(*schema.names)

    sums = daily_measure_sums(enriched_legs(postings.filter(arrived), rates, accounts, clients, masks)).withColumnRenamed("DateOp", "CutoffDate")
    sums = sums.select(*[F.col(f.name).cast(f.dataType) for f in DAILY_SUMS.fields])

    def days_of(stored: DataFrame) -> list:
        return sorted(row[0] for row in stored.select("CutoffDate").distinct().collect())

    if before and before.updates:
        late_path = f"{root}/late_sums/update={name}"
        write_partitioned(sums, late_path, ["CutoffDate"], mode="errorifexists")
        late = spark.read.schema(DAILY_SUMS).parquet(late_path).select(*DAILY_SUMS.names)
        days = days_of(late)
        earlier = read_published(spark, root, "daily_sums", before).filter(F.col("CutoffDate").isin(days))
        stored_sums = store("daily_sums", _added(earlier, late)) if days else None
    else:  # nothing to add them to
        stored_sums = store("daily_sums", sums)
        days = days_of(stored_sums)
    if days:
        payments = store("corporate_payments", payments_from_sums(stored_sums.withColumnRenamed("CutoffDate", "DateOp"), accounts))
        account_mart = store("corporate_account", corporate_account(payments, accounts, clients))
        store("corporate_info", corporate_info(account_mart, clients))

    edition = Edition(name, received_until, {**(before.updates if before else {}), **dict.fromkeys(days, name)})
    rows = [(day, update, received_until) for day, update in edition.updates.items()] or [(None, None, received_until)]
    spark.createDataFrame(rows, "day date, written_by string, received_until string").coalesce(1).write.parquet(f"{root}/editions/{name}")
    return edition, days
