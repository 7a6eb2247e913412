"""Typed scans of the staged banking tables.

Tables live as ``<root>/<name>.parquet``. Reads select columns by name so the
scan keeps only what a query needs (Catalyst prunes further), and register
tables are reduced to one row per id, since repeated ids are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermarts import schemas

BANKING_TABLES = {
    "operations": schemas.OPERATIONS_RECEIVED,
    "accounts": schemas.ACCOUNTS,
    "client_register": schemas.CLIENTS,
    "rates": schemas.RATES,
    "mask_lists": schemas.MASK_LISTS,
}

#: Postings whose sums by account and day one task builds: nearly each has a key of its own, kept in memory until the task ends.
ROWS_PER_TASK = 500_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one staged table; banking tables come back in their declared column order."""
    df = spark.read.parquet(table_path(root, name))
    schema = BANKING_TABLES.get(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def operations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "operations")


def rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rates")


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def clients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "client_register")


def mask_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mask_lists")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the files give fewer splits than there are cores.

    Parquet splits at row-group boundaries, so a small table can arrive in
    fewer tasks than there are cores. Large inputs have many splits and
    pass through unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def spread_large_input(rows: DataFrame, postings: DataFrame) -> DataFrame:
    """Spread ``rows``, one per row of ``postings`` at most, over more tasks where the files' splits hold too many for one."""
    tasks = -(-postings.count() // ROWS_PER_TASK)
    return rows.repartition(tasks) if tasks > postings.rdd.getNumPartitions() else rows


def deal_large_input(rows: DataFrame, postings: DataFrame, keys: list[str]) -> DataFrame:
    """Bring ``rows``, two per row of ``postings`` at most, together by ``keys`` in as many tasks as their sums need.

    A sum by these keys then needs no further shuffle, and its tasks grow in number instead of
    size. Inputs whose usual tasks are small enough pass through: they are summed before the shuffle.
    """
    spark = postings.sparkSession
    tasks = -(-2 * postings.count() // ROWS_PER_TASK)
    usual = min(max(postings.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *keys) if tasks > usual else rows


def unique_accounts(accounts_df: DataFrame) -> DataFrame:
    """One row per AccountID. Rows sharing an id are copies, so any one stands for all."""
    return accounts_df.filter(F.col("AccountID").isNotNull()).dropDuplicates(["AccountID"])


def unique_clients(clients_df: DataFrame) -> DataFrame:
    """One row per ClientId. Rows sharing an id are copies, so any one stands for all."""
    return clients_df.filter(F.col("ClientId").isNotNull()).dropDuplicates(["ClientId"])


def conflicting_ids(df: DataFrame, key: str) -> DataFrame:
    """Ids whose rows are not all identical: such a register cannot serve as a lookup."""
    return df.distinct().groupBy(key).count().filter(F.col("count") > 1).select(key)
