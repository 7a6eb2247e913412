"""Marts updated from stored sums equal full builds, and readers see them together."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgermarts import jobs, schemas
from ledgermarts.plans import published
from ledgermarts.session import folder_names
from tests import compare

CUTS = ["2024-03-01 00:00:00+00:00", "2024-06-01 00:00:00+00:00", "2030-01-01 00:00:00+00:00"]
MARTS = ["corporate_payments", "corporate_account", "corporate_info"]


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    tables = [f(spark, odd_dir) for f in (jobs.T.rates, jobs.T.accounts, jobs.T.clients)]
    return jobs.T.operations(spark, odd_dir), *tables, jobs._masks(spark, odd_dir)


def stored(spark, root, edition):
    return {name: compare.spark_rows(published.read_published(spark, root, name, edition)) for name in MARTS}


def test_no_postings_give_an_empty_edition(spark, inputs, tmp_path):
    root = str(tmp_path / "store")
    assert published.current_edition(spark, root) is None
    edition, days = published.update_marts(spark, inputs[0].limit(0), *inputs[1:], root, CUTS[0])
    assert days == [] and published.current_edition(spark, root) == edition
    assert published.read_published(spark, root, "corporate_info", edition).count() == 0


def test_first_update_writes_its_sums_once(spark, tmp_path):
    day = dt.date(2024, 1, 5)
    postings = spark.createDataFrame([(1, 2, day, Decimal(10), "X", "rent", dt.datetime(2024, 1, 6))], schemas.OPERATIONS_RECEIVED)
    rates = spark.createDataFrame([("X", Decimal(2), day)], schemas.RATES)
    accounts = spark.createDataFrame([], schemas.ACCOUNTS)
    clients, masks = spark.createDataFrame([], schemas.CLIENTS), spark.createDataFrame([], "list_num int, position int, mask_string string, id long")
    root = str(tmp_path / "store")
    edition, days = published.update_marts(spark, postings, rates, accounts, clients, masks, root, CUTS[0])
    assert days == [day] and published.read_published(spark, root, "daily_sums", edition).count() == 2
    assert "late_sums" not in folder_names(spark, root)
