"""The account-only join is counted without being built."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from ledgermarts import jobs
from ledgermarts import reference_sql as R
from tests import compare


def test_counts_and_sums_equal_the_built_join(spark, small_dir, tmp_path):
    for name in ("accounts", "client_register", "rates", "mask_lists"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    ops = spark.read.parquet(f"{small_dir}/operations.parquet")
    few_days = ops.filter(F.col("DateOp").between("2024-03-04", "2024-03-07"))
    few_days.write.parquet(str(tmp_path / "operations.parquet"))
    result = jobs.corporate_payments_account_join(spark, str(tmp_path))
    assert result.filter("join_rows > 1").count() > 0
    compare.assert_same(result, compare.duck(str(tmp_path)), R.CORPORATE_PAYMENTS_ACCOUNT_JOIN)
