"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from ledgermarts.__main__ import available_jobs, main


def test_lists_dataframe_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "corporate_payments" in out and "register_views" not in out
    assert "corporate_payments" in available_jobs()


def test_writes_a_result(spark, odd_dir, tmp_path):
    target = str(tmp_path / "rate_ties")
    main(["rate_ties", "--tables", odd_dir, "--out", target])
    assert spark.read.parquet(target).count() == spark.read.parquet(target).distinct().count() > 0


def test_stream_once_builds_the_live_mart(spark, odd_dir, tmp_path):
    from ledgermarts import jobs, schemas
    from ledgermarts.streaming import jobs as S
    from tests import compare

    landing, out = str(tmp_path / "landing"), str(tmp_path / "live")
    jobs.T.read_table(spark, odd_dir, "operations").write.parquet(landing)
    main(["stream", "corporate_payments", "--landing", landing, "--tables", odd_dir, "--out", out, "--once"])
    got = S.read_table(spark, f"{out}/corporate_payments", schemas.CORPORATE_PAYMENTS, schemas.CORPORATE_PAYMENTS.names)
    assert compare.spark_rows(got) == compare.spark_rows(jobs.corporate_payments(spark, odd_dir))
