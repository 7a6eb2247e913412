"""Run one job from the command line.

    python -m ledgermarts corporate_payments --tables /data/staged --out /data/marts/payments
    python -m ledgermarts mart_build --tables /data/staged
    python -m ledgermarts --list
    python -m ledgermarts stream corporate_payments --landing /data/landing --tables /data/staged --out /data/live

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, checkpoint folder, memory) apply. With
``--out`` the result is written as Parquet (overwriting); otherwise the first
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ledgermarts import jobs


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
            out[name] = fn
    return out


STREAMS = ("feed_ingest", "payment_amt", "corporate_payments", "hourly_arrivals")


def run_stream(argv: list[str]) -> None:
    """Start a streaming job over a landing folder; ``--once`` processes what is there and stops."""
    from ledgermarts.operators.masks import FOOD_LIST, VEHICLE_LIST, mask_table, masks_by_list
    from ledgermarts.sources import tables as T
    from ledgermarts.streaming import jobs as S

    parser = argparse.ArgumentParser(prog="ledgermarts stream", description="Run a streaming job.")
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument("--landing", required=True, help="folder where Parquet files land")
    parser.add_argument("--out", required=True, help="output and checkpoint folder")
    parser.add_argument("--tables", help="folder of staged lookups (rates, registers, mask lists)")
    parser.add_argument("--once", action="store_true", help="process the landed files, then stop")
    parser.add_argument("--files-per-batch", type=int, default=None)
    args = parser.parse_args(argv)
    if args.job in ("payment_amt", "corporate_payments") and not args.tables:
        parser.error("--tables is required for this job")
    spark = SparkSession.builder.appName(f"ledgermarts-stream-{args.job}").getOrCreate()
    common = {"available_now": args.once, "files_per_batch": args.files_per_batch}
    if args.job == "feed_ingest":
        queries = S.start_feed_ingest(spark, args.landing, args.out, **common)
    elif args.job == "hourly_arrivals":
        queries = [S.start_hourly_arrivals(spark, args.landing, args.out, **common)]
    elif args.job == "payment_amt":
        queries = [S.start_payment_amt(spark, args.landing, T.rates(spark, args.tables), args.out, **common)]
    else:
        lists = masks_by_list(mask_table(T.mask_lists(spark, args.tables)))
        queries = [
            S.start_corporate_payments(
                spark, args.landing, T.rates(spark, args.tables), T.accounts(spark, args.tables),
                T.clients(spark, args.tables), lists.get(VEHICLE_LIST, []), lists.get(FOOD_LIST, []),
                args.out, **common,
            )
        ]
    for q in queries:
        q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        run_stream(argv[1:])
        return
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgermarts", description="Run a ledgermarts job.")
    parser.add_argument("job", nargs="?", choices=sorted(registry), help="job to run")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not args.tables:
        parser.error("--tables is required")
    spark = SparkSession.builder.appName(f"ledgermarts-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
