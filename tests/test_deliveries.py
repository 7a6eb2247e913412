"""Registers delivered again and again, and marts built straight from delivered files."""

from __future__ import annotations

import datetime as dt
import random
import shutil

from ledgermarts import jobs
from ledgermarts import reference_sql as R
from ledgermarts.plans import deliveries, feeds
from tests import compare

HEADER = "id;name;type;form;date"


def test_history_keeps_versions_in_landing_order(spark):
    landings = {  # invented register files: landing day, then lines after the header
        "clients_7": (1, ["1;Alpha;Ю;ООО;01.02.2020", "2;Beta;Ф;;", "x;No id;Ф;;"]),
        "clients_3": (8, ["1;Alpha Group;Ю;ООО;01.02.2020", "1;Alpha Plus;Ю;ООО;01.02.2020"]),
        "clients_5": (15, ["1;Alpha;Ю;ООО;01.02.2020", "2;Beta;Ф;;"]),
    }
    day = lambda d: dt.datetime(2024, 7, d, 6)
    rows = [(f, day(d), i, line) for f, (d, lines) in landings.items() for i, line in enumerate([HEADER, *lines], 1)]
    random.Random(5).shuffle(rows)
    lines = spark.createDataFrame(rows, "export_file string, landed_at timestamp, line_no int, line string")
    history = deliveries.client_register_history(deliveries.as_feed(lines)).collect()
    got = sorted((r.ClientId, r.valid_from, r.ClientName, r.valid_to) for r in history)
    assert got == [(1, day(1), "Alpha", day(8)), (1, day(8), "Alpha Plus", day(15)), (1, day(15), "Alpha", None), (2, day(1), "Beta", None)]


def test_marts_from_files_match_reference_sql(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/export_lines.parquet")
    landed = {r.export_file: r.landed_at for r in lines.select("export_file", "landed_at").distinct().collect()}
    shutil.copyfile(f"{small_dir}/mask_lists.parquet", tmp_path / "mask_lists.parquet")
    for feed, table, key in (("operations", "operations", None), ("rates", "rates", None), ("accounts", "accounts", "AccountID"), ("clients", "client_register", "ClientId")):
        rows = feeds.load_feed(deliveries.as_feed(lines), feeds.FEEDS[feed])
        if key:
            last = {}
            for r in sorted(rows.collect(), key=lambda r: (landed[r.feed_file], r.feed_file, r.line_no)):
                last[r[key]] = r
            rows = spark.createDataFrame([r for k, r in last.items() if k is not None], rows.schema)
        rows = rows.drop("feed_file", "line_no")
        if table == "operations":
            rows = rows.selectExpr("*", "CAST(NULL AS timestamp) AS ReceivedAt")
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    result = jobs.marts_from_files(spark, small_dir)
    assert result.count() > 0
    compare.assert_same(result, compare.duck(str(tmp_path)), R.CORPORATE_INFO)
