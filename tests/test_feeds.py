"""Feed parsing against a plain-Python parser, and rerun safety of the loading jobs."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from ledgermarts import jobs
from ledgermarts.plans import feeds
from tests import compare


def _parse_field(text, kind, date_format):
    if text is None or text == "":
        return None
    if kind == "long":
        return int(text) if re.fullmatch(r"-?[0-9]+", text) else None
    if kind.startswith("decimal"):
        p, s = map(int, kind[8:-1].split(","))
        pattern = r"[0-9]+" if s == 0 else r"-?[0-9]+(\.[0-9]+)?"
        if not re.fullmatch(pattern, text):
            return None
        try:
            v = Decimal(text).quantize(Decimal(1).scaleb(-s), rounding="ROUND_HALF_UP")
        except InvalidOperation:
            return None
        return v if len(v.as_tuple().digits) - max(0, -v.as_tuple().exponent) <= p - s else None
    if kind == "date":
        regex = date_format.replace(".", r"\.").replace("yyyy", "[0-9]{4}").replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}")
        if not re.fullmatch(regex, text):
            return None
        py = date_format.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
        try:
            return dt.datetime.strptime(text, py).date()
        except ValueError:
            return None
    return text


def brute_force(lines, spec):
    out = []
    for feed_file, line_no, line in lines:
        if not feed_file.startswith(spec.prefix) or line_no == 1:
            continue
        text = line.lstrip("\ufeff")
        if text.endswith("\r"):
            text = text[:-1]
        if text == "":
            continue
        fields = next(csv.reader([text], delimiter=spec.sep, quotechar='"', doublequote=True))
        row = [feed_file, line_no]
        for i, f in enumerate(spec.schema.fields):
            raw = fields[i] if i < len(fields) else None
            row.append(_parse_field(raw, f.dataType.simpleString().replace("bigint", "long"), spec.date_format))
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("feed", ["operations", "accounts", "clients", "rates"])
def test_feed_matches_plain_python_parser(spark, odd_dir, feed):
    lines = [tuple(r) for r in jobs.T.read_table(spark, odd_dir, "feed_lines").collect()]
    spec = feeds.FEEDS[feed]
    got = compare.spark_rows(feeds.load_feed(jobs.T.read_table(spark, odd_dir, "feed_lines"), spec))
    assert got == compare.rows_of(brute_force(lines, spec))


def test_odd_lines(spark):
    # Made-up feed lines for the test: quoting, a BOM, CR, short and long rows, bad values.
    rows = [
        ("operations_x.csv", 1, "\ufeffa;b;c;d;e;f"),
        ("operations_x.csv", 2, '1;2;2024-07-01;12.50;RUB;"a;b ""q"""\r'),
        ("operations_x.csv", 3, "1;2;2024-7-1;12,50;RUB;x"),
        ("operations_x.csv", 4, "1;2;2024-02-31;n/a;RUB"),
        ("operations_x.csv", 5, ""),
        ("operations_x.csv", 6, "\r"),
        ("operations_x.csv", 7, ";2;2024-02-29;1;RUB;x;extra"),
        ("operations_x.csv", 8, "9;;2024-02-29;-3;;  spaced  "),
    ]
    lines = spark.createDataFrame(rows, "feed_file string, line_no int, line string")
    got = {r.line_no: tuple(r)[2:] for r in feeds.load_feed(lines, feeds.FEEDS["operations"]).collect()}
    assert got == {
        2: (1, 2, dt.date(2024, 7, 1), Decimal("12.50"), "RUB", 'a;b "q"'),
        3: (1, 2, None, None, "RUB", "x"),
        4: (1, 2, None, None, "RUB", None),
        7: (None, 2, dt.date(2024, 2, 29), Decimal("1.00"), "RUB", "x"),
        8: (9, None, dt.date(2024, 2, 29), Decimal("-3.00"), None, "  spaced  "),
    }
    faults = {r.line_no: r.reason for r in feeds.bad_lines(lines).collect()}
    assert faults == {3: "bad_value", 4: "field_count", 7: "field_count"}


def test_manifest_ingest_both_spellings(spark, odd_dir):
    for manifest_id in (1, 2):
        got = {r.table_name: (r.rows_loaded, r.partitions) for r in jobs.manifest_ingest(spark, odd_dir, manifest_id).collect()}
        assert set(got) == {"Operation", "Account", "Client", "Rate"}
        ops = jobs.operations_csv_load(spark, odd_dir)
        assert got["Operation"][0] == ops.count()
        assert got["Operation"][1] == ops.select("DateOp").distinct().count()


def test_manifest_unknown_table_fails(spark, odd_dir, tmp_path):
    text = feeds.manifest_json(jobs.T.read_table(spark, odd_dir, "load_manifest"), 1)
    tables = feeds.parse_manifest(text, str(tmp_path))
    assert {t.partition_by[0] for t in tables} == {"DateOp", "DateOpen", "RegisterDate", "RateDate"}
    with pytest.raises(KeyError):
        feeds.read_staged(spark, tables, "NoSuchTable")


def test_file_append_is_exactly_once(spark, odd_dir, tmp_path):
    staged = str(tmp_path / "staged")
    ops = jobs.T.operations(spark, odd_dir)
    lines = jobs.T.read_table(spark, odd_dir, "feed_lines")
    first_files = lines.filter(F.col("feed_file") < "operations_20240703")
    once = compare.spark_rows(feeds.append_operation_files(spark, ops, first_files, staged))
    # A stopped load: rows written but the ledger never extended.
    spark.read.parquet(staged + "/appended").limit(5).withColumn("load_id", F.lit("stopped")).write.mode(
        "append"
    ).partitionBy("DateOp").parquet(staged + "/appended")
    assert compare.spark_rows(feeds.staged_postings(spark, staged)) == once
    full = compare.spark_rows(feeds.append_operation_files(spark, ops, lines, staged))
    again = compare.spark_rows(feeds.append_operation_files(spark, ops, lines, staged))
    assert full == again
    parsed = feeds.load_feed(lines, feeds.FEEDS["operations"]).count()
    assert sum(full.values()) == ops.count() + parsed


def test_incremental_refresh_equals_full_rebuild_on_affected_days(spark, odd_dir):
    refreshed = jobs.incremental_mart_refresh(spark, odd_dir)
    days = [r[0] for r in refreshed.select("CutoffDate").distinct().collect()]
    full = jobs.corporate_payments(spark, odd_dir).filter(F.col("CutoffDate").isin(days))
    assert compare.spark_rows(refreshed) == compare.spark_rows(full)


def test_manifest_ingest_from_files_matches_feed_lines(spark, odd_dir, tmp_path):
    lines = jobs.T.read_table(spark, odd_dir, "feed_lines")
    landing = tmp_path / "landing"
    landing.mkdir()
    by_file = {}
    for r in lines.orderBy("feed_file", "line_no").collect():
        by_file.setdefault(r.feed_file, []).append(r.line)
    for name, texts in by_file.items():
        (landing / name).write_text("\n".join(texts) + "\n", encoding="utf-8")
    text = feeds.manifest_json(jobs.T.read_table(spark, odd_dir, "load_manifest"), 1)
    from_lines = feeds.parse_manifest(text, str(tmp_path / "a"))
    from_files = feeds.parse_manifest(text, str(tmp_path / "b"))
    want = {r.table_name: tuple(r) for r in feeds.ingest_manifest(spark, lines, from_lines).collect()}
    got = {r.table_name: tuple(r) for r in feeds.ingest_manifest_files(spark, from_files, str(tmp_path)).collect()}
    assert got == want
    for t in from_lines:
        a = compare.spark_rows(feeds.read_staged(spark, from_lines, t.name))
        b = compare.spark_rows(feeds.read_staged(spark, from_files, t.name))
        assert a == b, t.name


def test_manifest_locations_and_codecs(spark, odd_dir, tmp_path):
    import glob
    import os

    lines = jobs.T.read_table(spark, odd_dir, "feed_lines")
    for manifest_id, codec_mark in ((1, None), (2, ".snappy.")):
        base = tmp_path / f"m{manifest_id}"
        text = feeds.manifest_json(jobs.T.read_table(spark, odd_dir, "load_manifest"), manifest_id)
        tables = feeds.parse_manifest(text, str(base))
        feeds.ingest_manifest(spark, lines, tables).collect()
        for t in tables:
            assert "\\" not in t.location and t.location.endswith(f"/{t.name}.parquet")
            files = glob.glob(os.path.join(t.location, "*", "*.parquet"))
            assert files, t.location
            assert all(os.path.basename(os.path.dirname(f)).startswith(t.partition_by[0] + "=") for f in files)
            if codec_mark:
                assert all(codec_mark in os.path.basename(f) for f in files)
            else:
                assert not any(".snappy." in os.path.basename(f) for f in files)
    second = {t.name: t.location for t in feeds.parse_manifest(
        feeds.manifest_json(jobs.T.read_table(spark, odd_dir, "load_manifest"), 2), "/base")}
    assert second["Operation"] == "/base/staging/second/Operation.parquet"
    assert second["Rate"] == "/base/staging/parquet/Rate.parquet"


def test_manifest_schema_may_be_a_file(spark, odd_dir, tmp_path):
    import json

    from ledgermarts import schemas

    (tmp_path / "json").mkdir()
    (tmp_path / "json" / "Rates.json").write_text(schemas.RATES.json(), encoding="utf-8")
    manifest = {
        "defaultPathToWriteParquet": "staging",
        "tables": [{
            "name": "Rate", "path": "landing\\\\rates_*.csv", "schema": "json\\\\Rates.json", "sep": ";",
            "dateFormat": "yyyy-MM-dd", "partitionBy": ["RateDate"], "compressionMethod": "none", "pathToWrite": "",
        }],
    }
    tables = feeds.parse_manifest(json.dumps(manifest), str(tmp_path / "out"), spark, str(tmp_path))
    assert tables[0].schema == schemas.RATES
    lines = jobs.T.read_table(spark, odd_dir, "feed_lines")
    got = feeds.ingest_manifest(spark, lines, tables).first()
    assert got.rows_loaded == jobs.rates_csv_load(spark, odd_dir).count()


def test_random_lines_match_plain_python_parser(spark):
    import random

    rng = random.Random(11)
    spec = feeds.FEEDS["operations"]

    def field():
        kind = rng.choice(["int", "dec", "date", "text", "quoted", "empty"])
        if kind == "int":
            return str(rng.randint(-5, 10**13))
        if kind == "dec":
            return rng.choice(["12.50", "1", "-0.01", "12,50", "n/a", "1.5", "99999999999999.99"])
        if kind == "date":
            return rng.choice(["2024-07-01", "2024-02-29", "2023-02-29", "2024-7-1", "01.07.2024"])
        if kind == "text":
            return rng.choice(["аванс", "x y", " pad ", "a\\b"])
        if kind == "quoted":
            inner = rng.choice(["a;b", 'say ""hi""', "", ";", "ok"])
            return '"' + inner + '"'
        return ""

    # Made-up feed lines for the test.
    rows = [("operations_r.csv", 1, "header")]
    for i in range(2, 400):
        line = ";".join(field() for _ in range(rng.randint(1, 8)))
        rows.append(("operations_r.csv", i, line + rng.choice(["", "\r"])))
    lines = spark.createDataFrame(rows, "feed_file string, line_no int, line string")
    got = compare.spark_rows(feeds.load_feed(lines, spec))
    assert got == compare.rows_of(brute_force(rows, spec))
