"""Loading raw feeds: per-table parsing, quarantine, manifest ingest and exactly-once appends."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermarts import schemas
from ledgermarts.session import is_complete, path_exists
from ledgermarts.sources.delimited import line_faults, parse_feeds, parse_lines, read_delimited_files
from ledgermarts.sources.sinks import write_partitioned


@dataclass(frozen=True)
class FeedSpec:
    """How the files of one table are named and parsed."""

    prefix: str
    schema: StructType
    date_format: str
    sep: str = ";"


# The four feeds: file-name prefix, declared schema and date pattern.
FEEDS = {
    "operations": FeedSpec("operations_", schemas.OPERATIONS, "yyyy-MM-dd"),
    "accounts": FeedSpec("accounts_", schemas.ACCOUNTS, "yyyy-MM-dd"),
    "clients": FeedSpec("clients_", schemas.CLIENTS, "dd.MM.yyyy"),
    "rates": FeedSpec("rates_", schemas.RATES, "yyyy-MM-dd"),
}


def load_feed(feed_lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows of one feed, with feed_file and line_no naming the source line."""
    return parse_lines(feed_lines, spec.prefix, spec.schema, spec.date_format, spec.sep)


def bad_lines(feed_lines: DataFrame, specs=None) -> DataFrame:
    """Data lines that break their feed's schema, with the first reason found."""
    specs = list((specs or FEEDS).values())
    parts = [line_faults(feed_lines, s.prefix, s.schema, s.date_format, s.sep) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("reason").isNotNull())


def quarantine_feeds(feed_lines: DataFrame, out_dir: str, specs=None) -> tuple[dict[str, str], dict[str, int]]:
    """Write bad lines to a quarantine table and the passing lines of each feed to its own table.

    Every line is parsed once, into a stored table of all feeds that the others
    are taken from. Returns where each table lies and its rows, counted while writing.
    """
    specs = specs or FEEDS
    spark = feed_lines.sparkSession
    parsed_path = f"{out_dir}/parsed"
    parsed = parse_feeds(feed_lines, {name: (s.prefix, s.schema, s.date_format, s.sep) for name, s in specs.items()})
    write_partitioned(parsed, parsed_path, ["feed"])
    stored = spark.read.schema(parsed.schema).parquet(parsed_path)
    tables = {"quarantine": stored.filter("reason IS NOT NULL").select("feed_file", "line_no", "reason")}
    for name in specs:
        tables[name] = stored.filter((F.col("feed") == name) & F.col("reason").isNull()).select("feed_file", "line_no", f"{name}.*")
    paths = {name: f"{out_dir}/{name}" for name in tables}
    return paths, {name: write_partitioned(rows, paths[name], [])[0] for name, rows in tables.items()}


# ---------------------------------------------------------------- manifests


@dataclass(frozen=True)
class ManifestTable:
    """One manifest entry: where its files are, how to parse them and where to store them."""

    name: str
    path: str
    prefix: str
    schema: StructType
    sep: str
    date_format: str
    partition_by: list[str]
    codec: str
    location: str


def _slashes(path: str) -> str:
    return path.replace("\\", "/")


def load_schema(spark: SparkSession, path: str) -> StructType:
    """A schema stored as Spark JSON in a (small) text file on any Spark-readable storage."""
    rows = spark.read.text(path, wholetext=True).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one schema file at {path}")
    return StructType.fromJson(json.loads(rows[0][0]))


def parse_manifest(
    manifest_json: str, base_dir: str, spark: SparkSession | None = None, schema_root: str | None = None
) -> list[ManifestTable]:
    """Read a load manifest; relative locations resolve under ``base_dir``.

    The partition key list may be spelled ``partitionBy`` or
    ``partitionByField``. A blank ``pathToWrite`` falls back to the
    manifest's default folder. A table's ``schema`` is either a Spark JSON
    schema object or the path of a file holding one (relative paths resolve
    under ``schema_root``; reading it needs ``spark``).
    """
    doc = json.loads(manifest_json)
    default_root = _slashes(doc.get("defaultPathToWriteParquet", "") or "")
    out = []
    for t in doc["tables"]:
        root = _slashes(t.get("pathToWrite") or "").strip() or default_root
        if not root.startswith("/") and "://" not in root:
            root = f"{base_dir.rstrip('/')}/{root}"
        pattern = _slashes(t["path"]).rsplit("/", 1)[-1]
        keys = t.get("partitionBy") or t.get("partitionByField") or []
        out.append(
            ManifestTable(
                name=t["name"],
                path=_slashes(t["path"]),
                prefix=pattern.split("*", 1)[0],
                schema=_table_schema(t["schema"], spark, schema_root),
                sep=t.get("sep") or ";",
                date_format=t.get("dateFormat") or "yyyy-MM-dd",
                partition_by=list(keys),
                codec=(t.get("compressionMethod") or "none"),
                location=f"{root.rstrip('/')}/{t['name']}.parquet",
            )
        )
    return out


def _table_schema(spec, spark: SparkSession | None, schema_root: str | None) -> StructType:
    if isinstance(spec, dict):
        return StructType.fromJson(spec)
    if spark is None:
        raise ValueError("a schema given as a file path needs a Spark session to read it")
    path = _slashes(spec)
    if schema_root and not path.startswith("/") and "://" not in path:
        path = f"{schema_root.rstrip('/')}/{path}"
    return load_schema(spark, path)


def manifest_json(load_manifest: DataFrame, manifest_id: int) -> str:
    """The JSON text of one manifest (a single small row)."""
    rows = load_manifest.filter(F.col("manifest_id") == manifest_id).select("manifest_json").limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"manifest {manifest_id} not found")
    return rows[0][0]


def ingest_manifest(
    spark: SparkSession, feed_lines: DataFrame, tables: list[ManifestTable]
) -> DataFrame:
    """Load every manifest table from its feed lines into typed, partitioned Parquet."""

    def rows_of(t: ManifestTable) -> DataFrame:
        return parse_lines(feed_lines, t.prefix, t.schema, t.date_format, t.sep)

    return _ingest(spark, tables, rows_of)


def ingest_manifest_files(spark: SparkSession, tables: list[ManifestTable], landing_root: str) -> DataFrame:
    """Load every manifest table from the delimited files its path pattern names under ``landing_root``."""

    def rows_of(t: ManifestTable) -> DataFrame:
        pattern = t.path if t.path.startswith("/") or "://" in t.path else f"{landing_root.rstrip('/')}/{t.path}"
        return read_delimited_files(spark, pattern, t.schema, t.date_format, t.sep)

    return _ingest(spark, tables, rows_of)


def _ingest(spark: SparkSession, tables: list[ManifestTable], rows_of) -> DataFrame:
    """Write each table's typed rows, overwriting, and report on them.

    Each table is overwritten whole, so a rerun (also after a stop midway)
    leaves the same tables. Returns per table the rows loaded and the number
    of partition values, both counted while writing.
    """
    found = []
    for t in tables:
        rows, partitions = write_partitioned(rows_of(t).select(*t.schema.names), t.location, t.partition_by, codec=t.codec)
        found.append((t.name, rows, partitions))
    return spark.createDataFrame(found, "table_name string, rows_loaded bigint, partitions bigint")


def read_staged(spark: SparkSession, tables: list[ManifestTable], name: str) -> DataFrame:
    """Read a staged table by its manifest name with the declared schema and column order."""
    for t in tables:
        if t.name == name:
            return spark.read.schema(t.schema).parquet(t.location).select(*t.schema.names)
    raise KeyError(f"table {name!r} is not in the manifest")


# ---------------------------------------------------------------- appends


def staged_postings(spark: SparkSession, staged_dir: str) -> DataFrame:
    """The staged postings: the base rows plus every committed file append.

    Appended rows carry the id of the load that wrote them; only loads
    recorded in the ledger count, so rows of a load stopped before its
    commit stay invisible and its files are loaded again next time.
    """
    cols = schemas.OPERATIONS.names
    base = spark.read.schema(schemas.OPERATIONS).parquet(f"{staged_dir}/base").select(
        *cols, F.lit(None).cast("string").alias("source_file")
    )
    ledger_path = f"{staged_dir}/ledger"
    appended_path = f"{staged_dir}/appended"
    if not (path_exists(spark, ledger_path) and path_exists(spark, appended_path)):
        return base
    ledger = spark.read.parquet(ledger_path).select("feed_file", "load_id")
    appended = spark.read.parquet(appended_path)
    committed = appended.join(
        ledger.withColumnRenamed("feed_file", "source_file"), ["source_file", "load_id"], "left_semi"
    )
    return base.unionByName(committed.select(*cols, "source_file"))


def append_operation_files(
    spark: SparkSession, operations: DataFrame, feed_lines: DataFrame, staged_dir: str
) -> DataFrame:
    """Append operation feed files to the staged postings, each file at most once.

    The base postings are written once; a base without its success marker was
    stopped on the way and is written again. New files are those without a ledger
    entry; their parsed rows are appended under a fresh load id and
    partitioned by DateOp, and only then is the ledger extended. Rerunning,
    or restarting after a stop, gives exactly the result of one run.
    """
    base_path = f"{staged_dir}/base"
    if not is_complete(spark, base_path):
        write_partitioned(operations.select(*schemas.OPERATIONS.names), base_path, ["DateOp"], mode="overwrite")
    ledger_path = f"{staged_dir}/ledger"
    if path_exists(spark, ledger_path):
        done = spark.read.parquet(ledger_path).select("feed_file")
    else:
        done = spark.createDataFrame([], "feed_file string")
    spec = FEEDS["operations"]
    candidates = feed_lines.filter(F.col("feed_file").startswith(spec.prefix))
    new_lines = candidates.join(done, "feed_file", "left_anti")
    if not new_lines.isEmpty():
        load_id = uuid.uuid4().hex
        rows = load_feed(new_lines, spec).select(
            *schemas.OPERATIONS.names,
            F.col("feed_file").alias("source_file"),
            F.lit(load_id).alias("load_id"),
        )
        write_partitioned(rows, f"{staged_dir}/appended", ["DateOp"], mode="append")
        ledger_rows = new_lines.select("feed_file").distinct().withColumn("load_id", F.lit(load_id))
        ledger_rows.write.mode("append").parquet(ledger_path)
    return staged_postings(spark, staged_dir)
