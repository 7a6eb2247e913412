"""Runnable jobs: each takes a SparkSession and the folder of staged tables.

Every job reads the whole input tables from ``<tables_dir>/<name>.parquet``
and returns its result as a DataFrame. Jobs that must store tables write them
under a fresh folder of the session's shared storage (see
``ledgermarts.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermarts import schemas
from ledgermarts.operators import graph, latest
from ledgermarts.operators import masks as mask_ops
from ledgermarts.operators import measures as meas
from ledgermarts.operators import rates as rate_ops
from ledgermarts.plans import deliveries, feeds, flows, marts, models, previews, published, quality, returns, sketches, sql
from ledgermarts.session import new_run_dir
from ledgermarts.sources import tables as T
from ledgermarts.sources.sinks import write_partitioned


def _masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_ops.mask_table(T.mask_lists(spark, tables_dir))


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meas.enriched_legs(
        T.operations(spark, tables_dir),
        T.rates(spark, tables_dir),
        T.accounts(spark, tables_dir),
        T.clients(spark, tables_dir),
        _masks(spark, tables_dir),
    )


# ---------------------------------------------------------------- rates


def asof_rate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting with the latest quote of its currency on or before its date."""
    ops = T.operations(spark, tables_dir).drop("ReceivedAt")
    return rate_ops.asof_rate_join(ops, T.rates(spark, tables_dir))


def latest_rate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting with its currency's newest quote, whatever the posting date."""
    ops = T.operations(spark, tables_dir).drop("ReceivedAt")
    return rate_ops.latest_rate_join(ops, T.rates(spark, tables_dir))


def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote row dated on its currency's latest quote date."""
    return rate_ops.latest_quotes(T.rates(spark, tables_dir))


def rate_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency, the rate in force from each quote date until the next."""
    return rate_ops.validity_periods(T.rates(spark, tables_dir))


def rate_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency days quoted with more than one different rate."""
    return rate_ops.rate_ties(T.rates(spark, tables_dir))


def converted_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed amount times as-of rate per payer, payee, day, currency and comment."""
    return meas.converted_amounts(asof_rate_join(spark, tables_dir))


# ---------------------------------------------------------------- measures


def payment_amt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outgoing money per payer account in national currency."""
    return meas.daily_side_amount(_converted(spark, tables_dir), "AccountDB", "PmtAmt")


def enrollment_amt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily incoming money per payee account in national currency."""
    return meas.daily_side_amount(_converted(spark, tables_dir), "AccountCR", "EnrAmt")


def tax_amt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outgoing money sent to payee accounts of the tax class."""
    payees = meas.accounts_of_class(T.accounts(spark, tables_dir), meas.TAX_CLASS_PREFIX)
    return meas.daily_side_amount(meas.paid_with(_converted(spark, tables_dir), "AccountCR", payees), "AccountDB", "TaxAmt")


def clear_amt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily incoming money received from payer accounts of the clearing class."""
    payers = meas.accounts_of_class(T.accounts(spark, tables_dir), meas.CLEAR_CLASS_PREFIX)
    return meas.daily_side_amount(meas.paid_with(_converted(spark, tables_dir), "AccountDB", payers), "AccountCR", "ClearAmt")


def cars_amt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outgoing money whose comment matches no vehicle mask (the mart's inverted measure)."""
    other = mask_ops.mask_anti_join(_converted(spark, tables_dir), _masks(spark, tables_dir), mask_ops.VEHICLE_LIST)
    return meas.daily_side_amount(other, "AccountDB", "CarsAmt")


def food_amt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily incoming money whose comment matches a food mask."""
    food = mask_ops.mask_semi_join(_converted(spark, tables_dir), _masks(spark, tables_dir), mask_ops.FOOD_LIST)
    return meas.daily_side_amount(food, "AccountCR", "FoodAmt")


def individual_amt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outgoing money sent to accounts owned by individuals."""
    payees = meas.accounts_of_individuals(T.accounts(spark, tables_dir), T.clients(spark, tables_dir))
    return meas.daily_side_amount(meas.paid_with(_converted(spark, tables_dir), "AccountCR", payees), "AccountDB", "FLAmt")


def vehicle_payments_amt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outgoing money whose comment does match a vehicle mask."""
    vehicles = mask_ops.mask_semi_join(_converted(spark, tables_dir), _masks(spark, tables_dir), mask_ops.VEHICLE_LIST)
    return meas.daily_side_amount(vehicles, "AccountDB", "VehicleAmt")


# ---------------------------------------------------------------- masks


def mask_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mask table, store it partitioned by list and read it back."""
    out = new_run_dir(spark, "mask_table") + "/mask_table"
    write_partitioned(_masks(spark, tables_dir), out, ["list_num"])
    return spark.read.parquet(out).select("list_num", "position", "mask_string", "id")


def invalid_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mask entries with a bad escape, a missing % wrapper or an earlier duplicate."""
    return mask_ops.invalid_masks(T.mask_lists(spark, tables_dir))


def mask_semi_join(spark: SparkSession, tables_dir: str, list_num: int = mask_ops.FOOD_LIST) -> DataFrame:
    """Postings whose comment matches at least one mask of the list."""
    return mask_ops.mask_semi_join(T.operations(spark, tables_dir), _masks(spark, tables_dir), list_num)


def mask_anti_join(spark: SparkSession, tables_dir: str, list_num: int = mask_ops.VEHICLE_LIST) -> DataFrame:
    """Postings whose comment matches no mask of the list, NULL comments included."""
    return mask_ops.mask_anti_join(T.operations(spark, tables_dir), _masks(spark, tables_dir), list_num)


def comment_list_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct comment with its match against both lists and its posting count."""
    counts = T.operations(spark, tables_dir).groupBy("Comment").agg(F.count(F.lit(1)).alias("postings"))
    flags = {"in_list1": mask_ops.VEHICLE_LIST, "in_list2": mask_ops.FOOD_LIST}
    return mask_ops.with_mask_flags(counts, _masks(spark, tables_dir), flags).select("Comment", *flags, "postings")


def mask_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mask: postings and distinct comments it matches, masks without hits included."""
    return mask_ops.mask_hit_counts(T.operations(spark, tables_dir), _masks(spark, tables_dir))


def missed_mask_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments a mask list misses only by letter case, look-alike letters or split accents."""
    return mask_ops.missed_mask_matches(T.operations(spark, tables_dir), _masks(spark, tables_dir))


def mask_change_preview(spark: SparkSession, tables_dir: str, add=((1, "%трактор%"),), drop=((2, "%мук%"),)) -> DataFrame:
    """Cells of the payments mart that adding and dropping masks would alter, with both values."""
    masks = _masks(spark, tables_dir)
    changed = previews.changed_masks(masks, list(add), list(drop))
    return previews.mask_change_preview(T.operations(spark, tables_dir), T.rates(spark, tables_dir), masks, changed)


# ---------------------------------------------------------------- marts


def corporate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payments mart over the whole input."""
    return marts.corporate_payments(
        T.operations(spark, tables_dir),
        T.rates(spark, tables_dir),
        T.accounts(spark, tables_dir),
        T.clients(spark, tables_dir),
        _masks(spark, tables_dir),
    )


def corporate_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily account mart over the whole input."""
    return marts.corporate_account(
        corporate_payments(spark, tables_dir), T.accounts(spark, tables_dir), T.clients(spark, tables_dir)
    )


def corporate_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily client mart over the whole input."""
    return marts.corporate_info(corporate_account(spark, tables_dir), T.clients(spark, tables_dir))


def corporate_payments_account_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and sums of the payments mart if its measures were joined by account alone."""
    return marts.payments_joined_by_account(
        T.operations(spark, tables_dir),
        T.rates(spark, tables_dir),
        T.accounts(spark, tables_dir),
        T.clients(spark, tables_dir),
        _masks(spark, tables_dir),
    )


def payments_first_50(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first rows of the payments mart in account order."""
    return marts.first_rows(corporate_payments(spark, tables_dir), n)


def mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the mask table and all three marts; return the stored client mart."""
    out = new_run_dir(spark, "mart_build")
    paths = marts.build_marts(
        spark,
        T.operations(spark, tables_dir),
        T.rates(spark, tables_dir),
        T.accounts(spark, tables_dir),
        T.clients(spark, tables_dir),
        T.mask_lists(spark, tables_dir),
        out,
    )
    return marts.read_mart(spark, paths["corporate_info"], schemas.CORPORATE_INFO)


DEFAULT_REFRESH_SINCE = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def incremental_mart_refresh(spark: SparkSession, tables_dir: str, since=DEFAULT_REFRESH_SINCE) -> DataFrame:
    """Store the payments mart, then refresh only the days touched by postings received since ``since``."""
    out = new_run_dir(spark, "incremental_mart_refresh") + "/corporate_payments"
    ops = T.operations(spark, tables_dir)
    args = (T.rates(spark, tables_dir), T.accounts(spark, tables_dir), T.clients(spark, tables_dir))
    masks = _masks(spark, tables_dir)
    cutoff = since.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") + "+00:00"
    received_before = ops.filter(F.col("ReceivedAt") < F.lit(cutoff).cast("timestamp"))
    write_partitioned(marts.corporate_payments(received_before, *args, masks), out, ["CutoffDate"])
    return marts.refresh_payments(spark, ops, *args, masks, out, cutoff)


# ---------------------------------------------------------------- flows


def _converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    ops = T.operations(spark, tables_dir).select(*rate_ops.POSTING_COLUMNS)
    return meas.converted_postings(ops, T.rates(spark, tables_dir))


def daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in, out and net per account and day, days with only incoming money included."""
    return flows.daily_net_flow(_converted(spark, tables_dir))


def client_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in and out per client and day across all of the client's accounts."""
    return flows.client_daily_flows(_converted(spark, tables_dir), T.accounts(spark, tables_dir))


def client_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per client: opening balance, money in and out, closing balance."""
    return flows.client_monthly_statement(_converted(spark, tables_dir), T.accounts(spark, tables_dir))


def transit_accounts(spark: SparkSession, tables_dir: str, hold_days: int = 2) -> DataFrame:
    """Per account, how much of its incoming money left again within ``hold_days`` days."""
    return flows.transit_accounts(_converted(spark, tables_dir), hold_days)


def returned_money(spark: SparkSession, tables_dir: str, max_days: int = 7, max_transfers: int = returns.LONGEST) -> DataFrame:
    """Transfers whose money returns to the payer within ``max_days`` days, through up to ``max_transfers`` transfers."""
    return returns.returned_money(_converted(spark, tables_dir), max_days, max_transfers)


def monthly_client_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client mart rolled up to calendar months."""
    return flows.monthly_client_totals(corporate_info(spark, tables_dir))


def currency_exposure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume per posting currency, original and converted."""
    return flows.currency_exposure_daily(asof_rate_join(spark, tables_dir))


def top_payees_per_account(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each payer's top payees by converted money over the whole period."""
    return flows.top_payees(_converted(spark, tables_dir), k)


def latest_per_group(spark: SparkSession, tables_dir: str, table: str = "operations", keys=("AccountDB", "AccountCR"), order: str = "DateOp") -> DataFrame:
    """Each group's latest rows of any staged table; by default the latest postings between each payer and payee."""
    return latest.latest_per_group(T.read_table(spark, tables_dir, table), list(keys), order)


def self_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that pay themselves."""
    return flows.self_transfers(T.operations(spark, tables_dir))


def client_transfer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted money per paying and receiving client."""
    return flows.client_transfer_edges(converted_amounts(spark, tables_dir), T.accounts(spark, tables_dir))


def daily_flows_by_client_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outgoing money split by the paying client's type."""
    return flows.daily_flows_by_client_type(
        converted_amounts(spark, tables_dir), T.accounts(spark, tables_dir), T.clients(spark, tables_dir)
    )


# ---------------------------------------------------------------- quality


def unconverted_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings the rate join drops, with the reason, stored as a quarantine table."""
    out = new_run_dir(spark, "unconverted_operations") + "/quarantine"
    dropped = quality.unconverted_operations(T.operations(spark, tables_dir), T.rates(spark, tables_dir))
    dropped.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def referential_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account and client ids referred to but missing from the registers."""
    return quality.referential_gaps(
        T.operations(spark, tables_dir), T.accounts(spark, tables_dir), T.clients(spark, tables_dir)
    )


def duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings that arrive more than once with identical content."""
    return quality.duplicate_postings(T.operations(spark, tables_dir))


def rate_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the quotes used for conversion, per currency."""
    return quality.rate_staleness(asof_rate_join(spark, tables_dir))


def late_operations_report(spark: SparkSession, tables_dir: str, lag_days: int = 2) -> DataFrame:
    """Per value date, how many postings arrived late and how late."""
    return quality.late_operations_report(T.operations(spark, tables_dir), lag_days)


def account_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: first and last active day and postings sent and received."""
    return quality.account_activity_span(T.operations(spark, tables_dir))


def overflowed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments-mart cells that are NULL because the daily sum overflowed."""
    return quality.overflowed_measures(marts.daily_measure_sums(_legs(spark, tables_dir)))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how much money reaches the client mart and how much falls out, by reason."""
    return quality.mart_reconciliation(_converted(spark, tables_dir), T.accounts(spark, tables_dir), T.clients(spark, tables_dir))


def client_restatements(spark: SparkSession, tables_dir: str, lag_days: int = 2) -> DataFrame:
    """Client-day totals that late postings changed after the first report."""
    return quality.client_restatements(
        T.operations(spark, tables_dir),
        T.rates(spark, tables_dir),
        T.accounts(spark, tables_dir),
        T.clients(spark, tables_dir),
        lag_days,
    )


# ---------------------------------------------------------------- sketches


def approx_distinct_payees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct payees per payer and month."""
    return sketches.approx_distinct_payees(T.operations(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and tail amounts per currency."""
    return sketches.approx_amount_quantiles(T.operations(spark, tables_dir))


def frequent_comments(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent payment comments."""
    return sketches.frequent_comments(T.operations(spark, tables_dir), k)


# ---------------------------------------------------------------- feeds


def _feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, "feed_lines")


def operations_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posting rows parsed from the raw operation feed files."""
    return feeds.load_feed(_feed_lines(spark, tables_dir), feeds.FEEDS["operations"])


def accounts_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account rows parsed from the raw account register files."""
    return feeds.load_feed(_feed_lines(spark, tables_dir), feeds.FEEDS["accounts"])


def clients_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed client rows parsed from the raw client register files (day-first dates)."""
    return feeds.load_feed(_feed_lines(spark, tables_dir), feeds.FEEDS["clients"])


def rates_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quote rows parsed from the raw exchange-rate files."""
    return feeds.load_feed(_feed_lines(spark, tables_dir), feeds.FEEDS["rates"])


def feed_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine feed lines that break their schema; load the passing ones separately."""
    out = new_run_dir(spark, "feed_bad_lines")
    paths, _ = feeds.quarantine_feeds(_feed_lines(spark, tables_dir), out)
    return spark.read.parquet(paths["quarantine"]).select("feed_file", "line_no", "reason")


def manifest_ingest(spark: SparkSession, tables_dir: str, manifest_id: int = 1) -> DataFrame:
    """Load every table of a manifest from the raw feed files into partitioned Parquet."""
    base = new_run_dir(spark, "manifest_ingest")
    text = feeds.manifest_json(T.read_table(spark, tables_dir, "load_manifest"), manifest_id)
    return feeds.ingest_manifest(spark, _feed_lines(spark, tables_dir), feeds.parse_manifest(text, base))


def _export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.as_feed(T.read_table(spark, tables_dir, "export_lines"))


def client_register_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each client's details over repeated deliveries of the register."""
    return deliveries.client_register_history(_export_lines(spark, tables_dir))


def marts_from_files(spark: SparkSession, tables_dir: str, manifest_id: int = 1) -> DataFrame:
    """From raw delivered files to the stored marts; returns the client mart."""
    out = new_run_dir(spark, "marts_from_files")
    text = feeds.manifest_json(T.read_table(spark, tables_dir, "load_manifest"), manifest_id)
    tables = feeds.parse_manifest(text, f"{out}/staged")
    paths = deliveries.marts_from_files(spark, _export_lines(spark, tables_dir), tables, T.mask_lists(spark, tables_dir), f"{out}/marts")
    return marts.read_mart(spark, paths["corporate_info"], schemas.CORPORATE_INFO)


def operations_file_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new operation files to the staged postings exactly once per file."""
    staged = new_run_dir(spark, "operations_file_append")
    ops = T.operations(spark, tables_dir)
    return feeds.append_operation_files(spark, ops, _feed_lines(spark, tables_dir), staged)


# ---------------------------------------------------------------- network, models, SQL steps


def _pair_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        T.operations(spark, tables_dir)
        .filter(F.col("AccountDB").isNotNull() & F.col("AccountCR").isNotNull())
        .select(F.col("AccountDB").alias("src"), F.col("AccountCR").alias("dst"))
    )


def payment_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the payment network, labelled by their smallest account id."""
    return graph.connected_components(_pair_edges(spark, tables_dir).distinct())


def account_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of accounts, links weighted by the number of postings between them."""
    edges = (
        _pair_edges(spark, tables_dir)
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return graph.pagerank(edges)


def comment_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food-payment classifier learned from comments labelled by the food mask list."""
    return models.comment_category_model(T.operations(spark, tables_dir), _masks(spark, tables_dir))


def payment_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings scored by how unusual amount, payee and weekday are for the paying account."""
    return models.payment_anomaly_scores(_converted(spark, tables_dir), T.accounts(spark, tables_dir))


def sql_steps(spark: SparkSession, tables_dir: str, steps: list[tuple[str, str]] | None = None) -> DataFrame:
    """Run chained SQL steps over the staged tables; by default the packaged daily-totals chain."""
    names = ["operations", "rates", "accounts", "client_register", "mask_lists"]
    tables = {n: T.read_table(spark, tables_dir, n) for n in names}
    return sql.run_sql_steps(spark, tables, steps or sql.default_steps())


def account_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running balance per account and active day from converted postings."""
    return flows.account_daily_balance(_converted(spark, tables_dir))


def dormant_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered accounts without any posting."""
    return quality.dormant_accounts(T.operations(spark, tables_dir), T.accounts(spark, tables_dir))


def payee_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer and month, the share of outgoing money taken by the largest payee."""
    return flows.payee_concentration(_converted(spark, tables_dir))


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the staged tables and the three marts as temporary views.

    Nothing runs until a query uses a view, e.g.
    ``spark.sql("SELECT * FROM corporate_info WHERE ClientId = 42")``.
    """
    names = ["operations", "rates", "accounts", "client_register", "mask_lists"]
    tables = {n: T.read_table(spark, tables_dir, n) for n in names}
    payments = marts.corporate_payments(
        tables["operations"], tables["rates"], tables["accounts"], tables["client_register"],
        mask_ops.mask_table(tables["mask_lists"]),
    )
    account_mart = marts.corporate_account(payments, tables["accounts"], tables["client_register"])
    views = {
        "corporate_payments": payments,
        "corporate_account": account_mart,
        "corporate_info": marts.corporate_info(account_mart, tables["client_register"]),
    }
    return sql.register_views(spark, tables, views)


def mart_refresh(spark: SparkSession, tables_dir: str, since=DEFAULT_REFRESH_SINCE) -> DataFrame:
    """Store all three marts as of ``since``, then add the postings received later to their stored sums.

    Returns the client-mart rows of the days that later postings belong to.
    """
    out = new_run_dir(spark, "mart_refresh")
    ops = T.operations(spark, tables_dir)
    args = (ops, T.rates(spark, tables_dir), T.accounts(spark, tables_dir), T.clients(spark, tables_dir), _masks(spark, tables_dir), out)
    cutoff = since.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") + "+00:00"
    published.update_marts(spark, *args, cutoff)
    edition, _ = published.update_marts(spark, *args, "9999-01-01 00:00:00+00:00")
    days = marts.affected_days(ops, cutoff).withColumnRenamed("DateOp", "CutoffDate")
    stored = published.read_published(spark, out, "corporate_info", edition)
    return stored.join(days, "CutoffDate", "left_semi").select(*schemas.CORPORATE_INFO.names)


def currency_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running currency positions per account, revalued at each day's rate."""
    return flows.currency_positions(asof_rate_join(spark, tables_dir))
