"""Money-flow views over converted postings: per account, client, currency and type.

Heavy inputs are aggregated to one row per account and day (or per payer and
payee) before they meet a register, so a join sees far fewer rows than there
are postings and a hot account is already reduced to one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermarts.functions.money import round_cents, to_money
from ledgermarts.operators.measures import legs
from ledgermarts.sources.tables import unique_accounts, unique_clients


def account_day_flows(converted: DataFrame) -> DataFrame:
    """Unrounded outgoing and incoming sums per account (NULL included) and day."""
    leg_rows = legs(converted.select("AccountDB", "AccountCR", "DateOp", "value"), keep=["DateOp", "value"])
    return leg_rows.groupBy("AccountID", "DateOp").agg(
        F.sum(F.when(F.col("is_out"), F.col("value"))).alias("out_raw"),
        F.sum(F.when(~F.col("is_out"), F.col("value"))).alias("in_raw"),
    )


def daily_net_flow(converted: DataFrame) -> DataFrame:
    """Money in, money out and net flow per known-id account and day."""
    flows = account_day_flows(converted).filter(F.col("AccountID").isNotNull())
    zero = F.lit(0).cast("decimal(38,4)")
    return flows.select(
        "AccountID",
        "DateOp",
        to_money(F.col("out_raw")).alias("out_amt"),
        to_money(F.col("in_raw")).alias("in_amt"),
        to_money(F.coalesce(F.col("in_raw"), zero) - F.coalesce(F.col("out_raw"), zero)).alias("net_amt"),
    )


def owners(accounts: DataFrame) -> DataFrame:
    """Account to owning client, for accounts that have an owner."""
    return unique_accounts(accounts).filter(F.col("ClientId").isNotNull()).select("AccountID", "ClientId")


def client_daily_flows(converted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Money in and out per client and day across the client's accounts."""
    flows = account_day_flows(converted).filter(F.col("AccountID").isNotNull())
    return (
        flows.join(owners(accounts), "AccountID")
        .groupBy("ClientId", "DateOp")
        .agg(F.sum("out_raw").alias("out_raw"), F.sum("in_raw").alias("in_raw"))
        .select(
            "ClientId",
            "DateOp",
            to_money(F.col("out_raw")).alias("out_amt"),
            to_money(F.col("in_raw")).alias("in_amt"),
        )
    )


def client_monthly_statement(converted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per client and month: opening balance, money in, money out and closing balance.

    Daily sums are rounded before they are added up. The running balance sees
    one row per client and month.
    """
    days = (
        account_day_flows(converted)
        .filter(F.col("AccountID").isNotNull())
        .join(owners(accounts), "AccountID")
        .groupBy("ClientId", "DateOp")
        .agg(*[F.coalesce(round_cents(F.sum(f"{side}_raw")), F.lit(0).cast("decimal(38,2)")).alias(side) for side in ("in", "out")])
    )
    months = days.groupBy("ClientId", F.trunc("DateOp", "month").alias("month")).agg(
        round_cents(F.sum("in")).alias("in_amt"), round_cents(F.sum("out")).alias("out_amt")
    )
    net = F.col("in_amt") - F.col("out_amt")
    closing = F.sum(net).over(Window.partitionBy("ClientId").orderBy("month"))
    return months.withColumn("closing", closing).select(
        "ClientId",
        "month",
        round_cents(F.col("closing") - net).alias("opening_balance"),
        "in_amt",
        "out_amt",
        round_cents(F.col("closing")).alias("closing_balance"),
    )


def monthly_client_totals(client_mart: DataFrame) -> DataFrame:
    """The daily client mart rolled up to calendar months."""
    return client_mart.groupBy("ClientId", F.trunc("CutoffDate", "month").alias("month")).agg(
        F.sum("TotalAmt").alias("TotalAmt"), F.count(F.lit(1)).alias("days")
    )


def currency_exposure_daily(asof_rows: DataFrame) -> DataFrame:
    """Daily volume per posting currency, original and converted."""
    return asof_rows.groupBy("Currency", "DateOp").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("Amount").alias("amount_sum"),
        round_cents(F.sum(F.col("Amount") * F.col("Rate"))).alias("converted_sum"),
    )


def top_payees(converted: DataFrame, k: int = 5) -> DataFrame:
    """Each payer's top ``k`` payees by total converted money, ties to the smaller payee id.

    The filter on the row number lets Spark cut each payer to ``k`` rows in
    every task before the shuffle, so a payer with millions of payees never
    gathers them in one place.
    """
    pairs = (
        converted.filter(
            F.col("AccountDB").isNotNull() & F.col("AccountCR").isNotNull() & F.col("value").isNotNull()
        )
        .groupBy("AccountDB", "AccountCR")
        .agg(F.sum("value").alias("total"))
    )
    w = Window.partitionBy("AccountDB").orderBy(F.col("total").desc(), F.col("AccountCR").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("AccountDB", "rank", "AccountCR", round_cents(F.col("total")).alias("total"))
    )


def self_transfers(postings: DataFrame) -> DataFrame:
    """Accounts paying themselves: postings and first and last day."""
    return (
        postings.filter(F.col("AccountDB").isNotNull() & (F.col("AccountDB") == F.col("AccountCR")))
        .groupBy(F.col("AccountDB").alias("AccountID"))
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.min("DateOp").alias("first_date"),
            F.max("DateOp").alias("last_date"),
        )
    )


def client_transfer_edges(converted_groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Total converted money per paying client and receiving client.

    ``converted_groups`` are the rows of converted_amounts; postings counts them.
    """
    pairs = converted_groups.groupBy("AccountDB", "AccountCR").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("AmtInNatRate").alias("total")
    )
    own = owners(accounts)
    payer = own.select(F.col("AccountID").alias("AccountDB"), F.col("ClientId").alias("payer_client"))
    payee = own.select(F.col("AccountID").alias("AccountCR"), F.col("ClientId").alias("payee_client"))
    return (
        pairs.join(payer, "AccountDB")
        .join(payee, "AccountCR")
        .groupBy("payer_client", "payee_client")
        .agg(F.sum("postings").alias("postings"), round_cents(F.sum("total")).alias("total"))
    )


def daily_flows_by_client_type(
    converted_groups: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Daily outgoing money by the paying client's type, as stored."""
    per_payer = converted_groups.groupBy("AccountDB", "DateOp").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("AmtInNatRate").alias("total")
    )
    types = (
        owners(accounts)
        .join(unique_clients(clients).select("ClientId", "Type"), "ClientId")
        .select(F.col("AccountID").alias("AccountDB"), F.col("Type").alias("payer_type"))
    )
    return (
        per_payer.join(types, "AccountDB", "left")
        .groupBy("DateOp", "payer_type")
        .agg(F.sum("postings").alias("postings"), round_cents(F.sum("total")).alias("total"))
    )


def account_daily_balance(converted: DataFrame) -> DataFrame:
    """Running balance per account: net money in minus out, summed over all days up to each day.

    The window holds one row per account and active day, so even the busiest
    account contributes only as many rows as it has days.
    """
    flows = account_day_flows(converted).filter(F.col("AccountID").isNotNull())
    zero = F.lit(0).cast("decimal(38,4)")
    net = F.coalesce(F.col("in_raw"), zero) - F.coalesce(F.col("out_raw"), zero)
    w = Window.partitionBy("AccountID").orderBy("DateOp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flows.select("AccountID", "DateOp", net.alias("net_raw")).select(
        "AccountID",
        "DateOp",
        to_money(F.col("net_raw")).alias("net_amt"),
        round_cents(F.sum("net_raw").over(w)).alias("balance"),
    )


def payee_concentration(converted: DataFrame) -> DataFrame:
    """Per payer and month: total converted money sent, payees, and the largest payee's share.

    Two aggregations with map-side combining: money per payer, month and
    payee, then per payer and month the total and the largest payee (ties to
    the smaller payee id). No payer's payees are ever gathered in one place.
    """
    month = F.trunc("DateOp", "month").alias("month")
    pairs = (
        converted.filter(
            F.col("AccountDB").isNotNull() & F.col("AccountCR").isNotNull() & F.col("value").isNotNull()
        )
        .groupBy("AccountDB", month, "AccountCR")
        .agg(F.sum("value").alias("pair_total"))
    )
    top = F.max(F.struct(F.col("pair_total"), (-F.col("AccountCR")).alias("neg_payee")))
    per_payer = pairs.groupBy("AccountDB", "month").agg(
        F.sum("pair_total").alias("total_raw"), F.count(F.lit(1)).alias("payees"), top.alias("top")
    )
    share = F.when(
        F.col("total_raw") != 0, F.col("top.pair_total").cast("double") / F.col("total_raw").cast("double")
    )
    return per_payer.select(
        "AccountDB",
        "month",
        "payees",
        round_cents(F.col("total_raw")).alias("total"),
        (-F.col("top.neg_payee")).alias("top_payee"),
        share.alias("top_share"),
    )


def currency_positions(asof_rows: DataFrame) -> DataFrame:
    """Running position per account and posting currency, revalued at each day's as-of rate.

    net_amount is the day's incoming minus outgoing amount in the posting
    currency; position sums it over all days up to that day; position_value
    is the position times the rate in force that day, rounded once to cents.
    The window holds one row per account, currency and active day.
    """
    leg = F.explode(
        F.array(
            F.struct(F.col("AccountDB").alias("AccountID"), (-F.col("Amount")).alias("signed")),
            F.struct(F.col("AccountCR").alias("AccountID"), F.col("Amount").alias("signed")),
        )
    )
    daily = (
        asof_rows.select("Currency", "DateOp", "Rate", leg.alias("leg"))
        .select("Currency", "DateOp", "Rate", "leg.*")
        .filter(F.col("AccountID").isNotNull())
        .groupBy("AccountID", "Currency", "DateOp")
        .agg(F.sum("signed").alias("net_amount"), F.max("Rate").alias("Rate"))
    )
    w = Window.partitionBy("AccountID", "Currency").orderBy("DateOp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = F.sum("net_amount").over(w)
    return daily.select(
        "AccountID",
        "Currency",
        "DateOp",
        "net_amount",
        position.alias("position"),
        round_cents(position * F.col("Rate")).alias("position_value"),
    )


def transit_accounts(converted: DataFrame, hold_days: int = 2) -> DataFrame:
    """How much of each account's incoming money left again at most ``hold_days`` days after it came in.

    Outgoing money uses up incoming money, oldest first, that of the same day included.
    What exceeds it comes from other funds, which later income doesn't make up for.
    So the incoming money still there is the cumulated net flow, held at 0 from below: the
    net flow less its lowest point so far, if that is below 0. All windows run over an account's days.
    """
    moved = converted.filter(F.coalesce(F.col("AccountDB") != F.col("AccountCR"), F.lit(True))).select("AccountDB", "AccountCR", "DateOp", "value")
    none = F.lit(0).cast("decimal(38,4)")

    def money(side):
        return F.greatest(F.coalesce(F.sum(F.when(side, F.col("value"))), none), none).cast("decimal(38,4)")

    days = (
        legs(moved)
        .filter("AccountID IS NOT NULL")
        .groupBy("AccountID", F.unix_date("DateOp").alias("day"))
        .agg(money(~F.col("is_out")).alias("came"), money(F.col("is_out")).alias("left"))
    )
    by_day = Window.partitionBy("AccountID").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("income", F.sum("came").over(so_far)).withColumn("net", F.sum(F.col("came") - F.col("left")).over(so_far))
    days = days.withColumn("used", F.col("income") - F.col("net") + F.least(F.min("net").over(so_far), none))
    used_in_time = F.max("used").over(by_day.rangeBetween(Window.currentRow, hold_days))
    passed = F.least(F.greatest(used_in_time - (F.col("income") - F.col("came")), none), F.col("came"))
    return (
        days.withColumn("passed", passed)
        .groupBy("AccountID")
        .agg(F.round(F.sum("came"), 2).cast("decimal(38,2)").alias("in_amt"), F.round(F.sum("passed"), 2).cast("decimal(38,2)").alias("passed_amt"), F.sum("came").alias("came"))
        .filter("came > 0")
        .drop("came")
    )
