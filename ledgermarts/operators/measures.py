"""Daily money measures per account.

A posting moves money from a payer (AccountDB) to a payee (AccountCR). Each
posting becomes two legs: an outgoing leg on the payer and an incoming leg on
the payee, each knowing its counterparty. Every measure is then a sum of the
converted amount over the legs of one side that pass the measure's test, per
account and day, rounded once. All measures of the payments mart come out of
one aggregation over the legs, so postings are read and shuffled once.

Converting per posting (Amount * Rate) equals converting per group of
postings (sum(Amount) * Rate): the rate is fixed within a currency and day and
decimals are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermarts.functions.money import to_money
from ledgermarts.functions.patterns import matches_any
from ledgermarts.operators.masks import FOOD_LIST, VEHICLE_LIST, with_mask_flags
from ledgermarts.operators.rates import asof_rate_join
from ledgermarts.sources.tables import deal_large_input, spread_small_input, unique_accounts, unique_clients

# Account classes by the first five digits of the account number.
TAX_CLASS_PREFIX = "40702"
CLEAR_CLASS_PREFIX = "40802"
# Client type code of an individual (Cyrillic capital EF, U+0424).
INDIVIDUAL_TYPE = "Ф"


@dataclass(frozen=True)
class Measure:
    """A daily measure: the mart column, the side of the leg and the leg test."""

    name: str
    outgoing: bool
    test: Callable[[], Column]


def _always() -> Column:
    return F.lit(True)


MEASURES = [
    Measure("PaymentAmt", True, _always),
    Measure("EnrollementAmt", False, _always),
    Measure("TaxAmt", True, lambda: F.col("cp_tax_class")),
    Measure("ClearAmt", False, lambda: F.col("cp_clear_class")),
    Measure("CarsAmt", True, lambda: ~F.col("in_list1")),
    Measure("FoodAmt", False, lambda: F.col("in_list2")),
    Measure("FLAmt", True, lambda: F.col("cp_individual")),
]


def converted_postings(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Postings that found an as-of rate, with the exact converted amount ``value``."""
    return asof_rate_join(postings, rates).withColumn("value", F.col("Amount") * F.col("Rate"))


def converted_amounts(asof_rows: DataFrame) -> DataFrame:
    """Summed amount times rate per payer, payee, day, currency and comment (currency not output)."""
    keys = ["AccountDB", "AccountCR", "DateOp", "Currency", "Comment"]
    return (
        asof_rows.groupBy(*keys)
        .agg((F.sum("Amount") * F.max("Rate")).alias("AmtInNatRate"))
        .select("AccountDB", "AccountCR", "DateOp", "AmtInNatRate", "Comment")
    )


def inline_mask_flags(df: DataFrame, list1: list[str], list2: list[str]) -> DataFrame:
    """Add in_list1 / in_list2: whether the comment matches a mask of each (short) list."""
    return df.withColumn("in_list1", matches_any(F.col("Comment"), list1)).withColumn(
        "in_list2", matches_any(F.col("Comment"), list2)
    )


def legs(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two legs per posting: (AccountID, counterparty, is_out) plus the kept columns."""
    keep = keep or [c for c in df.columns if c not in ("AccountDB", "AccountCR")]
    out_leg = F.struct(
        F.lit(True).alias("is_out"),
        F.col("AccountDB").alias("AccountID"),
        F.col("AccountCR").alias("counterparty"),
    )
    in_leg = F.struct(
        F.lit(False).alias("is_out"),
        F.col("AccountCR").alias("AccountID"),
        F.col("AccountDB").alias("counterparty"),
    )
    return df.select(*keep, F.explode(F.array(out_leg, in_leg)).alias("leg")).select(
        *keep, "leg.is_out", "leg.AccountID", "leg.counterparty"
    )


def account_flags(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Per account: owner, account-class flags and whether the owner is an individual."""
    acc = unique_accounts(accounts).select(
        "AccountID", "ClientId", F.col("AccountNum").cast("string").alias("num")
    )
    cli = unique_clients(clients).select("ClientId", "Type")
    return acc.join(cli, "ClientId", "left").select(
        "AccountID",
        "ClientId",
        F.coalesce(F.col("num").startswith(TAX_CLASS_PREFIX), F.lit(False)).alias("tax_class"),
        F.coalesce(F.col("num").startswith(CLEAR_CLASS_PREFIX), F.lit(False)).alias("clear_class"),
        F.coalesce(F.col("Type") == INDIVIDUAL_TYPE, F.lit(False)).alias("individual"),
    )


def with_counterparty_flags(leg_rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Attach the counterparty's class and owner flags (false for unknown counterparties)."""
    cp = flags.select(
        F.col("AccountID").alias("cp_id"),
        F.col("tax_class").alias("cp_tax_class"),
        F.col("clear_class").alias("cp_clear_class"),
        F.col("individual").alias("cp_individual"),
    )
    joined = leg_rows.join(cp, leg_rows["counterparty"] == cp["cp_id"], "left").drop("cp_id")
    for c in ("cp_tax_class", "cp_clear_class", "cp_individual"):
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    return joined


def qualifies(m: Measure) -> Column:
    side = F.col("is_out") if m.outgoing else ~F.col("is_out")
    return side & m.test()


def measure_sum(m: Measure) -> Column:
    """Unrounded sum of the qualifying legs' values; NULL when none qualify or all are NULL."""
    return F.sum(F.when(qualifies(m), F.col("value"))).alias(f"{m.name}_raw")


def mart_cell(m: Measure) -> Column:
    """A payments-mart value from its unrounded sum. A NULL account matches no other: it has outgoing money only."""
    value = to_money(F.col(f"{m.name}_raw"))
    if m.name != "PaymentAmt":
        value = F.when(F.col("AccountID").isNotNull(), value)
    return value.alias(m.name)


def daily_side_amount(converted: DataFrame, account: str, out_name: str) -> DataFrame:
    """All money of one side per day: ``account`` is AccountDB for outgoing and AccountCR for incoming money."""
    return converted.groupBy(F.col(account).alias("AccountID"), "DateOp").agg(to_money(F.sum("value")).alias(out_name))


def paid_with(converted: DataFrame, counterparty: str, accounts: DataFrame) -> DataFrame:
    """Postings whose ``counterparty`` (AccountDB or AccountCR) is one of ``accounts``."""
    wanted = accounts.select(F.col("AccountID").alias("wanted_account"))
    return converted.join(wanted, F.col(counterparty) == F.col("wanted_account"), "left_semi")


def accounts_of_class(accounts: DataFrame, prefix: str) -> DataFrame:
    """Accounts whose number starts with ``prefix``."""
    return accounts.filter(F.col("AccountNum").cast("string").startswith(prefix))


def accounts_of_individuals(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Accounts whose owner is registered as an individual."""
    return accounts.join(clients.filter(F.col("Type") == INDIVIDUAL_TYPE).select("ClientId"), "ClientId", "left_semi")


def enriched_legs(postings: DataFrame, rates: DataFrame, accounts: DataFrame, clients: DataFrame, masks: DataFrame) -> DataFrame:
    """Converted legs with mask flags and counterparty flags: the input of every measure.

    Legs of a large input arrive dealt by account and day, the keys of every measure.
    """
    posting_cols = spread_small_input(postings.select("AccountDB", "AccountCR", "DateOp", "Amount", "Currency", "Comment"))
    lists = {"in_list1": VEHICLE_LIST, "in_list2": FOOD_LIST}
    flagged = with_mask_flags(converted_postings(posting_cols, rates), masks, lists).select(
        "AccountDB", "AccountCR", "DateOp", "value", "in_list1", "in_list2"
    )
    leg_rows = with_counterparty_flags(legs(flagged), account_flags(accounts, clients)).drop("counterparty")
    return deal_large_input(leg_rows, postings, ["AccountID", "DateOp"])
