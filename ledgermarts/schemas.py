"""Schemas of the banking tables and of the marts built from them."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_IN = DecimalType(15, 2)
MONEY = DecimalType(16, 2)
ACCOUNT_NUMBER = DecimalType(20, 0)

OPERATIONS = StructType(
    [
        StructField("AccountDB", LongType()),
        StructField("AccountCR", LongType()),
        StructField("DateOp", DateType()),
        StructField("Amount", MONEY_IN),
        StructField("Currency", StringType()),
        StructField("Comment", StringType()),
    ]
)

OPERATIONS_RECEIVED = StructType(OPERATIONS.fields + [StructField("ReceivedAt", TimestampType())])

ACCOUNTS = StructType(
    [
        StructField("AccountID", LongType()),
        StructField("AccountNum", ACCOUNT_NUMBER),
        StructField("ClientId", LongType()),
        StructField("DateOpen", DateType()),
    ]
)

CLIENTS = StructType(
    [
        StructField("ClientId", LongType()),
        StructField("ClientName", StringType()),
        StructField("Type", StringType()),
        StructField("Form", StringType()),
        StructField("RegisterDate", DateType()),
    ]
)

RATES = StructType(
    [
        StructField("Currency", StringType()),
        StructField("Rate", MONEY_IN),
        StructField("RateDate", DateType()),
    ]
)

MASK_LISTS = StructType(
    [StructField("list_num", IntegerType()), StructField("list_text", StringType())]
)

MEASURE_COLUMNS = [
    "PaymentAmt",
    "EnrollementAmt",
    "TaxAmt",
    "ClearAmt",
    "CarsAmt",
    "FoodAmt",
    "FLAmt",
]

CORPORATE_PAYMENTS = StructType(
    [StructField("AccountID", LongType()), StructField("ClientId", LongType())]
    + [StructField(m, MONEY) for m in MEASURE_COLUMNS]
    + [StructField("CutoffDate", DateType())]
)

CORPORATE_ACCOUNT = StructType(
    [
        StructField("AccountID", LongType()),
        StructField("AccountNum", ACCOUNT_NUMBER),
        StructField("DateOpen", DateType()),
        StructField("ClientId", LongType()),
        StructField("ClientName", StringType()),
        StructField("TotalAmt", MONEY),
        StructField("CutoffDate", DateType()),
    ]
)

CORPORATE_INFO = StructType(
    [
        StructField("ClientId", LongType()),
        StructField("ClientName", StringType()),
        StructField("Type", StringType()),
        StructField("Form", StringType()),
        StructField("RegisterDate", DateType()),
        StructField("TotalAmt", DecimalType(26, 2)),
        StructField("CutoffDate", DateType()),
    ]
)
