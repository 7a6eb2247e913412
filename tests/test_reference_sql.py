"""Every job with a reference SQL statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from ledgermarts import jobs
from ledgermarts import reference_sql as R
from tests import compare

CASES = [
    ("asof_rate_join", R.ASOF_RATE_JOIN),
    ("latest_rate_join", R.LATEST_RATE_JOIN),
    ("latest_quotes", R.LATEST_QUOTES),
    ("rate_validity_periods", R.RATE_VALIDITY_PERIODS),
    ("rate_ties", R.RATE_TIES),
    ("converted_amounts", R.CONVERTED_AMOUNTS),
    ("payment_amt", R.PAYMENT_AMT),
    ("enrollment_amt", R.ENROLLMENT_AMT),
    ("tax_amt", R.TAX_AMT),
    ("clear_amt", R.CLEAR_AMT),
    ("cars_amt", R.CARS_AMT),
    ("food_amt", R.FOOD_AMT),
    ("individual_amt", R.INDIVIDUAL_AMT),
    ("vehicle_payments_amt", R.VEHICLE_PAYMENTS_AMT),
    ("mask_table", R.MASK_TABLE),
    ("invalid_masks", R.INVALID_MASKS),
    ("mask_semi_join", R.MASK_SEMI_JOIN),
    ("mask_anti_join", R.MASK_ANTI_JOIN),
    ("comment_list_flags", R.COMMENT_LIST_FLAGS),
    ("mask_hit_counts", R.MASK_HIT_COUNTS),
    ("corporate_payments", R.CORPORATE_PAYMENTS),
    ("corporate_account", R.CORPORATE_ACCOUNT),
    ("corporate_info", R.CORPORATE_INFO),
    ("payments_first_50", R.PAYMENTS_FIRST_50),
    ("mart_build", R.MART_BUILD),
    ("incremental_mart_refresh", R.INCREMENTAL_MART_REFRESH),
    ("daily_net_flow", R.DAILY_NET_FLOW),
    ("client_daily_flows", R.CLIENT_DAILY_FLOWS),
    ("monthly_client_totals", R.MONTHLY_CLIENT_TOTALS),
    ("currency_exposure_daily", R.CURRENCY_EXPOSURE_DAILY),
    ("top_payees_per_account", R.TOP_PAYEES_PER_ACCOUNT),
    ("latest_per_group", R.LATEST_PER_GROUP),
    ("self_transfers", R.SELF_TRANSFERS),
    ("client_transfer_edges", R.CLIENT_TRANSFER_EDGES),
    ("daily_flows_by_client_type", R.DAILY_FLOWS_BY_CLIENT_TYPE),
    ("unconverted_operations", R.UNCONVERTED_OPERATIONS),
    ("referential_gaps", R.REFERENTIAL_GAPS),
    ("duplicate_postings", R.DUPLICATE_POSTINGS),
    ("rate_staleness", R.RATE_STALENESS),
    ("late_operations_report", R.LATE_OPERATIONS_REPORT),
    ("account_activity_span", R.ACCOUNT_ACTIVITY_SPAN),
    ("overflowed_measures", R.OVERFLOWED_MEASURES),
    ("frequent_comments", R.FREQUENT_COMMENTS),
    ("account_daily_balance", R.ACCOUNT_DAILY_BALANCE),
    ("dormant_accounts", R.DORMANT_ACCOUNTS),
    ("payee_concentration", R.PAYEE_CONCENTRATION),
    ("mart_refresh", R.MART_REFRESH),
    ("currency_positions", R.CURRENCY_POSITIONS),
    ("client_monthly_statement", R.CLIENT_MONTHLY_STATEMENT),
    ("mart_reconciliation", R.MART_RECONCILIATION),
    ("client_restatements", R.CLIENT_RESTATEMENTS),
    ("missed_mask_matches", R.MISSED_MASK_MATCHES),
    ("sql_steps", R.SQL_STEPS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd_dir, name, sql):
    compare.assert_same(getattr(jobs, name)(spark, odd_dir), compare.duck(odd_dir), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale_matches_reference_sql(spark, small_dir, name, sql):
    compare.assert_same(getattr(jobs, name)(spark, small_dir), compare.duck(small_dir), sql)
