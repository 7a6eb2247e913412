"""Independent SQL statements of what the jobs compute, for DuckDB.

Each constant is one query over the staged tables registered as views under
their own names (operations, rates, accounts, client_register, mask_lists,
feed_lines). The statements are written differently from the Spark jobs
(native ASOF JOIN, EXISTS, one aggregate per measure) so that tests comparing
the two catch mistakes in either. DuckDB needs ``ESCAPE '\\'`` for LIKE, a
wider decimal for products, and TRY_CAST to turn overflow into NULL.
"""

from __future__ import annotations

# Building blocks shared by the statements below.
_QUOTES = """
quotes AS (
  SELECT Currency, RateDate, max(Rate) AS Rate FROM rates
  WHERE Currency IS NOT NULL AND RateDate IS NOT NULL
  GROUP BY Currency, RateDate
)"""

_ASOF = (
    _QUOTES
    + """,
asof_rows AS (
  SELECT o.AccountDB, o.AccountCR, o.DateOp, o.Amount, o.Currency, o.Comment, o.ReceivedAt,
         q.Rate, q.RateDate
  FROM operations o ASOF JOIN quotes q ON o.Currency = q.Currency AND o.DateOp >= q.RateDate
)"""
)

_CONV = (
    _ASOF
    + """,
conv AS (
  SELECT AccountDB, AccountCR, DateOp, Currency, Comment,
         sum(CAST(Amount AS DECIMAL(19,2))) * max(Rate) AS v
  FROM asof_rows GROUP BY AccountDB, AccountCR, DateOp, Currency, Comment
)"""
)

_MASKS = """
mask_raw AS (
  SELECT list_num, unnest(string_split(list_text, ',')) AS raw,
         generate_subscripts(string_split(list_text, ','), 1) AS i
  FROM mask_lists
),
masks AS (
  SELECT list_num::INT AS list_num,
         (row_number() OVER (PARTITION BY list_num ORDER BY i) - 1)::INT AS position,
         trim(raw, chr(32) || chr(9) || chr(10) || chr(13)) AS mask_string
  FROM mask_raw
  WHERE trim(raw, chr(32) || chr(9) || chr(10) || chr(13)) <> ''
)"""

_REGISTERS = """
acc AS (SELECT DISTINCT * FROM accounts WHERE AccountID IS NOT NULL),
cli AS (SELECT DISTINCT * FROM client_register WHERE ClientId IS NOT NULL)"""

_ALL = "WITH " + _CONV + "," + _MASKS + "," + _REGISTERS


def _daily(select_account: str, where: str = "TRUE", joins: str = "", alias: str = "s") -> str:
    return f"""
  SELECT {select_account} AS AccountID, c.DateOp, sum(c.v) AS {alias}
  FROM conv c {joins}
  WHERE {where}
  GROUP BY {select_account}, c.DateOp"""


_NOT_VEHICLE = (
    "NOT EXISTS (SELECT 1 FROM masks m WHERE m.list_num = 1 AND c.Comment LIKE m.mask_string ESCAPE '\\')"
)
_VEHICLE = "EXISTS (SELECT 1 FROM masks m WHERE m.list_num = 1 AND c.Comment LIKE m.mask_string ESCAPE '\\')"
_FOOD = "EXISTS (SELECT 1 FROM masks m WHERE m.list_num = 2 AND c.Comment LIKE m.mask_string ESCAPE '\\')"

_MEASURE_CTES = f""",
pay AS ({_daily('c.AccountDB')}),
enr AS ({_daily('c.AccountCR')}),
tax AS ({_daily('c.AccountDB', "CAST(a.AccountNum AS VARCHAR) LIKE '40702%'", 'JOIN acc a ON a.AccountID = c.AccountCR')}),
clr AS ({_daily('c.AccountCR', "CAST(a.AccountNum AS VARCHAR) LIKE '40802%'", 'JOIN acc a ON a.AccountID = c.AccountDB')}),
cars AS ({_daily('c.AccountDB', _NOT_VEHICLE)}),
food AS ({_daily('c.AccountCR', _FOOD)}),
fl AS ({_daily('c.AccountDB', "k.Type = 'Ф'", 'JOIN acc a ON a.AccountID = c.AccountCR JOIN cli k ON k.ClientId = a.ClientId')}),
veh AS ({_daily('c.AccountDB', _VEHICLE)})"""


def _measure_query(cte: str, out: str) -> str:
    return (
        _ALL
        + _MEASURE_CTES
        + f"\nSELECT AccountID, DateOp, TRY_CAST(s AS DECIMAL(16,2)) AS {out} FROM {cte}"
    )


ASOF_RATE_JOIN = (
    "WITH "
    + _ASOF
    + "\nSELECT AccountDB, AccountCR, DateOp, Amount, Currency, Comment, Rate, RateDate FROM asof_rows"
)

LATEST_RATE_JOIN = """
WITH last_day AS (
  SELECT Currency, max(RateDate) AS d FROM rates WHERE Currency IS NOT NULL GROUP BY Currency
),
latest AS (
  SELECT l.Currency, l.d AS RateDate, max(r.Rate) AS Rate
  FROM last_day l JOIN rates r ON r.Currency = l.Currency AND r.RateDate IS NOT DISTINCT FROM l.d
  GROUP BY l.Currency, l.d
)
SELECT o.AccountDB, o.AccountCR, o.DateOp, o.Amount, o.Currency, o.Comment, l.Rate, l.RateDate
FROM operations o JOIN latest l ON o.Currency = l.Currency
"""

LATEST_QUOTES = """
SELECT r.Currency, r.Rate, r.RateDate FROM rates r
WHERE r.RateDate = (SELECT max(x.RateDate) FROM rates x WHERE x.Currency IS NOT DISTINCT FROM r.Currency)
"""

RATE_VALIDITY_PERIODS = (
    "WITH "
    + _QUOTES
    + """
SELECT a.Currency, a.RateDate AS valid_from,
       (SELECT min(b.RateDate) FROM quotes b WHERE b.Currency = a.Currency AND b.RateDate > a.RateDate)
         - 1 AS valid_to,
       a.Rate
FROM quotes a
"""
)

RATE_TIES = """
SELECT Currency, RateDate, count(DISTINCT Rate) AS rates, min(Rate) AS min_rate, max(Rate) AS max_rate
FROM rates WHERE Currency IS NOT NULL AND RateDate IS NOT NULL AND Rate IS NOT NULL
GROUP BY Currency, RateDate HAVING count(DISTINCT Rate) > 1
"""

CONVERTED_AMOUNTS = (
    "WITH "
    + _ASOF
    + """
SELECT AccountDB, AccountCR, DateOp, sum(Amount) * max(Rate) AS AmtInNatRate, Comment
FROM asof_rows GROUP BY AccountDB, AccountCR, DateOp, Currency, Comment
"""
)

PAYMENT_AMT = _measure_query("pay", "PmtAmt")
ENROLLMENT_AMT = _measure_query("enr", "EnrAmt")
TAX_AMT = _measure_query("tax", "TaxAmt")
CLEAR_AMT = _measure_query("clr", "ClearAmt")
CARS_AMT = _measure_query("cars", "CarsAmt")
FOOD_AMT = _measure_query("food", "FoodAmt")
INDIVIDUAL_AMT = _measure_query("fl", "FLAmt")
VEHICLE_PAYMENTS_AMT = _measure_query("veh", "VehicleAmt")

_PAYMENTS_CTE = (
    _ALL
    + _MEASURE_CTES
    + """,
payments AS (
  SELECT p.AccountID, a.ClientId,
         TRY_CAST(p.s AS DECIMAL(16,2)) AS PaymentAmt,
         TRY_CAST(e.s AS DECIMAL(16,2)) AS EnrollementAmt,
         TRY_CAST(t.s AS DECIMAL(16,2)) AS TaxAmt,
         TRY_CAST(r.s AS DECIMAL(16,2)) AS ClearAmt,
         TRY_CAST(k.s AS DECIMAL(16,2)) AS CarsAmt,
         TRY_CAST(f.s AS DECIMAL(16,2)) AS FoodAmt,
         TRY_CAST(l.s AS DECIMAL(16,2)) AS FLAmt,
         p.DateOp AS CutoffDate
  FROM pay p
  LEFT JOIN enr e ON e.AccountID = p.AccountID AND e.DateOp = p.DateOp
  LEFT JOIN tax t ON t.AccountID = p.AccountID AND t.DateOp = p.DateOp
  LEFT JOIN clr r ON r.AccountID = p.AccountID AND r.DateOp = p.DateOp
  LEFT JOIN cars k ON k.AccountID = p.AccountID AND k.DateOp = p.DateOp
  LEFT JOIN food f ON f.AccountID = p.AccountID AND f.DateOp = p.DateOp
  LEFT JOIN fl l ON l.AccountID = p.AccountID AND l.DateOp = p.DateOp
  LEFT JOIN acc a ON a.AccountID = p.AccountID
),
account_mart AS (
  SELECT p.AccountID, a.AccountNum, a.DateOpen, p.ClientId, k.ClientName,
         TRY_CAST(p.PaymentAmt + p.EnrollementAmt AS DECIMAL(16,2)) AS TotalAmt, p.CutoffDate
  FROM payments p JOIN acc a ON a.AccountID = p.AccountID JOIN cli k ON k.ClientId = p.ClientId
),
client_mart AS (
  SELECT t.ClientId, k.ClientName, k.Type, k.Form, k.RegisterDate, t.TotalAmt, t.CutoffDate
  FROM (SELECT ClientId, CutoffDate, sum(TotalAmt) AS TotalAmt FROM account_mart GROUP BY ClientId, CutoffDate) t
  JOIN cli k ON k.ClientId = t.ClientId
)"""
)

CORPORATE_PAYMENTS = _PAYMENTS_CTE + "\nSELECT * FROM payments"
CORPORATE_ACCOUNT = _PAYMENTS_CTE + "\nSELECT * FROM account_mart"
CORPORATE_INFO = _PAYMENTS_CTE + "\nSELECT * FROM client_mart"
MART_BUILD = CORPORATE_INFO

PAYMENTS_FIRST_50 = (
    _PAYMENTS_CTE
    + """
SELECT row_number() OVER (ORDER BY AccountID ASC NULLS FIRST, CutoffDate)::INT AS row_num, *
FROM payments ORDER BY AccountID ASC NULLS FIRST, CutoffDate LIMIT 50
"""
)

INCREMENTAL_MART_REFRESH = (
    _PAYMENTS_CTE
    + """
SELECT * FROM payments
WHERE CutoffDate IN (SELECT DateOp FROM operations
                     WHERE ReceivedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND DateOp IS NOT NULL)
"""
)

MASK_TABLE = (
    "WITH "
    + _MASKS
    + "\nSELECT list_num, position, mask_string, (list_num::BIGINT << 32) + position AS id FROM masks"
)

INVALID_MASKS = (
    "WITH "
    + _MASKS
    + """
SELECT list_num, position, mask_string, 'bad_escape' AS reason FROM masks
WHERE NOT regexp_full_match(mask_string, '(?s)([^\\\\]|\\\\[%_\\\\])*')
UNION ALL
SELECT list_num, position, mask_string, 'not_wrapped' FROM masks
WHERE NOT (starts_with(mask_string, '%') AND ends_with(mask_string, '%'))
UNION ALL
SELECT a.list_num, a.position, a.mask_string, 'duplicate' FROM masks a
WHERE EXISTS (SELECT 1 FROM masks b WHERE b.list_num = a.list_num AND b.mask_string = a.mask_string
              AND b.position < a.position)
"""
)

MASK_SEMI_JOIN = (
    "WITH "
    + _MASKS
    + """
SELECT o.* FROM operations o
WHERE EXISTS (SELECT 1 FROM masks m WHERE m.list_num = 2 AND o.Comment LIKE m.mask_string ESCAPE '\\')
"""
)

MASK_ANTI_JOIN = (
    "WITH "
    + _MASKS
    + """
SELECT o.* FROM operations o
WHERE NOT EXISTS (SELECT 1 FROM masks m WHERE m.list_num = 1 AND o.Comment LIKE m.mask_string ESCAPE '\\')
"""
)

COMMENT_LIST_FLAGS = (
    "WITH "
    + _MASKS
    + """,
c AS (SELECT Comment, count(*) AS postings FROM operations GROUP BY Comment)
SELECT c.Comment,
  coalesce(EXISTS (SELECT 1 FROM masks m WHERE m.list_num = 1 AND c.Comment LIKE m.mask_string ESCAPE '\\'), FALSE)
    AND c.Comment IS NOT NULL AS in_list1,
  coalesce(EXISTS (SELECT 1 FROM masks m WHERE m.list_num = 2 AND c.Comment LIKE m.mask_string ESCAPE '\\'), FALSE)
    AND c.Comment IS NOT NULL AS in_list2,
  c.postings
FROM c
"""
)

MASK_HIT_COUNTS = (
    "WITH "
    + _MASKS
    + """
SELECT m.list_num, m.position, m.mask_string,
       count(o.Comment) AS postings, count(DISTINCT o.Comment) AS comments
FROM masks m LEFT JOIN operations o ON o.Comment LIKE m.mask_string ESCAPE '\\'
GROUP BY m.list_num, m.position, m.mask_string
"""
)

# Legs of converted postings: one outgoing row on the payer, one incoming on the payee.
_LEG_SUMS = (
    "WITH "
    + _CONV
    + """,
outs AS (SELECT AccountDB AS AccountID, DateOp, sum(v) AS s FROM conv GROUP BY AccountDB, DateOp),
ins AS (SELECT AccountCR AS AccountID, DateOp, sum(v) AS s FROM conv GROUP BY AccountCR, DateOp),
days AS (SELECT AccountID, DateOp FROM outs UNION SELECT AccountID, DateOp FROM ins)"""
)

DAILY_NET_FLOW = (
    _LEG_SUMS
    + """
SELECT d.AccountID, d.DateOp,
       TRY_CAST(o.s AS DECIMAL(16,2)) AS out_amt,
       TRY_CAST(i.s AS DECIMAL(16,2)) AS in_amt,
       TRY_CAST(coalesce(i.s, 0) - coalesce(o.s, 0) AS DECIMAL(16,2)) AS net_amt
FROM days d
LEFT JOIN outs o ON o.AccountID = d.AccountID AND o.DateOp = d.DateOp
LEFT JOIN ins i ON i.AccountID = d.AccountID AND i.DateOp = d.DateOp
WHERE d.AccountID IS NOT NULL
"""
)

CLIENT_DAILY_FLOWS = (
    "WITH "
    + _CONV
    + ","
    + _REGISTERS
    + """,
leg AS (
  SELECT a.ClientId, c.DateOp, c.v AS out_v, NULL::DECIMAL(38,4) AS in_v, 1 AS is_out
  FROM conv c JOIN acc a ON a.AccountID = c.AccountDB WHERE a.ClientId IS NOT NULL
  UNION ALL
  SELECT a.ClientId, c.DateOp, NULL, c.v, 0
  FROM conv c JOIN acc a ON a.AccountID = c.AccountCR WHERE a.ClientId IS NOT NULL
)
SELECT ClientId, DateOp,
       TRY_CAST(sum(out_v) AS DECIMAL(16,2)) AS out_amt,
       TRY_CAST(sum(in_v) AS DECIMAL(16,2)) AS in_amt
FROM leg GROUP BY ClientId, DateOp
"""
)

MONTHLY_CLIENT_TOTALS = (
    _PAYMENTS_CTE
    + """
SELECT ClientId, date_trunc('month', CutoffDate)::DATE AS month, sum(TotalAmt) AS TotalAmt, count(*) AS days
FROM client_mart GROUP BY ClientId, date_trunc('month', CutoffDate)
"""
)

CURRENCY_EXPOSURE_DAILY = (
    "WITH "
    + _ASOF
    + """
SELECT Currency, DateOp, count(*) AS postings, sum(Amount) AS amount_sum,
       TRY_CAST(sum(CAST(Amount AS DECIMAL(19,2)) * Rate) AS DECIMAL(38,2)) AS converted_sum
FROM asof_rows GROUP BY Currency, DateOp
"""
)

TOP_PAYEES_PER_ACCOUNT = (
    "WITH "
    + _CONV
    + """,
pairs AS (
  SELECT AccountDB, AccountCR, sum(v) AS total FROM conv
  WHERE AccountDB IS NOT NULL AND AccountCR IS NOT NULL AND v IS NOT NULL
  GROUP BY AccountDB, AccountCR
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY AccountDB ORDER BY total DESC, AccountCR) AS rank FROM pairs
)
SELECT AccountDB, rank::INT AS rank, AccountCR, TRY_CAST(total AS DECIMAL(38,2)) AS total
FROM ranked WHERE rank <= 5
"""
)

SELF_TRANSFERS = """
SELECT AccountDB AS AccountID, count(*) AS postings, min(DateOp) AS first_date, max(DateOp) AS last_date
FROM operations WHERE AccountDB = AccountCR GROUP BY AccountDB
"""

_CONVERTED_GROUPS = (
    "WITH "
    + _ASOF
    + ","
    + _REGISTERS
    + """,
groups AS (
  SELECT AccountDB, AccountCR, DateOp, sum(CAST(Amount AS DECIMAL(19,2))) * max(Rate) AS amt
  FROM asof_rows GROUP BY AccountDB, AccountCR, DateOp, Currency, Comment
)"""
)

CLIENT_TRANSFER_EDGES = (
    _CONVERTED_GROUPS
    + """
SELECT p.ClientId AS payer_client, r.ClientId AS payee_client, count(*) AS postings,
       TRY_CAST(sum(g.amt) AS DECIMAL(38,2)) AS total
FROM groups g JOIN acc p ON p.AccountID = g.AccountDB JOIN acc r ON r.AccountID = g.AccountCR
WHERE p.ClientId IS NOT NULL AND r.ClientId IS NOT NULL
GROUP BY p.ClientId, r.ClientId
"""
)

DAILY_FLOWS_BY_CLIENT_TYPE = (
    _CONVERTED_GROUPS
    + """
SELECT g.DateOp, k.Type AS payer_type, count(*) AS postings, TRY_CAST(sum(g.amt) AS DECIMAL(38,2)) AS total
FROM groups g LEFT JOIN acc a ON a.AccountID = g.AccountDB LEFT JOIN cli k ON k.ClientId = a.ClientId
GROUP BY g.DateOp, k.Type
"""
)

UNCONVERTED_OPERATIONS = (
    "WITH "
    + _QUOTES
    + """
SELECT o.*,
  CASE WHEN o.DateOp IS NULL THEN 'no_date'
       WHEN o.Currency IS NULL THEN 'no_currency'
       WHEN NOT EXISTS (SELECT 1 FROM rates r WHERE r.Currency = o.Currency) THEN 'unquoted_currency'
       ELSE 'no_earlier_quote' END AS reason
FROM operations o
WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.Currency = o.Currency AND q.RateDate <= o.DateOp)
"""
)

REFERENTIAL_GAPS = """
SELECT 'payer' AS kind, AccountDB AS id, count(*) AS uses FROM operations
WHERE AccountDB IS NOT NULL AND AccountDB NOT IN (SELECT AccountID FROM accounts WHERE AccountID IS NOT NULL)
GROUP BY AccountDB
UNION ALL
SELECT 'payee', AccountCR, count(*) FROM operations
WHERE AccountCR IS NOT NULL AND AccountCR NOT IN (SELECT AccountID FROM accounts WHERE AccountID IS NOT NULL)
GROUP BY AccountCR
UNION ALL
SELECT 'owner', ClientId, count(*) FROM accounts
WHERE ClientId IS NOT NULL AND ClientId NOT IN (SELECT ClientId FROM client_register WHERE ClientId IS NOT NULL)
GROUP BY ClientId
"""

DUPLICATE_POSTINGS = """
SELECT AccountDB, AccountCR, DateOp, Amount, Currency, Comment, ReceivedAt, count(*) AS copies
FROM operations GROUP BY ALL HAVING count(*) > 1
"""

RATE_STALENESS = (
    "WITH "
    + _ASOF
    + """
SELECT Currency, (DateOp - RateDate)::INT AS age_days, count(*) AS postings
FROM asof_rows GROUP BY Currency, DateOp - RateDate
"""
)

LATE_OPERATIONS_REPORT = """
SELECT DateOp, count(*) AS postings,
       count(*) FILTER (WHERE (CAST(timezone('UTC', ReceivedAt) AS DATE) - DateOp) > 2) AS late_postings,
       max(CAST(timezone('UTC', ReceivedAt) AS DATE) - DateOp)::INT AS max_delay
FROM operations WHERE DateOp IS NOT NULL GROUP BY DateOp
"""

ACCOUNT_ACTIVITY_SPAN = """
WITH leg AS (
  SELECT AccountDB AS AccountID, DateOp, 1 AS o, 0 AS i FROM operations WHERE AccountDB IS NOT NULL
  UNION ALL
  SELECT AccountCR, DateOp, 0, 1 FROM operations WHERE AccountCR IS NOT NULL
)
SELECT AccountID, sum(o) AS postings_out, sum(i) AS postings_in, min(DateOp) AS first_date,
       max(DateOp) AS last_date, count(DISTINCT DateOp) AS active_days
FROM leg GROUP BY AccountID
"""

OVERFLOWED_MEASURES = (
    _ALL
    + _MEASURE_CTES
    + """,
cells AS (
  SELECT 'PaymentAmt' AS measure, AccountID, DateOp, s FROM pay
  UNION ALL SELECT 'EnrollementAmt', AccountID, DateOp, s FROM enr
  UNION ALL SELECT 'TaxAmt', AccountID, DateOp, s FROM tax
  UNION ALL SELECT 'ClearAmt', AccountID, DateOp, s FROM clr
  UNION ALL SELECT 'CarsAmt', AccountID, DateOp, s FROM cars
  UNION ALL SELECT 'FoodAmt', AccountID, DateOp, s FROM food
  UNION ALL SELECT 'FLAmt', AccountID, DateOp, s FROM fl
)
SELECT c.AccountID, c.DateOp AS CutoffDate, c.measure FROM cells c
WHERE c.s IS NOT NULL AND TRY_CAST(c.s AS DECIMAL(16,2)) IS NULL
  AND EXISTS (SELECT 1 FROM pay p WHERE p.AccountID IS NOT DISTINCT FROM c.AccountID AND p.DateOp = c.DateOp)
"""
)

FREQUENT_COMMENTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, Comment)::INT AS rank, Comment, count(*) AS postings
FROM operations WHERE Comment IS NOT NULL GROUP BY Comment
ORDER BY count(*) DESC, Comment LIMIT 20
"""

HOURLY_ARRIVALS = """
SELECT time_bucket(INTERVAL 1 HOUR, ReceivedAt) AS window_start, Currency, count(*) AS postings,
       sum(Amount) AS amount_sum
FROM operations GROUP BY time_bucket(INTERVAL 1 HOUR, ReceivedAt), Currency
"""

ACCOUNT_DAILY_BALANCE = (
    _LEG_SUMS
    + """,
net AS (
  SELECT d.AccountID, d.DateOp, coalesce(i.s, 0) - coalesce(o.s, 0) AS n
  FROM days d
  LEFT JOIN outs o ON o.AccountID = d.AccountID AND o.DateOp = d.DateOp
  LEFT JOIN ins i ON i.AccountID = d.AccountID AND i.DateOp = d.DateOp
  WHERE d.AccountID IS NOT NULL
)
SELECT a.AccountID, a.DateOp, TRY_CAST(a.n AS DECIMAL(16,2)) AS net_amt,
       (SELECT TRY_CAST(sum(b.n) AS DECIMAL(38,2)) FROM net b
        WHERE b.AccountID = a.AccountID AND b.DateOp <= a.DateOp) AS balance
FROM net a
"""
)

DORMANT_ACCOUNTS = """
SELECT DISTINCT AccountID, AccountNum, ClientId, DateOpen FROM accounts a
WHERE AccountID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM operations o WHERE o.AccountDB = a.AccountID OR o.AccountCR = a.AccountID)
"""

PAYEE_CONCENTRATION = (
    "WITH "
    + _CONV
    + """,
pairs AS (
  SELECT AccountDB, date_trunc('month', DateOp)::DATE AS month, AccountCR, sum(v) AS t
  FROM conv WHERE AccountDB IS NOT NULL AND AccountCR IS NOT NULL AND v IS NOT NULL
  GROUP BY AccountDB, date_trunc('month', DateOp), AccountCR
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY AccountDB, month ORDER BY t DESC, AccountCR) AS r,
         sum(t) OVER (PARTITION BY AccountDB, month) AS total_raw,
         count(*) OVER (PARTITION BY AccountDB, month) AS payees
  FROM pairs
)
SELECT AccountDB, month, payees, TRY_CAST(total_raw AS DECIMAL(38,2)) AS total, AccountCR AS top_payee,
       CASE WHEN total_raw <> 0 THEN CAST(t AS DOUBLE) / CAST(total_raw AS DOUBLE) END AS top_share
FROM ranked WHERE r = 1
"""
)

MART_REFRESH = (
    _PAYMENTS_CTE
    + """
SELECT * FROM client_mart
WHERE CutoffDate IN (SELECT DateOp FROM operations
                     WHERE ReceivedAt >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND DateOp IS NOT NULL)
"""
)

CURRENCY_POSITIONS = (
    "WITH "
    + _ASOF
    + """,
legs AS (
  SELECT AccountDB AS AccountID, Currency, DateOp, -Amount AS signed, Rate FROM asof_rows WHERE AccountDB IS NOT NULL
  UNION ALL
  SELECT AccountCR, Currency, DateOp, Amount, Rate FROM asof_rows WHERE AccountCR IS NOT NULL
),
daily AS (
  SELECT AccountID, Currency, DateOp, sum(signed) AS net_amount, max(Rate) AS Rate
  FROM legs GROUP BY AccountID, Currency, DateOp
),
pos AS (
  SELECT *, sum(net_amount) OVER (PARTITION BY AccountID, Currency ORDER BY DateOp
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS position
  FROM daily
)
SELECT AccountID, Currency, DateOp, net_amount, position,
       TRY_CAST(CAST(position AS DECIMAL(38,2)) * Rate AS DECIMAL(38,2)) AS position_value
FROM pos
"""
)

SQL_STEPS = (
    "WITH "
    + _ASOF
    + """,
legs AS (
  SELECT AccountDB AS AccountID, DateOp, CAST(Amount AS DECIMAL(19,2)) * Rate AS out_v, NULL::DECIMAL(38,4) AS in_v
  FROM asof_rows
  UNION ALL
  SELECT AccountCR, DateOp, NULL, CAST(Amount AS DECIMAL(19,2)) * Rate FROM asof_rows
),
flows AS (SELECT AccountID, DateOp, sum(out_v) AS out_raw, sum(in_v) AS in_raw FROM legs GROUP BY AccountID, DateOp)
SELECT a.AccountID, a.ClientId, f.DateOp AS CutoffDate,
       TRY_CAST(f.out_raw AS DECIMAL(16,2)) AS PaymentAmt,
       TRY_CAST(f.in_raw AS DECIMAL(16,2)) AS EnrollementAmt,
       TRY_CAST(TRY_CAST(f.out_raw AS DECIMAL(16,2)) + TRY_CAST(f.in_raw AS DECIMAL(16,2)) AS DECIMAL(16,2)) AS TotalAmt
FROM flows f JOIN (SELECT DISTINCT AccountID, ClientId FROM accounts) a ON a.AccountID = f.AccountID
"""
)

CLIENT_MONTHLY_STATEMENT = (
    "WITH "
    + _CONV
    + ","
    + _REGISTERS
    + """,
leg AS (
  SELECT a.ClientId, c.DateOp, c.v AS out_v, 0::DECIMAL(38,4) AS in_v
  FROM conv c JOIN acc a ON a.AccountID = c.AccountDB WHERE a.ClientId IS NOT NULL
  UNION ALL
  SELECT a.ClientId, c.DateOp, 0, c.v
  FROM conv c JOIN acc a ON a.AccountID = c.AccountCR WHERE a.ClientId IS NOT NULL
),
days AS (
  SELECT ClientId, date_trunc('month', DateOp)::DATE AS month,
         coalesce(sum(in_v), 0)::DECIMAL(38,2) AS i, coalesce(sum(out_v), 0)::DECIMAL(38,2) AS o
  FROM leg GROUP BY ClientId, DateOp
),
months AS (SELECT DISTINCT ClientId, month FROM days)
SELECT m.ClientId, m.month,
       coalesce(sum(d.i - d.o) FILTER (d.month < m.month), 0)::DECIMAL(38,2) AS opening_balance,
       sum(d.i) FILTER (d.month = m.month)::DECIMAL(38,2) AS in_amt,
       sum(d.o) FILTER (d.month = m.month)::DECIMAL(38,2) AS out_amt,
       sum(d.i - d.o)::DECIMAL(38,2) AS closing_balance
FROM months m JOIN days d ON d.ClientId = m.ClientId AND d.month <= m.month
GROUP BY m.ClientId, m.month
"""
)

MART_RECONCILIATION = (
    _PAYMENTS_CTE
    + """,
outcomes AS (
  SELECT p.CutoffDate, p.PaymentAmt AS paid, p.EnrollementAmt AS received,
         CASE WHEN a.AccountID IS NULL THEN 'unknown_account' WHEN k.ClientId IS NULL THEN 'unknown_client'
              WHEN TRY_CAST(p.PaymentAmt + p.EnrollementAmt AS DECIMAL(16,2)) IS NULL THEN 'no_total'
              ELSE 'counted' END AS outcome
  FROM payments p LEFT JOIN acc a ON a.AccountID = p.AccountID LEFT JOIN cli k ON k.ClientId = p.ClientId
  UNION ALL
  SELECT e.DateOp, NULL, TRY_CAST(e.s AS DECIMAL(16,2)), 'incoming_only' FROM enr e
  WHERE NOT EXISTS (SELECT 1 FROM pay p WHERE p.AccountID = e.AccountID AND p.DateOp = e.DateOp)
)
SELECT CutoffDate, outcome, count(*) AS account_days, sum(paid)::DECIMAL(26,2) AS paid_amt,
       sum(received)::DECIMAL(26,2) AS received_amt
FROM outcomes GROUP BY CutoffDate, outcome
"""
)


def _on_time(lag_days: int) -> str:
    """The client mart's statement over the postings that arrived at most ``lag_days`` late."""
    source = f"(SELECT * FROM operations WHERE ReceivedAt::DATE - DateOp <= {lag_days})"
    return CORPORATE_INFO.replace("FROM operations o", f"FROM {source} o")


CLIENT_RESTATEMENTS = f"""
SELECT c.ClientId, c.CutoffDate, r.TotalAmt AS reported_amt, c.TotalAmt AS current_amt
FROM ({CORPORATE_INFO}) c LEFT JOIN ({_on_time(2)}) r ON r.ClientId = c.ClientId AND r.CutoffDate = c.CutoffDate
WHERE r.TotalAmt IS DISTINCT FROM c.TotalAmt
"""

# Builds every joined row: for small tables only.
CORPORATE_PAYMENTS_ACCOUNT_JOIN = (
    _ALL
    + _MEASURE_CTES
    + """
SELECT p.AccountID, any_value(a.ClientId) AS ClientId, p.DateOp AS CutoffDate, count(*)::DECIMAL(38,0) AS join_rows,
"""
    + ",\n".join(
        f"       sum(TRY_CAST({alias}.s AS DECIMAL(16,2)))::DECIMAL(38,2) AS {name}"
        for alias, name in zip("petrkfl", ["PaymentAmt", "EnrollementAmt", "TaxAmt", "ClearAmt", "CarsAmt", "FoodAmt", "FLAmt"])
    )
    + """
FROM pay p
LEFT JOIN enr e ON e.AccountID = p.AccountID
LEFT JOIN tax t ON t.AccountID = p.AccountID
LEFT JOIN clr r ON r.AccountID = p.AccountID
LEFT JOIN cars k ON k.AccountID = p.AccountID
LEFT JOIN food f ON f.AccountID = p.AccountID
LEFT JOIN fl l ON l.AccountID = p.AccountID
LEFT JOIN acc a ON a.AccountID = p.AccountID
GROUP BY p.AccountID, p.DateOp
"""
)

_FOLD = "translate(lower(nfc_normalize({})), 'abcehkmoptxy', 'авсенкмортху')"
MISSED_MASK_MATCHES = (
    "WITH "
    + _MASKS
    + f""",
comments AS (SELECT Comment, count(*) AS postings FROM operations WHERE Comment IS NOT NULL GROUP BY Comment)
SELECT l.list_num::INT AS list_num, c.Comment, c.postings FROM comments c, mask_lists l
WHERE NOT EXISTS (SELECT 1 FROM masks m WHERE m.list_num = l.list_num AND c.Comment LIKE m.mask_string ESCAPE '\\')
  AND EXISTS (SELECT 1 FROM masks m WHERE m.list_num = l.list_num
              AND {_FOLD.format('c.Comment')} LIKE {_FOLD.format('m.mask_string')} ESCAPE '\\')
"""
)

LATEST_PER_GROUP = """
SELECT AccountDB, AccountCR, DateOp, Amount, Currency, Comment, ReceivedAt
FROM operations
QUALIFY rank() OVER (PARTITION BY AccountDB, AccountCR ORDER BY DateOp DESC NULLS LAST) = 1
"""

PAYMENT_BURSTS = """
WITH quotes AS (
  SELECT Currency, RateDate, max(Rate) AS Rate FROM rates
  WHERE Currency IS NOT NULL AND RateDate IS NOT NULL GROUP BY Currency, RateDate
),
sent AS (
  SELECT o.AccountDB, o.AccountCR, o.ReceivedAt, CAST(o.Amount AS DECIMAL(34,2)) * q.Rate AS amt
  FROM operations o ASOF LEFT JOIN quotes q ON o.Currency = q.Currency AND o.DateOp >= q.RateDate
  WHERE o.AccountDB IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN ReceivedAt - lag(ReceivedAt) OVER (PARTITION BY AccountDB ORDER BY ReceivedAt) <= INTERVAL 30 MINUTE
    THEN 0 ELSE 1 END AS begins FROM sent
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY AccountDB ORDER BY ReceivedAt) AS burst FROM marked)
SELECT AccountDB, min(ReceivedAt) AS burst_start, max(ReceivedAt) AS burst_end, count(*) AS postings,
  count(DISTINCT AccountCR) AS payees, CAST(round(sum(amt), 2) AS DECIMAL(38,2)) AS total_amt
FROM numbered GROUP BY AccountDB, burst HAVING count(*) >= 3
"""
