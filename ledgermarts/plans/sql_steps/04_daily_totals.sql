-- Per known account and day: outgoing, incoming and their sum, rounded once to money.
SELECT a.AccountID, a.ClientId, f.DateOp AS CutoffDate,
       try_cast(f.out_raw AS DECIMAL(16,2)) AS PaymentAmt,
       try_cast(f.in_raw AS DECIMAL(16,2)) AS EnrollementAmt,
       try_cast(try_cast(f.out_raw AS DECIMAL(16,2)) + try_cast(f.in_raw AS DECIMAL(16,2)) AS DECIMAL(16,2)) AS TotalAmt
FROM (
  SELECT AccountID, DateOp, sum(out_v) AS out_raw, sum(in_v) AS in_raw
  FROM (SELECT AccountDB AS AccountID, DateOp, value AS out_v, CAST(NULL AS DECIMAL(31,4)) AS in_v FROM converted
        UNION ALL
        SELECT AccountCR, DateOp, CAST(NULL AS DECIMAL(31,4)), value FROM converted)
  GROUP BY AccountID, DateOp
) f
JOIN (SELECT DISTINCT AccountID, ClientId FROM accounts) a ON a.AccountID = f.AccountID
