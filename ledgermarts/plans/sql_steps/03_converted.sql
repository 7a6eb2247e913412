-- Postings converted at the rate of their day; after the last quote date its rates stay in force.
SELECT o.AccountDB, o.AccountCR, o.DateOp, o.Comment, o.Amount * c.Rate AS value
FROM (SELECT *, CASE WHEN DateOp > (SELECT max(valid_from) FROM rate_periods)
                     THEN (SELECT max(valid_from) FROM rate_periods) ELSE DateOp END AS rate_day
      FROM operations) o
JOIN rate_calendar c ON o.Currency = c.Currency AND o.rate_day = c.rate_day
