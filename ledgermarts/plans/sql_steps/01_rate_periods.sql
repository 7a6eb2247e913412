-- Validity period of every quote: from its date until the day before the next quote.
SELECT Currency, RateDate AS valid_from,
       date_sub(lead(RateDate) OVER (PARTITION BY Currency ORDER BY RateDate), 1) AS valid_to,
       Rate
FROM (SELECT Currency, RateDate, max(Rate) AS Rate FROM rates
      WHERE Currency IS NOT NULL AND RateDate IS NOT NULL GROUP BY Currency, RateDate)
