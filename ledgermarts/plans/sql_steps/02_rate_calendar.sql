-- The rate in force on every day up to the last quote date of the table.
SELECT Currency, explode(sequence(valid_from, coalesce(valid_to, (SELECT max(valid_from) FROM rate_periods)))) AS rate_day, Rate
FROM rate_periods
