-- Each bracket's share of all households for rows with the full distribution.
WITH d AS (SELECT DISTINCT ON (geoid, endyear, span, table_number) * FROM income_brackets WHERE len(estimates) = 17)
SELECT geoid, endyear, span, labels[i] AS label, estimates[i] / nullif(estimates[1], 0) AS share
FROM d, range(2, 18) r(i)
