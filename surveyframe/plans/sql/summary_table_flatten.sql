-- One row per area, end year, span and 1-based position of the estimate list.
WITH d AS (SELECT DISTINCT ON (geoid, endyear, span, table_number) * FROM income_brackets WHERE estimates IS NOT NULL)
SELECT geoid, endyear, span, CAST(i AS INTEGER) AS position, labels[i] AS label, estimates[i] AS estimate,
       moes[i] AS moe
FROM d, range(1, len(estimates) + 1) r(i)
