-- Percentage of households in the top income bracket per area, end year and span.
WITH d AS (SELECT DISTINCT ON (geoid, endyear, span, table_number) * FROM income_brackets)
SELECT geoid, endyear, span, estimates[1] AS total,
       CASE WHEN len(estimates) >= 17 THEN estimates[17] END AS rich,
       100 * (CASE WHEN len(estimates) >= 17 THEN estimates[17] END) / nullif(estimates[1], 0) AS share
FROM d
