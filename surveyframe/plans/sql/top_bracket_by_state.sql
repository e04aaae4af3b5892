-- Household-weighted top-bracket share per state, end year and span from full county rows.
WITH d AS (SELECT DISTINCT ON (geoid, endyear, span, table_number) * FROM income_brackets),
c AS (SELECT geography.state AS state, endyear, span, estimates[1] AS t, estimates[17] AS r
      FROM d WHERE geography.tract IS NULL AND len(estimates) = 17),
s AS (SELECT state, endyear, span,
             CASE WHEN count(*) FILTER (WHERE t IS NULL OR r IS NULL) = 0 THEN sum(t) END AS total,
             CASE WHEN count(*) FILTER (WHERE t IS NULL OR r IS NULL) = 0 THEN sum(r) END AS rich
      FROM c GROUP BY ALL)
SELECT state, endyear, span, total, rich, 100 * rich / nullif(total, 0) AS share FROM s
