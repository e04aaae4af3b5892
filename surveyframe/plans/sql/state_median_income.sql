-- Median household income per state, end year and span, from the counties' pooled brackets.
WITH d AS (SELECT DISTINCT ON (geoid, endyear, span, table_number) * FROM income_brackets),
counties AS (SELECT row_number() OVER () AS id, geography.state AS state, endyear, span, estimates,
                    coalesce(len(estimates) = 17 AND len(list_filter(estimates[2:17], lambda x: x IS NOT NULL)) = 16, false) AS usable
             FROM d WHERE geography.tract IS NULL),
groups AS (SELECT state, endyear, span, count(*) FILTER (WHERE NOT usable) AS left_out FROM counties GROUP BY ALL),
bounds AS (SELECT unnest(range(2, 18)) AS position,
                  unnest([0, 10000, 15000, 20000, 25000, 30000, 35000, 40000, 45000, 50000, 60000, 75000, 100000, 125000, 150000, 200000]) AS low,
                  unnest([10000, 15000, 20000, 25000, 30000, 35000, 40000, 45000, 50000, 60000, 75000, 100000, 125000, 150000, 200000, NULL]) AS high),
pooled AS (SELECT state, endyear, span, position, low, high, sum(estimates[position]) AS n
           FROM counties, bounds WHERE usable GROUP BY ALL),
running AS (SELECT *, sum(n) OVER (PARTITION BY state, endyear, span ORDER BY position) AS upto,
                   sum(n) OVER (PARTITION BY state, endyear, span) AS households FROM pooled),
found AS (SELECT DISTINCT ON (state, endyear, span) * FROM running WHERE upto >= households / 2
          ORDER BY state, endyear, span, position)
SELECT g.state, g.endyear, g.span, coalesce(f.households, 0) AS households,
       CASE WHEN f.households > 0 THEN CASE WHEN f.high IS NULL THEN 200000.0
            ELSE f.low + (f.high - f.low) * (f.households / 2 - (f.upto - f.n)) / f.n END END AS median, g.left_out
FROM groups g LEFT JOIN found f
  ON g.state IS NOT DISTINCT FROM f.state AND g.endyear = f.endyear AND g.span = f.span
