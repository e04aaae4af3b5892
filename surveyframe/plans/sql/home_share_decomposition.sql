-- The change in the Home share between selected years, split into mix and rate effects per cell.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
), current_rows AS (
    SELECT DISTINCT p.* FROM person_records p
    WHERE p.batch_id IN (SELECT batch_id FROM current_batches)
), young AS (
    SELECT * FROM current_rows WHERE age >= 18 AND age < 35 AND year >= 1960
), partner_households AS (
    SELECT serial, year, count(*) AS partners FROM young WHERE related = 1114 GROUP BY serial, year
), flagged AS (
    SELECT y.*, CASE WHEN h.partners IS NULL THEN 0 ELSE 1 END AS partner
    FROM young y LEFT JOIN partner_households h ON y.serial = h.serial AND y.year = h.year
), cohort AS (
    SELECT *, CASE
        WHEN relate IS NULL THEN NULL
        WHEN relate = 3 THEN 'Home'
        WHEN relate = 1 AND coalesce(marst IN (1, 2), false) THEN 'Married'
        WHEN relate = 2 THEN 'Married'
        WHEN related IS NULL THEN NULL
        WHEN related = 1114 THEN 'Married'
        WHEN relate = 1 AND partner = 1 THEN 'Married'
        WHEN relate = 1 THEN 'Alone'
        ELSE 'Other' END AS arrangement
    FROM flagged

), persons AS (
    SELECT year, CASE WHEN age <= 24 THEN 'Younger' ELSE 'Older' END AS agegroup, sex,
           CASE WHEN educ BETWEEN 1 AND 6 THEN 'HS or less' WHEN educ BETWEEN 7 AND 9 THEN 'Some college' WHEN educ BETWEEN 10 AND 11 THEN 'BA+' END AS college,
           perwt, CASE WHEN arrangement = 'Home' THEN perwt ELSE 0 END AS home
    FROM cohort WHERE arrangement IS NOT NULL AND perwt IS NOT NULL AND year IN (1960, 1970, 1980, 1990, 2000, 2010, 2014)
), years AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS previous_year FROM (SELECT DISTINCT year FROM persons)
), cells AS (
    SELECT year, agegroup, sex, college, sum(perwt) AS w, sum(perwt) / sum(sum(perwt)) OVER (PARTITION BY year) AS p,
           sum(home) / nullif(sum(perwt), 0) AS r FROM persons GROUP BY year, agegroup, sex, college
), paired AS (
    SELECT y.year, y.previous_year, k.agegroup, k.sex, k.college, coalesce(n.p, 0) AS np, coalesce(o.p, 0) AS op,
           coalesce(n.r, o.r) AS nr, coalesce(o.r, n.r) AS o_r
    FROM years y CROSS JOIN (SELECT DISTINCT agegroup, sex, college FROM cells) k
    LEFT JOIN cells n ON n.year = y.year AND n.agegroup = k.agegroup AND n.sex IS NOT DISTINCT FROM k.sex AND n.college IS NOT DISTINCT FROM k.college
    LEFT JOIN cells o ON o.year = y.previous_year AND o.agegroup = k.agegroup AND o.sex IS NOT DISTINCT FROM k.sex AND o.college IS NOT DISTINCT FROM k.college
    WHERE y.previous_year IS NOT NULL AND (n.w > 0 OR o.w > 0)
)
SELECT year, previous_year, agegroup, sex, college, (np - op) * (nr + o_r) / 2 AS mix_effect, (nr - o_r) * (np + op) / 2 AS rate_effect
FROM paired
