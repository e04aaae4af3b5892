-- Weighted quartiles of personal income per year and living arrangement.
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

), used AS (
    SELECT year, arrangement, inctot, sum(perwt) AS w FROM cohort
    WHERE inctot IS NOT NULL AND inctot <> 9999999 AND perwt > 0 GROUP BY ALL
), running AS (
    SELECT *, sum(w) OVER (PARTITION BY year, arrangement ORDER BY inctot) AS upto,
           sum(w) OVER (PARTITION BY year, arrangement) AS total FROM used
), quartiles AS (
    SELECT year, arrangement, min(inctot) FILTER (WHERE upto >= 0.25 * total * (1 - 1e-12)) AS q25,
           min(inctot) FILTER (WHERE upto >= 0.5 * total * (1 - 1e-12)) AS median,
           min(inctot) FILTER (WHERE upto >= 0.75 * total * (1 - 1e-12)) AS q75
    FROM running GROUP BY ALL
), counted AS (
    SELECT year, arrangement, count(*) FILTER (WHERE inctot IS NOT NULL AND inctot <> 9999999 AND perwt > 0) AS persons
    FROM cohort GROUP BY ALL
)
SELECT c.year, c.arrangement, c.persons, q.q25, q.median, q.q75,
       q.median * ((SELECT cpi_rs FROM price_index WHERE year = 2016) / p.cpi_rs) AS median_2016
FROM counted c
LEFT JOIN quartiles q ON c.year = q.year AND c.arrangement IS NOT DISTINCT FROM q.arrangement
LEFT JOIN price_index p ON p.year = c.year
