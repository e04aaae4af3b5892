-- Young adults living with parents by the number of parents in the household, and how often they earn more than these.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
), people AS (
    SELECT DISTINCT p.* FROM person_records p WHERE p.batch_id IN (SELECT batch_id FROM current_batches)
), parents AS (
    SELECT serial, year, count(*) AS parents, sum(CASE inctot WHEN 9999999 THEN 0 ELSE inctot END) AS income, bool_or(inctot IS NULL) AS unknown
    FROM people WHERE relate IN (1, 2) OR related = 1114 GROUP BY serial, year
), adults AS (
    SELECT a.year, a.perwt, coalesce(p.parents, 0) AS parents, CASE a.inctot WHEN 9999999 THEN 0 ELSE a.inctot END > coalesce(p.income, 0) AS most,
           a.inctot IS NOT NULL AND NOT coalesce(p.unknown, false) AS known
    FROM people a LEFT JOIN parents p ON a.serial = p.serial AND a.year = p.year
    WHERE a.age >= 18 AND a.age < 35 AND a.year >= 1960 AND a.relate = 3 AND a.perwt IS NOT NULL
)
SELECT year, parents, count(*) AS persons, sum(perwt) / nullif(sum(sum(perwt)) OVER (PARTITION BY year), 0) AS share,
       coalesce(sum(perwt) FILTER (known AND most), 0) / nullif(sum(perwt) FILTER (known), 0) AS main_earner_share
FROM adults GROUP BY year, parents
