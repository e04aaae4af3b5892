-- All four arrangement shares per cohort year.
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
), sums AS (
    SELECT year, CASE WHEN count(*) FILTER (WHERE arrangement = 'Home' AND perwt IS NULL) = 0 THEN sum(perwt) FILTER (WHERE arrangement = 'Home') END AS home,
        CASE WHEN count(*) FILTER (WHERE arrangement = 'Married' AND perwt IS NULL) = 0 THEN sum(perwt) FILTER (WHERE arrangement = 'Married') END AS married,
        CASE WHEN count(*) FILTER (WHERE arrangement = 'Alone' AND perwt IS NULL) = 0 THEN sum(perwt) FILTER (WHERE arrangement = 'Alone') END AS alone,
        CASE WHEN count(*) FILTER (WHERE arrangement = 'Other' AND perwt IS NULL) = 0 THEN sum(perwt) FILTER (WHERE arrangement = 'Other') END AS other
    FROM cohort GROUP BY year
), t AS (SELECT *, nullif(home + married + alone + other, 0) AS total FROM sums)
SELECT year, 'Home' AS arrangement, home / total AS value FROM t
UNION ALL SELECT year, 'Married', married / total FROM t
UNION ALL SELECT year, 'Alone', alone / total FROM t
UNION ALL SELECT year, 'Other', other / total FROM t
