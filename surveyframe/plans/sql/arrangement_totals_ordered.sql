-- Weighted totals with a display position: year, then Home, Married, Alone, Other, unknown, then Younger, Older.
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
), tot AS (SELECT year, arrangement, CASE WHEN age <= 24 THEN 'Younger' ELSE 'Older' END AS agegroup,
       CASE WHEN count(*) FILTER (WHERE perwt IS NULL) = 0 THEN sum(perwt) END AS total
FROM cohort GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY year,
        CASE arrangement WHEN 'Home' THEN 1 WHEN 'Married' THEN 2 WHEN 'Alone' THEN 3 WHEN 'Other' THEN 4 ELSE 5 END,
        CASE agegroup WHEN 'Younger' THEN 1 ELSE 2 END) AS INTEGER) AS position FROM tot
