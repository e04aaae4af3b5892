-- Each county's Home share beside its published rent and income, per year.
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

), counties AS (
    SELECT year, lpad(statefip::VARCHAR, 2, '0') || lpad(countyfip::VARCHAR, 3, '0') AS geoid, count(*) AS persons,
           sum(CASE WHEN arrangement = 'Home' THEN perwt ELSE 0 END) / nullif(sum(perwt), 0) AS home_share, sum(perwt) AS w
    FROM cohort WHERE arrangement IS NOT NULL AND perwt IS NOT NULL AND countyfip <> 0 GROUP BY ALL
), releases AS (
    SELECT split_part(geo_id, 'US', 2) AS geoid, vintage, variable, arg_max(coalesce(estimate, ''), released_at) AS latest
    FROM area_estimates WHERE span = 5 AND variable IN ('B25064_001', 'B19013_001') AND geo_id LIKE '0500000US%' GROUP BY ALL
), numbers AS (
    SELECT geoid, vintage, variable, try_cast(regexp_replace(replace(trim(latest), ',', ''), '(.)[+-]$', '\1') AS DOUBLE) AS value FROM releases
)
SELECT c.year, c.geoid, c.persons, c.home_share, r.value AS rent, i.value AS income, 12 * r.value / nullif(i.value, 0) AS rent_burden
FROM counties c JOIN numbers r ON r.geoid = c.geoid AND r.vintage = c.year AND r.variable = 'B25064_001'
LEFT JOIN numbers i ON i.geoid = c.geoid AND i.vintage = c.year AND i.variable = 'B19013_001'
WHERE c.w > 0
