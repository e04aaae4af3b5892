-- Home share per selected year and age group with its margin of error and the significance of its change.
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
    SELECT year, serial, CASE WHEN age <= 24 THEN 'Younger' ELSE 'Older' END AS agegroup, arrangement = 'Home' AS home, perwt
    FROM cohort WHERE arrangement IS NOT NULL AND perwt IS NOT NULL AND year IN (1960, 1970, 1980, 1990, 2000, 2010, 2014)
), households AS (
    SELECT year, agegroup, serial, sum(perwt) AS w, sum(CASE WHEN home THEN perwt ELSE 0 END) AS h FROM persons GROUP BY ALL
), shares AS (
    SELECT year, agegroup, sum(w) AS t, sum(h) / sum(w) AS home_share FROM households GROUP BY ALL HAVING sum(w) > 0
), margins AS (
    SELECT s.year, s.agegroup, s.home_share,
           CASE WHEN count(*) > 1 THEN 1.645 * sqrt(count(*) / (count(*) - 1) * sum((h - s.home_share * w) ** 2)) / any_value(s.t) END AS moe
    FROM households h JOIN shares s USING (year, agegroup) GROUP BY ALL
), lagged AS (
    SELECT *, lag(home_share) OVER g AS old, lag(moe) OVER g AS old_moe FROM margins WINDOW g AS (PARTITION BY agegroup ORDER BY year)
)
SELECT year, agegroup, home_share, moe, home_share - old AS change,
       CASE WHEN old IS NULL OR moe IS NULL OR old_moe IS NULL THEN NULL
            WHEN home_share - moe > old + old_moe THEN 'gain'
            WHEN home_share + moe < old - old_moe THEN 'loss' ELSE 'no sig change' END AS sigs
FROM lagged
