-- Current persons with missing answers taken from the nearest similar person without any.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_rows AS (
    SELECT DISTINCT p.* FROM person_records p JOIN extract_batches b ON p.batch_id = b.batch_id
    JOIN latest l ON b.file_name = l.file_name AND b.received_at = l.latest
), marked AS (
    SELECT *, row_number() OVER (ORDER BY serial, pernum, batch_id) AS place,
           marst IS NOT NULL AND educ IS NOT NULL AND educ <> 99 AND empstat IS NOT NULL
           AND wkswork2 IS NOT NULL AND uhrswork IS NOT NULL AND inctot IS NOT NULL AS complete
    FROM current_rows
), places AS (
    SELECT p.place,
           coalesce(max(d.place) FILTER (WHERE d.place < p.place), min(d.place)) AS donor
    FROM marked p JOIN marked d
      ON d.complete AND p.year = d.year AND p.age = d.age AND p.sex = d.sex AND coalesce(p.empstat, d.empstat) = d.empstat
    WHERE NOT p.complete GROUP BY p.place
)
SELECT p.serial, p.year, p.pernum, coalesce(p.marst, d.marst) AS marst,
       coalesce(nullif(p.educ, 99), d.educ, p.educ) AS educ, coalesce(p.empstat, d.empstat) AS empstat,
       coalesce(p.wkswork2, d.wkswork2) AS wkswork2, coalesce(p.uhrswork, d.uhrswork) AS uhrswork,
       coalesce(p.inctot, d.inctot) AS inctot,
       list_filter([CASE WHEN nullif(p.educ, 99) IS NULL THEN 'educ' END, CASE WHEN p.empstat IS NULL THEN 'empstat' END,
                    CASE WHEN p.inctot IS NULL THEN 'inctot' END, CASE WHEN p.marst IS NULL THEN 'marst' END,
                    CASE WHEN p.uhrswork IS NULL THEN 'uhrswork' END, CASE WHEN p.wkswork2 IS NULL THEN 'wkswork2' END],
                   lambda x: x IS NOT NULL AND d.place IS NOT NULL) AS filled,
       d.serial AS donor_serial, d.pernum AS donor_pernum
FROM marked p LEFT JOIN places f ON p.place = f.place LEFT JOIN marked d ON f.donor = d.place
