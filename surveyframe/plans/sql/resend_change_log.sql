-- Persons that each resent extract added, removed or corrected against the delivery it replaces.
WITH pairs AS (
    SELECT b.batch_id, (SELECT p.batch_id FROM extract_batches p WHERE p.file_name = b.file_name AND p.received_at < b.received_at
                        ORDER BY p.received_at DESC, p.batch_id DESC LIMIT 1) AS previous_batch_id
    FROM extract_batches b
), persons AS (
    SELECT DISTINCT ON (batch_id, serial, year, pernum) * FROM person_records
), new_rows AS (SELECT p.*, r.batch_id AS resend, r.previous_batch_id FROM pairs r JOIN persons p ON p.batch_id = r.batch_id WHERE r.previous_batch_id IS NOT NULL),
old_rows AS (SELECT p.*, r.batch_id AS resend, r.previous_batch_id FROM pairs r JOIN persons p ON p.batch_id = r.previous_batch_id),
both_rows AS (
    SELECT coalesce(n.resend, o.resend) AS batch_id, coalesce(n.previous_batch_id, o.previous_batch_id) AS previous_batch_id,
           coalesce(n.serial, o.serial) AS serial, coalesce(n.year, o.year) AS year, coalesce(n.pernum, o.pernum) AS pernum,
           CASE WHEN o.serial IS NULL THEN 'added' WHEN n.serial IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN o.serial IS NULL OR n.serial IS NULL THEN []::VARCHAR[] ELSE list_filter([
               CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
               CASE WHEN o.countyfip IS DISTINCT FROM n.countyfip THEN 'countyfip' END,
               CASE WHEN o.educ IS DISTINCT FROM n.educ THEN 'educ' END,
               CASE WHEN o.educd IS DISTINCT FROM n.educd THEN 'educd' END,
               CASE WHEN o.empstat IS DISTINCT FROM n.empstat THEN 'empstat' END,
               CASE WHEN o.gq IS DISTINCT FROM n.gq THEN 'gq' END,
               CASE WHEN o.gqtype IS DISTINCT FROM n.gqtype THEN 'gqtype' END,
               CASE WHEN o.hhincome IS DISTINCT FROM n.hhincome THEN 'hhincome' END,
               CASE WHEN o.hhwt IS DISTINCT FROM n.hhwt THEN 'hhwt' END,
               CASE WHEN o.hispan IS DISTINCT FROM n.hispan THEN 'hispan' END,
               CASE WHEN o.inctot IS DISTINCT FROM n.inctot THEN 'inctot' END,
               CASE WHEN o.marst IS DISTINCT FROM n.marst THEN 'marst' END,
               CASE WHEN o.nchild IS DISTINCT FROM n.nchild THEN 'nchild' END,
               CASE WHEN o.perwt IS DISTINCT FROM n.perwt THEN 'perwt' END,
               CASE WHEN o.race IS DISTINCT FROM n.race THEN 'race' END,
               CASE WHEN o.relate IS DISTINCT FROM n.relate THEN 'relate' END,
               CASE WHEN o.related IS DISTINCT FROM n.related THEN 'related' END,
               CASE WHEN o.school IS DISTINCT FROM n.school THEN 'school' END,
               CASE WHEN o.sex IS DISTINCT FROM n.sex THEN 'sex' END,
               CASE WHEN o.statefip IS DISTINCT FROM n.statefip THEN 'statefip' END,
               CASE WHEN o.uhrswork IS DISTINCT FROM n.uhrswork THEN 'uhrswork' END,
               CASE WHEN o.wkswork2 IS DISTINCT FROM n.wkswork2 THEN 'wkswork2' END], lambda x: x IS NOT NULL) END AS changed_columns,
           o.perwt AS old_perwt, n.perwt AS new_perwt
    FROM new_rows n FULL JOIN old_rows o ON n.resend = o.resend AND n.serial = o.serial AND n.year = o.year AND n.pernum = o.pernum
)
SELECT * FROM both_rows WHERE change <> 'changed' OR len(changed_columns) > 0
