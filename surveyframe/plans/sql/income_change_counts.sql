-- Counties by significance of the 2015-2016 change in median income.
WITH keyed AS (
    SELECT *, regexp_extract(geo_id, '.*US(.*)$', 1) AS geoid FROM area_estimates
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY geoid, vintage, span, variable ORDER BY released_at DESC) AS rn
    FROM keyed
), latest AS (
    SELECT *, replace(regexp_replace(estimate, '^\s+|\s+$', '', 'g'), ',', '') AS est_digits,
              replace(regexp_replace(moe, '^\s+|\s+$', '', 'g'), ',', '') AS moe_digits
    FROM ranked WHERE rn = 1
), parsed AS (
    SELECT geoid, CASE length(geoid) WHEN 5 THEN 'county' WHEN 11 THEN 'tract' END AS level,
           vintage, span, variable, display_label, estimate AS estimate_text, moe AS moe_text,
           CASE WHEN regexp_full_match(est_digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(est_digits AS DOUBLE)
                WHEN regexp_full_match(est_digits, '([0-9]+\.?[0-9]*|\.[0-9]+)[+-]') THEN CAST(left(est_digits, length(est_digits) - 1) AS DOUBLE) END AS estimate,
           CASE WHEN regexp_full_match(moe_digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(moe_digits AS DOUBLE)
                WHEN regexp_full_match(moe_digits, '([0-9]+\.?[0-9]*|\.[0-9]+)[+-]') THEN CAST(left(moe_digits, length(moe_digits) - 1) AS DOUBLE) END AS moe,
           CASE WHEN estimate IS NULL THEN 'missing'
                WHEN regexp_full_match(est_digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN NULL
                ELSE regexp_replace(estimate, '^\s+|\s+$', '', 'g') END AS note,
           released_at
    FROM latest
), pair AS (
    SELECT o.geoid, n.display_label, o.estimate AS old, o.moe AS old_moe, n.estimate AS new, n.moe AS new_moe
    FROM parsed o JOIN parsed n ON o.geoid = n.geoid
    WHERE o.level = 'county' AND o.span = 1 AND o.variable = 'B19013_001' AND o.vintage = 2015
      AND n.level = 'county' AND n.span = 1 AND n.variable = 'B19013_001' AND n.vintage = 2016
), flagged AS (
    SELECT *, new - old AS change,
           CAST((new - new_moe) > (old + old_moe) AS INTEGER) AS siggain,
           CAST((new + new_moe) < (old - old_moe) AS INTEGER) AS sigloss,
           CAST(((new - new_moe) > (old + old_moe)) OR ((new + new_moe) < (old - old_moe)) AS INTEGER) AS sig,
           CASE WHEN old IS NULL OR old_moe IS NULL OR new IS NULL OR new_moe IS NULL THEN NULL
                WHEN (new - new_moe) > (old + old_moe) THEN 'gain'
                WHEN (new + new_moe) < (old - old_moe) THEN 'loss'
                ELSE 'no sig change' END AS sigs
    FROM pair
)
SELECT sigs, count(*) AS total FROM flagged GROUP BY sigs
