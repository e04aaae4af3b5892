-- Every county outline with its relative change in real median income, 2012 to 2016.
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
    SELECT o.geoid FROM parsed o JOIN parsed n ON o.geoid = n.geoid
    WHERE o.level = 'county' AND o.span = 1 AND o.variable = 'B19013_001' AND o.vintage = 2015
      AND n.level = 'county' AND n.span = 1 AND n.variable = 'B19013_001' AND n.vintage = 2016
), factor AS (
    SELECT (SELECT cpi_rs FROM price_index WHERE year = 2016) / (SELECT cpi_rs FROM price_index WHERE year = 2012) AS f
), real AS (
    SELECT p.geoid, b.estimate * (SELECT f FROM factor) AS old, n.estimate AS new
    FROM pair p
    JOIN parsed n ON n.geoid = p.geoid AND n.level = 'county' AND n.span = 1 AND n.variable = 'B19013_001' AND n.vintage = 2016
    LEFT JOIN parsed b ON b.geoid = p.geoid AND b.level = 'county' AND b.span = 1 AND b.variable = 'B19013E_001' AND b.vintage = 2012
)
SELECT s.geoid, s.geometry, (r.new - r.old) / nullif(r.old, 0) AS value
FROM area_shapes s LEFT JOIN real r ON s.geoid = r.geoid
