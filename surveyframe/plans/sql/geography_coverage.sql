-- Counties with estimates but no outline, and outlines without a usable 2016 county median.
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
), counties AS (
    SELECT geoid, max(CASE WHEN variable = 'B19013_001' AND vintage = 2016 AND span = 1 AND estimate IS NOT NULL
                           THEN 1 ELSE 0 END) AS usable
    FROM parsed WHERE level = 'county' GROUP BY geoid
)
SELECT c.geoid, 'no_outline' AS side FROM counties c WHERE c.geoid NOT IN (SELECT geoid FROM area_shapes)
UNION ALL
SELECT s.geoid, 'no_estimate' FROM area_shapes s LEFT JOIN counties c ON s.geoid = c.geoid
WHERE coalesce(c.usable, 0) = 0
