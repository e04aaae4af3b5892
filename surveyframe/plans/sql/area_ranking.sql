-- Rank of every area among those of its level on each published figure, with the ranks its margin of error leaves open.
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
), ranked_areas AS (
    SELECT geoid, level, vintage, span, variable, estimate, moe FROM parsed WHERE estimate IS NOT NULL
)
SELECT a.geoid, a.level, a.vintage, a.span, a.variable, a.estimate, a.moe, count(*) AS areas,
       1 + count(*) FILTER (b.estimate > a.estimate) AS rank,
       1 + count(*) FILTER (b.geoid <> a.geoid AND b.estimate - b.moe > a.estimate + a.moe) AS best_rank,
       count(*) - count(*) FILTER (b.geoid <> a.geoid AND b.estimate + b.moe < a.estimate - a.moe) AS worst_rank
FROM ranked_areas a JOIN ranked_areas b
  ON a.level IS NOT DISTINCT FROM b.level AND a.vintage = b.vintage AND a.span = b.span AND a.variable = b.variable
GROUP BY a.geoid, a.level, a.vintage, a.span, a.variable, a.estimate, a.moe
