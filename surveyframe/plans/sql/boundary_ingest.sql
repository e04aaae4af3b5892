-- Outline vertex count, ring closure and key check.
WITH r AS (
    SELECT *, regexp_extract(geometry, '^\s*(?:MULTI)?POLYGON\s*\(+\s*([^()]*)\)', 1) AS ring FROM area_shapes
), p AS (
    SELECT *, CASE WHEN ring <> '' THEN list_transform(string_split(ring, ','), lambda x: regexp_replace(trim(x), '\s+', ' ', 'g')) END AS pts
    FROM r
)
SELECT geoid, name, CAST(len(pts) AS INTEGER) AS vertices,
       coalesce(TRY_CAST(string_split(pts[1], ' ')[1] AS DOUBLE) = TRY_CAST(string_split(pts[-1], ' ')[1] AS DOUBLE)
                AND TRY_CAST(string_split(pts[1], ' ')[2] AS DOUBLE) = TRY_CAST(string_split(pts[-1], ' ')[2] AS DOUBLE), false) AS closed,
       coalesce(geoid = statefp || countyfp AND regexp_full_match(geoid, '[0-9]{5}'), false) AS key_ok,
       geometry
FROM p
