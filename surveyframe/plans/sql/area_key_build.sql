-- Five-digit county key from unpadded codes, checked against the stored key.
WITH d AS (SELECT DISTINCT geoid, geography.state AS state, geography.county AS county FROM income_brackets),
b AS (SELECT *, CASE WHEN state BETWEEN 0 AND 99 AND county BETWEEN 0 AND 999
                     THEN lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') END AS built
      FROM d)
SELECT geoid, state, county, built, CASE WHEN built IS NOT NULL THEN built = left(geoid, 5) END AS matches FROM b
