-- Variables on median household income, and whether every vintage of the catalog lists them alike.
WITH found AS (
    SELECT name, list_sort(list(DISTINCT vintage)) AS vintages, count(DISTINCT label) AS labels,
           count(DISTINCT lower(trim(regexp_replace(concept, '\s+', ' ', 'g')))) AS concepts,
           bool_or(coalesce(regexp_matches(concept, '(?i)median\s+household\s+income'), false)) AS matched
    FROM variable_catalog GROUP BY name
), all_vintages AS (SELECT list(DISTINCT vintage) AS v FROM variable_catalog)
SELECT name, vintages, list_sort(list_filter(v, lambda x: NOT list_contains(vintages, x))) AS missing_vintages, labels, concepts,
       len(vintages) = len(v) AND labels = 1 AND concepts = 1 AS comparable
FROM found, all_vintages WHERE matched
