-- Catalog variables whose concept contains both phrases, case-sensitive.
SELECT DISTINCT ON (name, vintage) name, vintage, label, concept FROM variable_catalog
WHERE contains(concept, 'Median') AND contains(concept, 'Household Income')
