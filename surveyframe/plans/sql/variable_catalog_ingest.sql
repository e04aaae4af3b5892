-- One row per catalog variable and vintage.
SELECT DISTINCT ON (name, vintage) name, vintage, label, concept, group_id FROM variable_catalog
